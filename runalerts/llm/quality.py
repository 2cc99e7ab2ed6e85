"""Quality rules: hashed n-gram likelihood ratio between trusted texts and the raw corpus.

Byte n-grams of every text are hashed into a fixed number of buckets. One multinomial is
counted over the whole corpus, one over the texts that people marked as good. A text's
score is the mean log ratio of the two over its n-grams, so long and short texts compare.
Texts under the threshold are rejected, and so are texts that fail the base rules (too few
words, or too many words in repeated five-word windows).

Defined results: a NULL or empty text has no words and is rejected by the base rules.
Without trusted texts every score is 0 and only the base rules decide. Repeated rows are
scored alike, each on its own. Other columns pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runalerts.llm.text_arrays import SPACES, Texts, mix, ngrams, slices
from runalerts.session import maybe_broadcast

BUCKETS = 1 << 16
NGRAM_BYTES = 3
THRESHOLD = -0.25
PRIOR = 5.0
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
TRUSTED_BROADCAST_ROWS = 1_000_000

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "llr double, base_failed boolean, kept boolean"
)
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the n-gram at each byte, and whether it lies within one text."""
    size = max(0, len(texts.data) - NGRAM_BYTES + 1)
    code = np.zeros(size, np.uint32)
    for j in range(NGRAM_BYTES):
        code = (code << np.uint32(8)) | texts.data[j : j + size]
    whole = np.ones(len(texts.data), bool)
    for j in range(1, NGRAM_BYTES):
        ends = texts.bounds[1:] - j
        whole[ends[ends >= texts.bounds[:-1]]] = False
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16), whole


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket that occurs in the task's texts."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in slices(batch.column(0)):
            buckets, whole = _grams(texts)
            counts += np.bincount(buckets[whole[: len(buckets)]], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])


def ngram_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """Occurrences of each n-gram bucket in all texts; the result has a fixed size."""
    counted = texts.select(F.col(text).cast("string")).mapInArrow(_count_task, "bucket int, n long")
    out = np.zeros(BUCKETS)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the two multinomials for each bucket; 0 everywhere without trusted counts.

    The trusted count is held against the one that the corpus lets expect. Both get ``PRIOR``
    occurrences, so an n-gram that is merely too rare for the trusted texts says little.
    """
    expected = raw * (trusted.sum() / max(raw.sum(), 1))
    return np.log((trusted + PRIOR) / (expected + PRIOR))


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id") -> np.ndarray:
    """Log ratios from all texts and from those that ``labels`` marks with quality 1."""
    trusted = labels.where("quality = 1").select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    marked = documents.select(key, text).join(maybe_broadcast(trusted, TRUSTED_BROADCAST_ROWS), key, "left_semi")
    return log_ratios(ngram_counts(marked, text), ngram_counts(documents, text))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which values occur at least twice."""
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def measure(texts: Texts, ratios: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """The result columns for several texts."""
    n, data = len(texts), texts.data
    starts, ends, owner = texts.stretches(~SPACES[data])
    n_words = np.bincount(owner, minlength=n)
    repeated = np.zeros(len(starts) + 1, np.int64)
    grams, first = ngrams(texts.hashes(starts, ends), owner, WINDOW_WORDS)
    if len(grams):
        at = first[_repeats(mix(grams + owner[first].astype(np.uint64)))]
        np.add.at(repeated, at, 1)
        np.add.at(repeated, np.minimum(at + WINDOW_WORDS, len(starts)), -1)
    n_repeat = np.bincount(owner[np.cumsum(repeated)[:-1] > 0], minlength=n)
    line_starts, line_ends, line_owner = texts.stretches(data != 10)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = line_owner[has_word]
    lines = mix(texts.hashes(line_starts[has_word], line_ends[has_word]) + line_owner.astype(np.uint64))
    _, firsts = np.unique(lines, return_index=True)
    buckets, whole = _grams(texts)
    sums = np.zeros(len(data) + 1)
    np.cumsum(np.where(whole[: len(buckets)], ratios[buckets], 0.0), out=sums[1 : len(buckets) + 1])
    sums[len(buckets) + 1 :] = sums[len(buckets)]
    llr = (sums[texts.bounds[1:]] - sums[texts.bounds[:-1]]) / np.maximum(np.diff(texts.bounds) - NGRAM_BYTES + 1, 1)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": texts.per_text(~SPACES[data] & (data & 0xC0 != 0x80)),
        "n_symbols": texts.per_text(_SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(line_owner[firsts], minlength=n),
        "n_repeat_words": n_repeat,
        "llr": llr,
        "base_failed": failed,
        "kept": ~failed & (llr >= threshold),
    }


def quality(text: Column, ratios: np.ndarray, threshold: float = THRESHOLD) -> Column:
    """Struct column with the base measures, the score ``llr`` and the decision ``kept`` of each text."""

    @F.arrow_udf(f"struct<{RESULT.replace(' ', ':').replace(',:', ',')}>")
    def measured(column: pa.Array) -> pa.Array:
        parts = [measure(texts, ratios, threshold) for texts in slices(column)]
        names = [part.split()[0] for part in RESULT.split(",")]
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[k] for p in parts])) for k in names], names)

    return measured(text.cast("string"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return documents.where(quality(F.col("text"), fit(documents, labels), threshold)["kept"])
