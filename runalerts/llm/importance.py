"""Draws documents that resemble a target: importance resampling over hashed word n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowered. A feature is a run
of one to ``longest`` words; its bucket is the CRC-32 of its bytes modulo the number of buckets. A
bucket gains weight if the target holds it more often than the corpus does, and a document's weight
is the mean over its features. Noise that depends on the document's id alone is added to the weight,
so that the highest scores are a random draw in proportion to likeness, the same in every run.

The vocabulary has a head and a tail. The CRC states of frequent words and the CRCs of frequent pairs
are looked up; a pair of a known word goes on from that word's state. All other features are computed
on the spot. Both ways give the same buckets, so the head only saves time.

Defined results: texts without words have no features and weight 0. Repeated rows count each time and
are ranked each on its own. A missing id counts as an empty one, and comes last among equal scores.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.operators.numbering import number_rows
from runalerts.session import fresh_dir

BUCKETS = 10_000
HEAD = 1 << 15
STRETCH_BYTES = 1 << 20
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
_LOWERED = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


class _States(dict):
    """CRC-32 by word; words that are not in the head are computed."""

    def __missing__(self, word: bytes) -> int:
        return zlib.crc32(word)


class _Pairs(dict):
    """CRC-32 by pair of words; others go on from the state of their first word."""

    def __init__(self, known: dict[tuple[bytes, bytes], int], states: _States) -> None:
        super().__init__(known)
        self.states = states

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return zlib.crc32(b" " + pair[1], self.states[pair[0]])


def _stretches(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, a bounded stretch of it at a time."""
    text = (text or b"").translate(_LOWERED)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + STRETCH_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _pairs(stretches: Iterator[list[bytes]]) -> Iterator[tuple[bytes, bytes]]:
    words = chain.from_iterable(stretches)
    first = next(words, None)
    for word in words:
        yield first, word
        first = word


class Features:
    """Buckets of a text's features, by head and tail."""

    def __init__(self, head: list[tuple[bytes, ...]], buckets: int, longest: int) -> None:
        self.states = _States({f[0]: zlib.crc32(f[0]) for f in head if len(f) == 1})
        self.pairs = _Pairs({f: zlib.crc32(b" ".join(f)) for f in head if len(f) == 2}, self.states)
        self.buckets, self.longest = buckets, longest

    def read(self, text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
        """For each stretch of the text the number of words that begin there, and buckets of features."""
        for words in _stretches(text):
            yield len(words), np.fromiter(map(self.states.__getitem__, words), np.int64, len(words)) % self.buckets
        if self.longest == 2:
            yield 0, np.fromiter(map(self.pairs.__getitem__, _pairs(_stretches(text))), np.int64) % self.buckets


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (value.as_py() for value in batch.column(0).cast(pa.large_binary()))


def head(texts: DataFrame, longest: int = 1, size: int = HEAD) -> list[tuple[bytes, ...]]:
    """The ``size`` most frequent features that make up a noticeable part of any batch of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in _texts(batch):
                for words in _stretches(text):
                    found.update(words)
                if longest == 2:
                    found.update(map(b" ".join, _pairs(_stretches(text))))
            least = 1 + found.total() // size
            often = [(f, n) for f, n in found.items() if n > least]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in often], pa.binary()), pa.array([n for _, n in often], pa.int64())], ["f", "n"]
            )

    counts = texts.select("text").mapInArrow(count, "f binary, n long").groupBy("f").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "f").limit(size).collect()
    return [tuple(bytes(row["f"]).split(b" ")) for row in rows]


def bucket_totals(texts: DataFrame, features: Features) -> np.ndarray:
    """How many features of all texts fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for text in _texts(batch):
                for _, found in features.read(text):
                    total += np.bincount(found, minlength=features.buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["bucket", "n"])

    out = np.zeros(features.buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus for each bucket, each count raised by one."""
    n, s, t = len(corpus), corpus.tolist(), target.tolist()
    all_s, all_t = sum(s), sum(t)
    ratios = ((b + 1) * (all_s + n) / ((a + 1) * (all_t + n)) for a, b in zip(s, t))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(documents: DataFrame, features: Features, gain: np.ndarray, seed: int = 2024) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""

    def measured(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.large_binary()):
            n_words = n_features = total = 0
            for words, found in features.read(text.as_py()):
                n_words += words
                n_features += len(found)
                total += int(gain[found].sum())
            out.append((n_words, n_features, total // n_features if n_features else 0))
        columns = [pa.array([row[i] for row in out], pa.int64()) for i in range(3)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    m = F.arrow_udf(measured, "struct<n_words:bigint,n_features:bigint,weight:bigint>")(F.col("text").cast("string"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    weighed = documents.select("doc_id", m.alias("m"), noise.alias("noise")).select("doc_id", "m.*", "noise")
    return weighed.withColumn("score", F.col("weight") + F.col("noise")).drop("noise")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
    buckets: int = BUCKETS, seed: int = 2024,
) -> DataFrame:
    """Every document with n_words, n_features, weight, score and its rank in the draw, NULL if not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    """
    if longest not in (1, 2):
        raise ValueError("features are single words, or single words and pairs")
    features = Features(head(documents, longest), buckets, longest)
    gain = gains(bucket_totals(documents, features), bucket_totals(target, features))
    path = fresh_dir(documents.sparkSession, "weights")
    weigh(documents, features, gain, seed).write.parquet(path)
    weighed = documents.sparkSession.read.parquet(path)
    able = F.col("n_words") >= least_words
    size = weighed.where(able).count() * percent // 100
    ranked = number_rows(weighed.where(able), [F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= size, F.col("rank")))
    return drawn.unionByName(weighed.where(~able).withColumn("rank", F.lit(None).cast("long")))
