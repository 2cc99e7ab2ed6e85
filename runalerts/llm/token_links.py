"""Aligns the tokens that two tokenizers give for the same text, and counts which tokens go together.

A byte-level tokenizer (A) and a SentencePiece model (B) cut each text, with a space in front, into
tokens. Tokens that share bytes are linked. Places where tokens of both end cut a text into groups.
Many documents hold the same text, so equal texts are first brought together and counted; each
distinct text is then encoded and aligned once, and counts for as many documents as hold it.

A link's count is the number of documents in the whole corpus with that pair of ids linked. Links are
stored by text, in a fixed number of buckets of A ids, and meet the counts of their bucket there. A
bucket is split further as the corpus grows, so no task holds more than a bounded number of links.

Defined results: NULL and empty texts have no tokens, nor does a text that the tokens of either side
do not spell out exactly. Names of special tokens inside a text are ordinary text. Repeated rows and
rows without an id count as documents of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from runalerts.llm import packing
from runalerts.llm.piece_scores import units
from runalerts.llm.text_arrays import CACHED_UNITS, Encoded, Texts, encode_units, end_to_end, slices
from runalerts.session import fresh_dir

BUCKETS = 16
PART_BYTES = 1 << 26
SLICE_BYTES = 1 << 19
# A text that more than this part of all documents holds is joined to them by broadcast.
COMMON = 1000

_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_LINKED = f"row long, copies long, print binary, {_MEASURES}, bucket int, pairs binary, documents binary, links binary"


class _Vocabularies:
    """Both tokenizers, with the bytes of their tokens and the texts that write ids in a digest."""

    def __init__(self, definition: str, model: bytes) -> None:
        vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.definition, self.pieces = definition, SentencePieceProcessor(model_proto=model)
        self.b_bytes = [self._bytes(i) for i in range(self.pieces.get_piece_size())]
        self.b_sizes = np.array([len(b) for b in self.b_bytes], np.int64)
        self.known = Encoded()
        self.most = max(len(self.a_sizes), len(self.b_bytes))
        self.written = [f"{i}{mark}" for mark in ",|;" for i in range(self.most)]

    def _bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def spelled(self, ids: list[int]) -> bytes:
        """The bytes that B ids stand for."""
        return b"".join(map(self.b_bytes.__getitem__, ids))

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """B ids of all words end to end, and how many each has. Every word begins with a space.

        No piece goes on from another character to a space, so words are encoded in one go, and the
        bytes of the ids tell where each ends. That needs ids which spell the words out exactly, and
        words without spaces at their end; others are encoded one by one.
        """
        joined = b"".join(words)
        ids = self.pieces.encode(joined[1:].decode())
        if self.spelled(ids) == joined and not any(word.endswith(b" ") for word in words):
            ids = np.array(ids, np.uint32)
            return ids, np.diff(np.searchsorted(np.cumsum(self.b_sizes[ids]), np.cumsum([len(w) for w in words]), side="right"), prepend=0)
        # The model's own space in front would be all there is of a word that is one space.
        alone = [self.pieces.encode(word[1:].decode()) or [self.pieces.piece_to_id("▁")] for word in words]
        return end_to_end([np.array(one, np.uint32) for one in alone])


@lru_cache(maxsize=1)
def _vocabularies(definition: str, model: bytes) -> _Vocabularies:
    return _Vocabularies(definition, model)


@dataclass
class Aligned:
    """Tokens of several texts end to end. Every byte at which a token ends closes exactly one link."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    text_ends: np.ndarray

    def __post_init__(self) -> None:
        size = int(self.text_ends[-1]) + 1 if len(self.text_ends) else 1
        closes_a, closes_b = np.zeros(size, bool), np.zeros(size, bool)
        closes_a[self.a_ends], closes_b[self.b_ends] = True, True
        self.ends = np.flatnonzero(closes_a | closes_b)
        self.group_ends = np.flatnonzero(closes_a & closes_b)
        self.linked_a, self.linked_b = ((np.cumsum(c) - c)[self.ends] for c in (closes_a, closes_b))
        groups = np.cumsum(closes_a & closes_b) - (closes_a & closes_b)
        self.group_a, self.group_b = groups[self.a_ends], groups[self.b_ends]

    def per_text(self, ends: np.ndarray) -> np.ndarray:
        """How many of the ``ends`` lie in each text."""
        return np.diff(np.searchsorted(ends, self.text_ends, side="right"), prepend=0)

    def digests(self, vocabularies: _Vocabularies) -> list[str]:
        """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = self.group_a, self.group_b
        marks = np.zeros(len(self.a) + len(self.b), np.int64)
        a_closes, b_closes = (self.group_ends[group] == ends for group, ends in ((a_group, self.a_ends), (b_group, self.b_ends)))
        marks[np.arange(len(self.a)) + np.searchsorted(b_group, a_group)] = self.a + a_closes * vocabularies.most
        marks[np.arange(len(self.b)) + np.searchsorted(a_group, b_group, side="right")] = self.b + 2 * b_closes * vocabularies.most
        bounds = np.cumsum(self.per_text(self.a_ends) + self.per_text(self.b_ends)).tolist()
        written, out = vocabularies.written, []
        for first, last in zip([0, *bounds], bounds):
            text = "".join(map(written.__getitem__, marks[first:last].tolist()))
            out.append(hashlib.sha256(text[:-1].encode()).hexdigest())
        return out


def align(texts: Texts, vocabularies: _Vocabularies) -> tuple[np.ndarray, Aligned]:
    """Numbers of the texts that both sides spell out exactly, and their aligned tokens."""
    a, a_bounds = packing.encode(texts, vocabularies.definition, plain=True, units=CACHED_UNITS)
    b, b_bounds = encode_units(texts, units(texts), vocabularies.known, vocabularies.encode_words)
    a_sizes, b_sizes = (
        np.diff(np.concatenate(([0], np.cumsum(sizes[ids])))[bounds])
        for sizes, ids, bounds in ((vocabularies.a_sizes, a, a_bounds), (vocabularies.b_sizes, b, b_bounds))
    )
    size = np.diff(texts.bounds)
    kept = [
        i for i in np.flatnonzero((size > 1) & (a_sizes == size) & (b_sizes == size)).tolist()
        if vocabularies.spelled(b[b_bounds[i] : b_bounds[i + 1]].tolist()) == texts.data[texts.bounds[i] : texts.bounds[i + 1]].tobytes()
    ]
    a, b = (
        np.concatenate([np.zeros(0, np.int64), *(ids[bounds[i] : bounds[i + 1]] for i in kept)]).astype(np.int64)
        for ids, bounds in ((a, a_bounds), (b, b_bounds))
    )
    text_ends = np.cumsum(size[kept]) if kept else np.zeros(0, np.int64)
    return np.array(kept, np.int64), Aligned(a, b, np.cumsum(vocabularies.a_sizes[a]), np.cumsum(vocabularies.b_sizes[b]), text_ends)


def _sum_by(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def link(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Encode and align each distinct text once; written to the shared folder.

    Rows with a ``print`` hold a text's own measures. The others hold the links of some texts in one
    bucket: distinct ``pairs`` of ids, in how many ``documents`` each stands, and ``links``, which are
    triples of a text, the place of its pair, and how often the text links it.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _vocabularies(definition, model)
        for batch in batches:
            begin = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(begin, len(texts))
                begin += len(texts)
                rows, copies = part.column("row").to_numpy(), part.column("copies").to_numpy()
                kept, aligned = align(texts, both)
                counts = np.zeros((4, len(texts)), np.int64)
                counts[:, kept] = [aligned.per_text(e) for e in (aligned.a_ends, aligned.b_ends, aligned.group_ends, aligned.ends)]
                digests = np.full(len(texts), "", object)
                digests[kept] = aligned.digests(both)
                own = [part.column("row"), part.column("copies"), part.column("print"), *map(pa.array, counts), pa.array(digests, pa.string())]
                yield _batch(own + [None] * 4, len(texts))
                of_text = np.repeat(kept, aligned.per_text(aligned.ends))
                a, b = aligned.a[aligned.linked_a], aligned.b[aligned.linked_b]
                for bucket in range(BUCKETS):
                    here = a % BUCKETS == bucket
                    pair = a[here] * len(both.b_bytes) + b[here]
                    entries, uses = np.unique((of_text[here] << 32) + pair, return_counts=True)
                    text, pair = entries >> 32, entries & 0xFFFFFFFF
                    pairs, n = _sum_by(pair, copies[text])
                    links = np.stack([text, np.searchsorted(pairs, pair), uses]).astype("<u4")
                    packed = [pairs.astype("<i8").tobytes(), n.astype("<i8").tobytes(), links.tobytes()]
                    yield _batch([pa.array(rows[:1]), *[None] * 7, pa.array([bucket], pa.int32()), *(pa.array([x]) for x in packed)], 1)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    distinct = documents.select(text.alias("body")).groupBy("body").agg(F.count(F.lit(1)).alias("copies"))
    given = distinct.select(
        F.monotonically_increasing_id().alias("row"), "copies", _print(F.col("body")).alias("print"),
        F.when(F.col("body") != "", F.concat(F.lit(" "), F.col("body"))).alias("text"),
    )
    path = fresh_dir(documents.sparkSession, "token-links")
    given.mapInArrow(linked, _LINKED).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _print(text):
    return F.unhex(F.sha2(text.cast("binary"), 256))


_KINDS = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4, pa.string(), pa.int32(), *[pa.binary()] * 3]
_NAMES = ["row", "copies", "print", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "bucket", "pairs", "documents", "links"]


def _batch(columns: list, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.nulls(size, kind) if c is None else c for c, kind in zip(columns, _KINDS)], _NAMES)


def pair_counts(linked: DataFrame, b_size: int) -> DataFrame:
    """pair, a_id, b_id, the number of documents that hold the ids linked, and whether that is the A id's highest."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for pairs, n in zip(*(batch.column(i) for i in range(2))):
                waiting.append(tuple(np.frombuffer(x.as_buffer(), "<i8") for x in (pairs, n)))
            if sum(len(p) for p, _ in waiting) > len(sums[0]) + (1 << 20):
                sums, waiting = _sum_by(*map(np.concatenate, zip(sums, *waiting))), []
        pairs, n = _sum_by(*map(np.concatenate, zip(sums, *waiting)))
        for at in range(0, len(pairs), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(x[at : at + (1 << 16)]) for x in (pairs, n)], ["pair", "n"])

    packed = linked.where(F.col("bucket").isNotNull()).select("pairs", "documents")
    counts = packed.mapInArrow(summed, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("documents"))
    counts = counts.select("pair", F.expr(f"pair div {b_size}").cast("int").alias("a_id"), (F.col("pair") % b_size).cast("int").alias("b_id"), "documents")
    highest = F.max("documents").over(Window.partitionBy("a_id"))  # an A id has at most as many pairs as there are B ids
    path = fresh_dir(linked.sparkSession, "pair-counts")
    counts.withColumn("best", F.col("documents") == highest).write.parquet(path)
    return linked.sparkSession.read.parquet(path)


def _looked_up(links: pa.Table, counts: pa.Table) -> pa.Table:
    """For each text with links here: how many have a best count, and the sum of all counts."""
    order = np.argsort(counts["pair"].to_numpy())
    known, n, best = (counts[c].to_numpy()[order] for c in ("pair", "documents", "best"))
    out = [(np.zeros(0, np.int64),) * 3]
    for first, pairs, entries in zip(links["row"].to_pylist(), links["pairs"], links["links"]):
        at = np.searchsorted(known, np.frombuffer(pairs.as_buffer(), "<i8"))
        text, place, uses = np.frombuffer(entries.as_buffer(), "<u4").reshape(3, -1).astype(np.int64)
        if len(text):
            begins = np.flatnonzero(np.diff(text, prepend=-1))
            at = at[place]
            out.append((first + text[begins], np.add.reduceat(uses * best[at], begins), np.add.reduceat(uses * n[at], begins)))
    return pa.table([np.concatenate(c) for c in zip(*out)], ["row", "n_best", "count_sum"])


def text_measures(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct text with its measures, those against the corpus-wide counts included."""
    links = linked.where(F.col("bucket").isNotNull()).select("row", "bucket", "pairs", "links")
    size = links.agg(F.sum(F.octet_length("pairs") + F.octet_length("links"))).first()[0] or 0
    parts = size // (BUCKETS * PART_BYTES) + 1
    left = links.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")).groupBy("bucket", "part")
    spread = counts.select(
        (F.col("a_id") % BUCKETS).alias("bucket"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<int>")).alias("part"),
        "pair", "documents", "best",
    )
    found = left.cogroup(spread.groupBy("bucket", "part")).applyInArrow(_looked_up, "row long, n_best long, count_sum long")
    sums = found.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return linked.where(F.col("print").isNotNull()).join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "print", "copies", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def compare(documents: DataFrame, definition: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """The measures of every document by doc_id, and the corpus-wide counts of linked ids."""
    linked = link(documents, definition, model)
    counts = pair_counts(linked, SentencePieceProcessor(model_proto=model).get_piece_size())
    path = fresh_dir(documents.sparkSession, "text-measures")
    text_measures(linked, counts).write.parquet(path)
    measures = documents.sparkSession.read.parquet(path)
    # Fewer than COMMON texts can each be held by more than one in COMMON documents.
    common = F.col("copies") * COMMON > (measures.agg(F.sum("copies")).first()[0] or 0)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    named = documents.select("doc_id", _print(text).alias("print"))
    hot = F.broadcast(measures.where(common))
    often = named.join(hot, "print")
    rest = named.join(hot, "print", "left_anti").join(measures.where(~common), "print")
    return often.union(rest).drop("print", "copies"), counts
