"""Removal of passages that an earlier document already holds, by a family of suffix arrays.

A byte is removed when a string of ``MATCH`` bytes that covers it also starts in a document
with a smaller id. Texts are judged as they came in, so the order of the work does not matter.

The suffixes are spread over tasks by content. Every string of ``MATCH`` bytes is named after
its anchor, the 16-byte gram in it with the smallest hash, so equal strings have equal anchors
and meet in one task. Consecutive strings share an anchor and travel as one stretch of text.

1. Blocks of documents announce their anchors as 32-bit values; anchors that no other document
   has need no further work.
2. Blocks send the text around the remaining anchors, once per distinct stretch and block.
3. Each task takes its suffixes in batches, in document order. A batch gets a sorted suffix
   array, is scanned against the levels that stand already, and becomes a level; levels of equal
   size merge, so there are never more than the logarithm of the number of batches.
4. The answers go back to the blocks as one bit per string, and the blocks mark their bytes.

Suffixes are compared by a 64-bit hash of their first ``MATCH`` bytes.

Defined results: a NULL text is empty; texts under ``MATCH`` bytes keep everything. A document
without an id comes last. Rows with the same id never remove each other's text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runalerts.llm.text_arrays import Texts, mix, slices

MATCH = 50
GRAM = 16
BUCKET_BYTES = 3 << 20
LEAST_BUCKETS = 64
BLOCK_BYTES = 1 << 20
BATCH = 1 << 18
LAST = np.iinfo(np.int64).max
SPANS = "array<struct<start:bigint,end:bigint>>"


@dataclass
class Levels:
    """Sorted suffix arrays of growing size; each suffix comes with the smallest document that has it."""

    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)

    def add(self, keys: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """Which suffixes of a new batch an earlier document has; batches come in document order."""
        order = np.lexsort((documents, keys))
        sorted_keys = keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = sorted_keys[1:] != sorted_keys[:-1]
        level = sorted_keys[new], documents[order][new]
        group = np.cumsum(new) - 1
        first = level[1].copy()
        for old_keys, old_documents in self.levels:
            at = np.minimum(np.searchsorted(old_keys, level[0]), len(old_keys) - 1)
            first = np.where(old_keys[at] == level[0], np.minimum(first, old_documents[at]), first)
        found = np.zeros(len(keys), bool)
        found[order] = first[group] < documents[order]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            old = self.levels.pop()
            merged = np.concatenate([old[0], level[0]])
            order = np.argsort(merged, kind="stable")
            merged = merged[order]
            new = np.ones(len(merged), bool)
            new[1:] = merged[1:] != merged[:-1]
            level = merged[new], np.concatenate([old[1], level[1]])[order][new]
        self.levels.append(level)
        return found


@dataclass
class Stretches:
    """Runs of strings with one anchor: first and last start in the text, document number, and the anchor's hash."""

    first: np.ndarray
    last: np.ndarray
    owner: np.ndarray
    anchor: np.ndarray


def _stretches(texts: Texts) -> Stretches:
    size = len(texts.data)
    if size < MATCH:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, np.zeros(0, np.uint64))
    at = np.arange(size - GRAM + 1)
    grams = texts.hashes(at, at + GRAM)
    # Hash above, place below: the smallest value names the leftmost smallest gram.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, wanted = 1, MATCH - GRAM + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(size + 1, bool)
    for low, high in zip(texts.bounds[:-1], texts.bounds[1:]):
        whole[max(low, high - MATCH + 1) : high] = False
    starts = np.flatnonzero(whole[: len(anchors)])
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = starts[new]
    last = starts[np.concatenate((new[1:], [True]))] if len(starts) else first
    owner = np.searchsorted(texts.bounds, first, side="right") - 1
    return Stretches(first, last, owner, mix(grams[anchors[new]]))


def _answers(replies: pa.Table, kind: int) -> dict[int, np.ndarray]:
    """The bits of each bucket's answers of one kind."""
    rows = replies.filter(pa.compute.equal(replies["kind"], kind))
    return {b: np.unpackbits(np.frombuffer(x, np.uint8)) for b, x in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist())}


@dataclass
class Block:
    """Some documents and what their strings ask of the buckets."""

    texts: Texts
    ids: np.ndarray
    buckets: int

    def __post_init__(self) -> None:
        self.runs = _stretches(self.texts)
        self.anchors, self.which = np.unique(self.runs.anchor, return_inverse=True)
        self.home = ((self.anchors >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int64)
        self.order = np.argsort(self.home, kind="stable")

    def announce(self) -> list[tuple[int, bytes]]:
        """For each bucket, the low halves of the distinct anchors."""
        homes, starts = np.unique(self.home[self.order], return_index=True)
        low = (self.anchors[self.order] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        return [(int(b), part.tobytes()) for b, part in zip(homes, np.split(low, starts[1:]))]

    def choose(self, replies: pa.Table) -> None:
        """Find the stretches whose anchor another document may have, and one of each among equal stretches."""
        shared = np.zeros(len(self.anchors), bool)
        answers = _answers(replies, 1)
        homes, starts = np.unique(self.home[self.order], return_index=True)
        for home, part in zip(homes, np.split(self.order, starts[1:])):
            shared[part] = answers[int(home)][: len(part)]
        ids = self.ids[self.runs.owner]
        low, high = np.full(len(self.anchors), LAST), np.full(len(self.anchors), np.iinfo(np.int64).min)
        np.minimum.at(low, self.which, ids)
        np.maximum.at(high, self.which, ids)
        self.open = np.flatnonzero((shared | (low < high))[self.which])
        stretch = self.texts.hashes(self.runs.first[self.open], self.runs.last[self.open] + MATCH)
        order = np.lexsort((ids[self.open], stretch))
        _, at, self.group = np.unique(stretch[order], return_index=True, return_inverse=True)
        self.open = self.open[order]
        heads = self.open[at]
        # Heads in the order of their buckets; ``place`` leads from a group to its head there.
        by_home = np.argsort(self.home[self.which[heads]], kind="stable")
        self.heads = heads[by_home]
        self.place = np.empty_like(by_home)
        self.place[by_home] = np.arange(len(by_home))

    def ask(self) -> list[tuple[int, bytes, bytes, bytes]]:
        """For each bucket: document ids, lengths and text of the distinct stretches."""
        out = []
        homes, starts = np.unique(self.home[self.which[self.heads]], return_index=True)
        for home, part in zip(homes, np.split(self.heads, starts[1:])):
            lengths = self.runs.last[part] + MATCH - self.runs.first[part]
            ends = np.cumsum(lengths)
            take = np.arange(ends[-1]) + np.repeat(self.runs.first[part] - (ends - lengths), lengths)
            ids = self.ids[self.runs.owner[part]]
            out.append((int(home), ids.tobytes(), lengths.astype(np.int32).tobytes(), self.texts.data[take].tobytes()))
        return out

    def removed(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document number of each run of bytes to remove, counted in the block."""
        answers = _answers(replies, 2)
        runs, cover = self.runs, np.zeros(len(self.texts.data) + 1, np.int32)
        homes, starts = np.unique(self.home[self.which[self.heads]], return_index=True)
        counts = (runs.last - runs.first + 1)[self.heads]
        bits = [answers[int(h)][: counts[p].sum()] for h, p in zip(homes, np.split(np.arange(len(counts)), starts[1:]))]
        bits = np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)
        begins = np.cumsum(counts) - counts
        ids, head = self.ids[runs.owner[self.open]], self.place[self.group]
        earlier = ids > self.ids[runs.owner[self.heads[head]]]
        length = counts[head]
        ends = np.cumsum(length)
        offset = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length, length)
        found = np.repeat(earlier, length) | bits[np.repeat(begins[head], length) + offset]
        at = (np.repeat(runs.first[self.open], length) + offset)[found]
        np.add.at(cover, at, 1)
        np.add.at(cover, at + MATCH, -1)
        return self.texts.stretches(np.cumsum(cover)[:-1] > 0)


def _find_shared(table: pa.Table) -> pa.Table:
    """For one bucket: which announced anchors at least two blocks have."""
    parts = [np.frombuffer(x, np.uint32) for x in table["low"].to_pylist()]
    _, inverse, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(counts[inverse] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return _replies(table, 1, shared)


def _find_earlier(table: pa.Table) -> pa.Table:
    """For one bucket: which strings an earlier document has."""
    ids = [np.frombuffer(x, np.int64) for x in table["ids"].to_pylist()]
    lengths = np.concatenate([np.frombuffer(x, np.int32) for x in table["lengths"].to_pylist()]).astype(np.int64)
    texts = Texts(np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8), np.concatenate(([0], np.cumsum(lengths))))
    counts = lengths - MATCH + 1
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1]) + np.repeat(texts.bounds[:-1] - (ends - counts), counts)
    keys, documents = texts.hashes(starts, starts + MATCH), np.repeat(np.concatenate(ids), counts)
    found, levels, order = np.zeros(len(keys), bool), Levels(), np.argsort(documents, kind="stable")
    for low in range(0, len(order), BATCH):
        batch = order[low : low + BATCH]
        found[batch] = levels.add(keys[batch], documents[batch])
    per_block = np.add.reduceat(counts, np.cumsum([0, *(len(x) for x in ids[:-1])]))
    return _replies(table, 2, np.split(found, np.cumsum(per_block)[:-1]))


def _replies(table: pa.Table, kind: int, bits: list[np.ndarray]) -> pa.Table:
    columns = [table["block"], table["bucket"], pa.array([kind] * len(bits), pa.int32()), pa.array([np.packbits(b).tobytes() for b in bits])]
    return pa.table(columns, ["block", "bucket", "kind", "bits"])


def find_repeats(
    documents: DataFrame, text: str = "text", key: str = "doc_id", removed: str = "removed", cut: bool = False
) -> DataFrame:
    """The documents with their columns and one more, ``removed``: the byte ranges that an earlier document holds.

    With ``cut``, the texts come without these ranges.
    """
    schema = documents.schema
    size = documents.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, size // BUCKET_BYTES)

    def pack(batches):
        """Several documents a row, named by their content."""
        for batch in batches:
            at = 0
            for texts in slices(batch.column(text), BLOCK_BYTES):
                part = batch.slice(at, len(texts))
                ids = part.column(key).cast(pa.int64()).fill_null(LAST).to_numpy()
                name = mix(np.array([mix(texts.hashes(texts.bounds[:-1], texts.bounds[1:]) + ids.view(np.uint64)).sum()]))
                rows = pa.StructArray.from_arrays(part.columns, fields=list(part.schema))
                rows = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), rows)
                yield pa.RecordBatch.from_arrays([pa.array(name.view(np.int64)), rows], ["block", "rows"])
                at += len(texts)

    def opened(rows: pa.Array) -> Block:
        ids = rows.field(key).cast(pa.int64()).fill_null(LAST).to_numpy()
        return Block(next(slices(rows.field(text), 1 << 62)), ids, buckets)

    def announce(batches):
        for batch in pack(batches):
            for i, name in enumerate(batch.column("block").to_pylist()):
                found = opened(batch.column("rows")[i].values).announce()
                columns = [pa.array([name] * len(found), pa.int64()), pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "low"])

    def ask(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        found = []
        for rows in blocks["rows"][:1]:
            block = opened(rows.values)
            block.choose(replies)
            found = block.ask()
        name = blocks["block"][0].as_py() if len(blocks) else 0
        columns = [pa.array([name] * len(found), pa.int64()), pa.array([f[0] for f in found], pa.int64())]
        columns += [pa.array([f[i] for f in found], pa.binary()) for i in (1, 2, 3)]
        return pa.table(columns, ["block", "bucket", "ids", "lengths", "text"])

    def mark(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        out = []
        for rows in blocks["rows"]:
            block = opened(rows.values)
            block.choose(replies)
            starts, ends, owner = block.removed(replies)
            spans = pa.StructArray.from_arrays([pa.array(starts - block.texts.bounds[owner]), pa.array(ends - block.texts.bounds[owner])], ["start", "end"])
            bounds = np.searchsorted(owner, np.arange(len(block.texts) + 1)).astype(np.int32)
            columns = [*rows.values.flatten(), pa.ListArray.from_arrays(pa.array(bounds), spans)]
            if cut:
                at = schema.names.index(text)
                columns[at] = _kept_text(columns[at], columns[-1])
            out.append(pa.table(columns, [*schema.names, removed]))
        return pa.concat_tables(out)

    packed = T.StructType([T.StructField("block", T.LongType()), T.StructField("rows", T.ArrayType(schema))])
    blocks = documents.mapInArrow(pack, packed)
    reply = "block long, bucket long, kind int, bits binary"
    announced = documents.mapInArrow(announce, "block long, bucket long, low binary")
    shared = announced.groupBy("bucket").applyInArrow(_find_shared, reply)
    asked = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        ask, "block long, bucket long, ids binary, lengths binary, text binary"
    )
    earlier = asked.groupBy("bucket").applyInArrow(_find_earlier, reply)
    marked = T.StructType([*schema.fields, T.StructField(removed, T._parse_datatype_string(SPANS))])
    replies = shared.union(earlier)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(mark, marked)


def kept_bytes(text: bytes, removed: list[dict] | None) -> bytes:
    """What is left of a text without the removed ranges."""
    out, at = [], 0
    for span in removed or []:
        out.append(text[at : span["start"]])
        at = span["end"]
    return b"".join([*out, text[at:]])


def _kept_text(text: pa.Array, removed: pa.Array) -> pa.Array:
    """The remaining text; characters that a range cuts are left out, NULL stays NULL."""
    rows = zip(text.cast(pa.binary()).to_pylist(), removed.to_pylist())
    kept = [kept_bytes(t, r).decode("utf-8", "ignore").encode() if t and r else t for t, r in rows]
    return pa.array(kept, pa.binary()).view(pa.string())


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with the passages removed that an earlier document holds; all rows and columns stay."""
    mark = "removed" + "_" * max(len(c) for c in documents.columns)
    return find_repeats(documents, removed=mark, cut=True).drop(mark)
