"""Texts of an Arrow column as NumPy arrays: words, prefixes and n-grams by 64-bit hashes.

Everything works on the UTF-8 bytes of many texts at once. A running polynomial over the
bytes gives the hash of any stretch in constant time, so words, word prefixes and lines
cost a few array operations instead of a Python loop. Hashes are the same in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 19
BATCH_BYTES = "4m"
CACHED_UNITS = 500_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def small_batches(spark: SparkSession) -> None:
    """Pass texts to Python a few megabytes at a time, unless the session sets a size of its own.

    Spark's default of 64 MB is held several times over, by the executor and by each Python worker.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, BATCH_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close inputs give unrelated outputs."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Texts:
    """The bytes of several texts end to end; text i covers ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        self._sums: np.ndarray | None = None
        self._inverse: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes in each ``starts:ends``; equal bytes give equal hashes."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTE_CODES[self.data] * _powers(_BASE, len(self.data)), out=self._sums[1:])
            self._inverse = _powers(_INVERSE, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def stretches(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of ``inside`` bytes within one text."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        starts = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return starts, ends, np.searchsorted(self.bounds, starts, side="right") - 1


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in order, in groups of about ``size`` bytes; a longer text is alone. NULL counts as empty."""
    if not len(column):
        return
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(data[offsets[first] : offsets[last]], (offsets[first : last + 1] - offsets[first]).astype(np.int64))
        first = last


def ngrams(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``n`` words that lies within one text."""
    if len(words) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    size = len(words) - n + 1
    total = np.zeros(size, np.uint64)
    for j in range(n):
        total = total * _STEP + words[j : j + size]
    at = np.flatnonzero(owner[:size] == owner[n - 1 :])
    return mix(total[at]), at


class Encoded:
    """Ids of units that were encoded before, as arrays: by the sorted hashes of the units' bytes.

    New units go to a small table, which is merged into the large one when it has grown to a part of
    it. A large table that is over the bound keeps only the units that were found since the last merge.
    """

    def __init__(self, bound: int = CACHED_UNITS) -> None:
        self.bound = bound
        self.tables = [self._empty(), self._empty()]
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.met = np.zeros(0, bool)

    @staticmethod
    def _empty() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each hash begin, -1 if it is not known, and how many they are."""
        begins, sizes = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
        for large, (known, at, size) in zip((True, False), self.tables):
            if not len(known):
                continue
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            place = place[hit]
            begins[hit], sizes[hit] = at[place], size[place]
            if large:
                self.met[place] = True
        return begins, sizes

    def _merge(self) -> None:
        (hashes, begins, sizes), new = self.tables
        if len(hashes) > self.bound:
            hashes, begins, sizes = hashes[self.met], begins[self.met], sizes[self.met]
        place = np.searchsorted(hashes, new[0])
        hashes, begins, sizes = (np.insert(a, place, b) for a, b in zip((hashes, begins, sizes), new))
        total = int(sizes.sum())
        if total < self.used:
            ends = np.cumsum(sizes)
            self.ids = self.ids[np.arange(total) + np.repeat(begins - (ends - sizes), sizes)]
            begins, self.used = ends - sizes, total
        self.tables = [(hashes, begins, sizes), self._empty()]
        self.met = np.zeros(len(hashes), bool)

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the ids of new units, end to end; ``hashes`` are sorted and not known yet."""
        if len(self.tables[1][0]) > max(1 << 15, len(self.tables[0][0]) // 4):
            self._merge()
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(self.used + 2 * len(ids), np.uint32)])
        self.ids[self.used : self.used + len(ids)] = ids
        place = np.searchsorted(self.tables[1][0], hashes)
        new = hashes, self.used + np.cumsum(sizes) - sizes, sizes
        self.tables[1] = tuple(np.insert(a, place, b) for a, b in zip(self.tables[1], new))
        self.used += len(ids)


def end_to_end(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The arrays as one, and their sizes."""
    return np.concatenate([np.zeros(0, np.uint32), *arrays]).astype(np.uint32, copy=False), np.array([len(a) for a in arrays], np.int64)


def encode_units(
    texts: Texts,
    starts: np.ndarray,
    known: Encoded,
    encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts that fall apart into units at ``starts``: all ids end to end, and where each text's ids start.

    ``encode`` gives the ids of distinct units end to end, and how many each unit has. ``known`` keeps
    them for the next texts, up to a bound.
    """
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
    ends = np.append(starts[1:], len(texts.data))
    hashes, first, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
    new = np.flatnonzero(known.find(hashes)[0] < 0)
    if len(new):
        body = texts.data.tobytes()
        units = [body[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        known.add(hashes[new], *encode(units))
    begins, sizes = known.find(hashes)
    begins, counts = begins[which], sizes[which]
    total = np.cumsum(counts)
    take = np.arange(total[-1]) + np.repeat(begins - (total - counts), counts)
    return known.ids[take], np.concatenate(([0], total))[np.searchsorted(starts, texts.bounds)]
