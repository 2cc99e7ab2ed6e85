"""Best-fit packing of tokenised documents into training sequences of a fixed length.

A document's ids end with a separator. Documents over the sequence length are cut so that only
the first piece can be short. What is packed are lengths, not documents: the plan needs the
number of pieces of each length, which is a table of at most ``size`` rows however many pieces
there are. The largest piece left leaves a gap, and a single length, else a pair, else three
lengths that fill it exactly are taken as often as the counts allow. Pieces that no exact
combination takes are packed best-fit. Pieces then find their place by length and rank.

Defined results: a NULL or empty text is one piece that holds the separator only. Repeated rows
are packed each on its own. A document without an id keeps a NULL id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from runalerts.llm.text_arrays import SPACES, Encoded, Texts, encode_units, end_to_end, slices
from runalerts.session import frozen

SIZE = 1024
SEPARATOR = 2
RANK_ROWS = 100_000
KEPT_UNITS = 2_000_000


class _Encoder:
    """A byte-level tokenizer that encodes units, with the number of bytes that each id stands for."""

    def __init__(self, definition: str, plain: bool, units: int) -> None:
        self.tokenizer, self.known = Tokenizer.from_str(definition), Encoded(units)
        self.tokenizer.encode_special_tokens = plain
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units end to end, and how many each has.

        No token reaches over a space before a word, so units that begin with one are encoded in one
        go; where each ends follows from the bytes of its ids. Others may join the unit before them,
        which a line break alone would not prevent, and are encoded one by one.
        """
        firm = np.array([len(u) > 1 and u[0] == 32 and u[1] < 128 and not SPACES[u[1]] for u in units])
        ids = np.array(self.tokenizer.encode(b"".join(compress(units, firm)).decode(), add_special_tokens=False).ids, np.uint32)
        ends = np.cumsum([len(u) for u in compress(units, firm)])
        counts = np.diff(np.searchsorted(np.cumsum(self.bytes[ids]), ends, side="right"), prepend=0)
        if firm.all():
            return ids, counts
        alone = (self.tokenizer.encode(u.decode(), add_special_tokens=False).ids for u in compress(units, ~firm))
        loose, loose_sizes = end_to_end([np.array(one, np.uint32) for one in alone])
        sizes = np.zeros(len(units), np.int64)
        sizes[firm], sizes[~firm] = counts, loose_sizes
        out = np.zeros(sizes.sum(), np.uint32)
        of_firm = np.repeat(firm, sizes)
        out[of_firm], out[~of_firm] = ids, loose
        return out, sizes


@lru_cache(maxsize=2)
def _encoder(definition: str, plain: bool, units: int) -> _Encoder:
    return _Encoder(definition, plain, units)


def _units(texts: Texts) -> np.ndarray:
    """Start of each unit: stretches that begin with a space before a word.

    Byte-level tokenizers join a space to the word after it, so no token crosses these places,
    and a unit has the same ids in every text.
    """
    data = texts.data
    if not len(data):
        return np.zeros(0, np.int64)
    ascii_word = (data < 128) & ~SPACES[data]
    before = np.concatenate(([False], ascii_word[:-1]))
    after = np.concatenate((ascii_word[1:], [False]))
    joined = np.concatenate((~SPACES[data[1:]], [False]))
    begins = (data == 32) & (after | (before & joined))
    begins[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    return np.flatnonzero(begins)


def encode(texts: Texts, definition: str, plain: bool = False, units: int = KEPT_UNITS) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and where each text's ids start. Each distinct unit is encoded once.

    ``plain`` takes the names of special tokens inside a text as ordinary text. ``units`` bounds how many
    units are remembered.
    """
    encoder = _encoder(definition, plain, units)
    return encode_units(texts, _units(texts), encoder.known, encoder.encode)


def pieces(documents: DataFrame, definition: str, size: int = SIZE, separator: int = SEPARATOR) -> DataFrame:
    """Cut each document's ids: doc_id, piece, start, length, ids_crc32 and ids (little-endian 32-bit values)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in slices(batch.column("text")):
                ids, bounds = encode(texts, definition)
                out = []
                for i in range(len(texts)):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(separator)).astype("<u4")
                    cuts = [0, *range(len(own) % size or size, len(own) + 1, size)]
                    if len(own) <= size:
                        cuts = [0, len(own)]
                    for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                        part = own[a:b].tobytes()
                        out.append((row + i, piece, a, b - a, zlib.crc32(part), part))
                columns = list(zip(*out))
                names = batch.column("doc_id").take(pa.array(columns[0], pa.int64()))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [names, *(pa.array(c, k) for c, k in zip(columns[1:], kinds))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                row += len(texts)

    schema = T.StructType([documents.schema["doc_id"], *T._parse_datatype_string(
        "piece int, start long, length long, ids_crc32 long, ids binary"
    ).fields])
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(cut, schema)


def _exact(gap: int, counts: np.ndarray) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, large ones first."""
    if counts[gap]:
        return [gap]
    for largest in (None, *np.flatnonzero(counts[:gap])[::-1]):
        # The pairs that fill what is left, by one look at all complements.
        rest = gap if largest is None else gap - int(largest)
        left = counts[: rest + 1].copy()
        if largest is not None and largest <= rest:
            left[largest] -= 1
        small = np.arange(1, rest // 2 + 1)
        fits = small[(left[small] > 0) & (left[rest - small] > (small == rest - small))]
        if len(fits):
            pair = [int(rest - fits[0]), int(fits[0])]
            return pair if largest is None else [int(largest), *pair]
    return None


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with the number of sequences that get it; ``counts[n]`` pieces have length n."""
    counts, size, out, rest = counts.copy(), len(counts) - 1, [], np.zeros_like(counts)

    def take(lengths: list[int]) -> None:
        kinds, uses = np.unique(lengths, return_counts=True)
        times = int((counts[kinds] // uses).min())
        counts[kinds] -= times * uses
        out.append((lengths, times))

    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        found = [] if longest == size else _exact(size - longest, counts)
        counts[longest] += 1
        if found is None:
            rest[longest], counts[longest] = counts[longest], 0
        else:
            take([longest, *found])
    counts = rest
    while counts.any():
        lengths, left, free = [], size, counts.copy()
        while (fits := np.flatnonzero(free[: left + 1])).size:
            lengths.append(int(fits[-1]))
            free[fits[-1]] -= 1
            left -= lengths[-1]
        take(lengths)
    return out


def place(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """The pieces with sequence_id and offset; ``pieces`` has length and is read more than once."""
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    keys, sequences, offsets = [], [], []
    used, first = np.zeros(size + 1, np.int64), 0
    for lengths, times in plan(counts):
        offset = 0
        for length in lengths:
            keys.append((length << 44) + int(used[length]))
            sequences.append(first)
            offsets.append(offset)
            used[length] += times
            offset += length
        first += times
    order = np.argsort(np.array(keys, np.int64))
    starts, sequences, offsets = (np.array(x, np.int64)[order] for x in (keys, sequences, offsets))

    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        key = (length.to_numpy() << 44) + rank.to_numpy()
        at = np.searchsorted(starts, key, side="right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[at] + key - starts[at]), pa.array(offsets[at])], ["s", "o"])

    # Ranks within a length: numbered in groups of bounded size, after the rows of the groups before.
    group = [F.col("length"), F.col("_group")]
    shares = F.create_map(*(F.lit(int(x)) for n in np.flatnonzero(counts) for x in (n, counts[n] // RANK_ROWS + 1)))
    spread = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), shares[F.col("length").cast("int")])
    grouped = frozen(pieces.withColumn("_group", spread)) if counts.any() else pieces.withColumn("_group", F.lit(0))
    before = grouped.groupBy(*group).count().withColumn(
        "_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")
    ).drop("count")
    inside = F.row_number().over(Window.partitionBy(*group).orderBy("doc_id", "piece")) - 1
    ranked = grouped.withColumn("_rank", inside).join(before, ["length", "_group"])
    found = F.arrow_udf(placed, "struct<s:bigint,o:bigint>")(F.col("length"), F.col("_rank") + F.col("_before"))
    ranked = ranked.withColumn("_place", found)
    return ranked.select(*pieces.columns, F.col("_place.s").alias("sequence_id"), F.col("_place.o").alias("offset"))


def pack(documents: DataFrame, definition: str, with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack: one row per piece with its sequence and its place there."""
    cut = pieces(documents, definition)
    if not with_ids:
        return place(frozen(cut.drop("ids")))
    # The ids are as large as the texts, so they are left out while pieces are ranked, and joined to the places.
    cut = frozen(cut.withColumn("_row", F.monotonically_increasing_id()))
    placed = place(cut.drop("ids")).join(cut.select("_row", "ids"), "_row")
    return placed.select(*cut.drop("_row").columns, "sequence_id", "offset")
