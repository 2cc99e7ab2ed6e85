"""SentencePiece encoding and decoding; giant documents are cut and encoded in parallel.

A document of ``CHUNK`` characters or more is cut every ``CHUNK`` characters. A piece may reach over a
cut, so the state at a cut is the piece that stands there; only a few fit the text. Each chunk yields a
transfer from every state at its start to every state at its end: 0 if allowed pieces lead from one to
the other, else minus infinity. These matrices combine by the max-plus product, which is associative;
the product gives the pieces at the cuts, and then every chunk is encoded on its own, up to the end of
the last piece that begins in it. Its ids are those that the model gives for the whole text.

Defined results: NULL and empty texts have no ids. The character that stands for a space in
pieces decodes as a space. Repeated rows are encoded each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runalerts.llm.piece_scores import SPACE, Pieces, load, units, with_front, words_of
from runalerts.llm.text_arrays import Texts, encode_units, end_to_end, slices
from runalerts.session import frozen

CHUNK = 1 << 16


def _encode(texts: Texts, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    def encoded(new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = words_of(new)
        ids = {word: pieces.ids(last) for word, last, _ in pieces.forward(set(words))}
        return end_to_end([ids[word] for word in words])

    return encode_units(texts, units(texts), pieces.known, encoded)


def _packed(column: pa.Array, pieces: Pieces) -> pa.Array:
    """The ids of each text, as little-endian 32-bit values."""
    parts = [pa.array([], pa.binary())]
    for texts in slices(column):
        ids, bounds = _encode(texts, pieces)
        buffers = [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
        parts.append(pa.Array.from_buffers(pa.binary(), len(texts), buffers))
    return pa.concat_arrays(parts)


def states(text: str, cut: int, pieces: Pieces) -> list[tuple[int, int]]:
    """Start and end of each piece that can hold the character before ``cut``, all that reach over it included."""
    if cut == 0:
        return [(0, 0)]
    found = []
    for start in range(max(0, cut - pieces.longest), cut):
        for end in range(cut, min(len(text), start + pieces.longest) + 1):
            part = text[start:end]
            if part in pieces.ranks or end - start == 1:
                found.append((start, end))
    return found


def transfer(text: str, begin: int, end: int, pieces: Pieces) -> np.ndarray:
    """Scores from each state at ``begin`` to each state at ``end``; ``text`` goes on as far as a piece can reach.

    Every segmentation has a break before each word, so the states matter only up to the first one and
    from the last one on.
    """
    breaks = [i for i in range(begin + pieces.longest, end) if text[i] == SPACE != text[i - 1]]
    before, after = states(text, begin, pieces), states(text, end, pieces)

    def ways(start: int, piece: str, stop: int) -> list[str | None]:
        last = [piece]
        pieces.extend(text[start:stop], last, [0])
        return last

    tail = ways(breaks[-1], "", end) if breaks else []
    out = np.full((len(before), len(after)), -np.inf)
    for i, (opened, start) in enumerate(before):
        if breaks:
            alive, begins, last = ways(start, text[opened:start], breaks[0])[-1] is not None, breaks[-1], tail
        else:
            alive, begins, last = True, start, ways(start, text[opened:start], max(start, end))
        for j, (first, stop) in enumerate(after):
            if first < begin or start > end:
                fits = (first, stop) == (opened, start)  # one piece that holds both cuts
            else:
                fits = first >= begins and last[first - begins] is not None and pieces.apart(last[first - begins], text[first:stop])
            if alive and fits:
                out[i, j] = 0
    return out


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Max-plus product of two transfers."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def _borders(group: pd.DataFrame) -> pd.DataFrame:
    """Where each chunk's own pieces begin and end: the state at every cut on the way through all chunks."""
    group = group.sort_values("chunk")
    steps = [np.frombuffer(x).reshape(-1, len(np.frombuffer(e, "<i8"))) for x, e in zip(group.scores, group.ends)]
    after = [np.zeros((steps[-1].shape[1], 1))]  # best scores from each state on, the last chunk's first
    for step in steps[:0:-1]:
        after.append(combine(step, after[-1]))
    state, enter, borders = 0, 0, []
    for step, rest, ends in zip(steps, after[::-1], group.ends):
        state = int(np.argmax(step[state] + rest[:, 0]))
        leave = int(np.frombuffer(ends, "<i8")[state])
        borders.append((enter, leave))
        enter = leave
    return pd.DataFrame({"name": group["name"], "chunk": group.chunk, "enter": [b[0] for b in borders], "leave": [b[1] for b in borders]})


def encode(documents: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """doc_id and ids (little-endian 32-bit values) of every document, in one row at any size."""
    documents = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    giant = F.length("text") >= chunk

    def whole(column: pa.Array) -> pa.Array:
        return _packed(with_front(column), load(model))

    small = documents.where(~giant).select("doc_id", F.arrow_udf(whole, "binary")("text").alias("ids"))
    reach = load(model).longest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = " " + batch.column("text")[row].as_py()
                for i, at in enumerate(range(0, len(text), chunk)):
                    low = max(0, at - reach)
                    values = [i, low, at - low, min(at + chunk, len(text)) - low, text[low : at + chunk + reach]]
                    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.string()]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("name").slice(row, 1), *(pa.array([v], k) for v, k in zip(values, kinds))],
                        ["name", "chunk", "low", "first", "last", "text"],
                    )

    # The name of a row holds for all later steps, so it is materialised, with the giant texts alone.
    giants = frozen(documents.where(giant).withColumn("name", F.monotonically_increasing_id()))
    cuts = giants.select("name", "text").mapInArrow(cut, "name long, chunk int, low long, first int, last int, text string")

    def measured(text: pa.Array, low: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        pieces, out = load(model), []
        for t, at, a, b in zip(text.to_pylist(), low.to_pylist(), first.to_pylist(), last.to_pylist()):
            t = t.replace(" ", SPACE)
            ends = np.array([at + end for _, end in states(t, b, pieces)], "<i8")
            out.append({"scores": transfer(t, a, b, pieces).tobytes(), "ends": ends.tobytes()})
        return pa.array(out, pa.struct([("scores", pa.binary()), ("ends", pa.binary())]))

    scores = F.arrow_udf(measured, "struct<scores:binary,ends:binary>")("text", "low", "first", "last")
    borders = cuts.select("name", "chunk", scores.alias("s")).select("name", "chunk", "s.*").groupBy("name").applyInPandas(
        _borders, "name long, chunk int, enter long, leave long"
    )

    def part(text: pa.Array, low: pa.Array, enter: pa.Array, leave: pa.Array) -> pa.Array:
        rows = zip(text.to_pylist(), low.to_pylist(), enter.to_pylist(), leave.to_pylist())
        return _packed(pa.array([t[a - at : b - at] for t, at, a, b in rows], pa.string()), load(model))

    traced = cuts.join(borders, ["name", "chunk"]).select("name", "chunk", F.arrow_udf(part, "binary")("text", "low", "enter", "leave").alias("ids"))

    def joined(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"name": group["name"].iloc[:1], "ids": [b"".join(group.sort_values("chunk").ids)]})

    large = traced.groupBy("name").applyInPandas(joined, "name long, ids binary")
    return small.union(giants.select("doc_id", "name").join(large, "name").select("doc_id", "ids"))


def decode_ids(ids: pa.Array, model: bytes) -> pa.Array:
    """The text that each row of ids stands for, with the space that encoding put in front."""
    text, out = load(model).text, []
    sizes, joined = np.array([len(t) for t in text]), np.frombuffer(b"".join(text), np.uint8)
    begins = np.cumsum(sizes) - sizes
    for own in ids.fill_null(b""):  # views of the ids, not copies
        pieces = np.frombuffer(own.as_buffer(), "<u4")
        counts = sizes[pieces]
        ends = np.cumsum(counts)
        take = np.arange(counts.sum()) + np.repeat(begins[pieces] - (ends - counts), counts)
        out.append(joined[take].tobytes().decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def without_front(text: Column) -> Column:
    """Decoded text as it was, without the space that encoding put in front."""
    return F.regexp_replace(text, "^ ", "")


def decode(ids: Column, model: bytes) -> Column:
    """The text that ids stand for, as a column."""

    def decoded(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, model)

    return without_front(F.arrow_udf(decoded, "string")(ids))
