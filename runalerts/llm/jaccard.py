"""Similarity join of documents on word n-grams: MinHash banding, verified on full n-gram sets.

Documents with equal n-gram sets form a class, and one member stands for it. MinHash values
are cut into bands; the number of rows and bands follows from the recall wanted at the
threshold. Classes that share a band hash are candidates, kept as a star around the smallest
class of each bucket, so that a bucket of any size gives one edge per class. The full n-gram
sets then meet once per candidate component, where every pair is compared exactly. Large
components are split into blocks that are compared two at a time by different tasks.

Defined results: a text with fewer words than an n-gram counts as one n-gram. Texts without
words, NULL included, link to nothing. Repeated rows are copies of each other. A document
without an id takes part and never names a group unless no member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.llm.components import components
from runalerts.llm.text_arrays import SPACES, Texts, mix, ngrams, slices
from runalerts.session import frozen, maybe_broadcast

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
HASHES = 256
BLOCK = 512
BROADCAST_ROWS = 1_000_000


def band_plan(threshold: float = THRESHOLD, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows that still find a pair at the threshold with this probability."""
    rows = [r for r in range(1, hashes + 1) if 1 - (1 - threshold**r) ** (hashes // r) >= recall]
    return hashes // max(rows), max(rows)


def _sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, ordered by text and hash, and where each text's part starts."""
    starts, ends, owner = texts.stretches(~SPACES[texts.data])
    words = texts.hashes(starts, ends)
    grams, first = ngrams(words, owner, n)
    owners = owner[first] if len(first) else first
    count = np.bincount(owner, minlength=len(texts))
    for text in np.flatnonzero((count > 0) & (count < n)):
        own = words[owner == text]
        whole = mix(np.array([int("".join(f"{w:016x}" for w in own), 16) % ((1 << 64) - 59)], np.uint64))
        grams, owners = np.append(grams, whole), np.append(owners, text)
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    grams, owners = grams[new], owners[new]
    return grams, np.searchsorted(owners, np.arange(len(texts) + 1))


def _sketches(texts: Texts, n: int, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set size, set fingerprint and band hashes of each text."""
    grams, bounds = _sets(texts, n)
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    prints = np.zeros(len(texts), np.uint64)
    out = np.zeros((len(texts), bands), np.uint64)
    if len(full):
        prints[full] = mix(np.add.reduceat(mix(grams), bounds[full]) + sizes[full].astype(np.uint64))
        low, steps = (grams >> np.uint64(32)).astype(np.uint32), mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
        for i, step in enumerate(steps.tolist()):
            least = np.minimum.reduceat((low ^ np.uint32(step >> 32)) * np.uint32(step % (1 << 32) | 1), bounds[full])
            out[full, i // rows] = mix(out[full, i // rows] + least + np.uint64(i))
    return sizes, prints, out


def sketch(documents: DataFrame, n: int, threshold: float, recall: float) -> DataFrame:
    """Per row: doc_id, text_hash, set fingerprint and band hashes; texts without words have a NULL fingerprint."""
    bands, rows = band_plan(threshold, recall)

    @F.arrow_udf("struct<print:bigint,bands:array<bigint>>")
    def sketched(column: pa.Array) -> pa.Array:
        parts = [_sketches(texts, n, bands, rows) for texts in slices(column)]
        sizes, prints, hashes = (np.concatenate(p) for p in zip(*parts))
        ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * bands)
        lists = pa.ListArray.from_arrays(ends, pa.array(hashes.ravel().view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(prints.view(np.int64), mask=sizes == 0), lists], ["print", "bands"])

    text = F.col("text").cast("string")
    return documents.select("doc_id", F.xxhash64(text).alias("text_hash"), sketched(text).alias("s")).select(
        "doc_id", "text_hash", "s.*"
    )


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of each class with the classes it meets here, and the smallest class it is joined to."""
    group = group.drop_duplicates("print").sort_values("print", ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in group.grams]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    owner, place = owner[shared], (np.cumsum(count > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        part = slice(*np.searchsorted(place, (low, low + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], place[part] - low] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    first, second, block = group.first_block[0], group.second_block[0], group.block.to_numpy()
    if first != second:
        linked &= block[:, None] != block[None, :]
    root = np.arange(len(sets))
    while True:
        best = np.minimum(root, np.where(linked, root[None, :], len(sets)).min(axis=1, initial=len(sets)))
        if (best == root).all():
            break
        root = best
    prints = group.print.to_numpy()
    return pd.DataFrame({"u": prints, "v": prints[root], "links": linked @ group.copies.to_numpy(np.int64)})


def similar(
    documents: DataFrame, n: int = NGRAM_WORDS, threshold: float = THRESHOLD, recall: float = RECALL
) -> DataFrame:
    """One row per document: doc_id, text_hash, class_id (smallest doc_id linked to it, directly or through
    others), n_links (other documents at or above the threshold) and kept (one document of each class)."""
    documents = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = frozen(sketch(documents, n, threshold, recall))
    member = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    classes = rows.where("print is not null").groupBy("print").agg(
        F.count("*").alias("copies"), F.min(member).alias("head"), F.first("bands").alias("bands")
    )
    posted = classes.select("print", F.posexplode("bands").alias("band", "hash"))
    buckets = posted.groupBy("band", "hash").agg(F.min("print").alias("v"), F.count("*").alias("n")).where("n > 1")
    edges = posted.join(buckets, ["band", "hash"]).select(F.col("print").alias("u"), "v")
    candidates = components(edges)
    candidates = candidates.union(candidates.select("v", "v").distinct()).toDF("print", "component")
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    heads = candidates.join(sizes, "component").join(classes.drop("bands"), "print")
    heads = frozen(heads.select("print", "component", "copies", "blocks", "head.doc_id", "head.text_hash"))

    @F.arrow_udf("binary")
    def grams(column: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for texts in slices(column):
            found, bounds = _sets(texts, n)
            out += [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.binary())

    texts = documents.withColumn("text_hash", F.xxhash64("text")).alias("d")
    side = maybe_broadcast(heads, BROADCAST_ROWS).alias("h")
    same = (F.col("d.text_hash") == F.col("h.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("h.doc_id"))
    sets = texts.join(side, same).select("h.print", "component", "copies", "blocks", grams("text").alias("grams"))
    sets = sets.withColumn("block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    met = sets.select(
        "print", "component", "copies", "block", "grams",
        F.least("block", "other").alias("first_block"), F.greatest("block", "other").alias("second_block"),
    )
    compared = frozen(
        met.groupBy("component", "first_block", "second_block").applyInPandas(
            lambda group: _compare(group, threshold), "u long, v long, links long"
        )
    )
    links = compared.groupBy(F.col("u").alias("print")).agg(F.sum("links").alias("links"))
    roots = components(compared.select("u", "v")).toDF("print", "root")
    known = rows.drop("bands").join(classes.select("print", "copies"), "print", "left").join(links, "print", "left")
    known = known.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = classes.join(roots, "print", "left").groupBy(F.coalesce("root", "print").alias("root"))
    named = named.agg(F.min("head").alias("keep"))
    out = known.join(named, "root", "left")
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("text_hash") == F.col("keep.text_hash"))
    return out.select(
        "doc_id", "text_hash",
        F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        (F.col("print").isNull() | is_kept).alias("kept"),
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, with the columns it came with; texts without words all stay."""
    kept = similar(documents).where("kept").select("doc_id", "text_hash").distinct()
    hashed, key = documents.alias("d"), maybe_broadcast(frozen(kept), BROADCAST_ROWS).alias("k")
    text_hash = F.xxhash64(F.col("d.text").cast("string"))
    same = (text_hash == F.col("k.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
    return hashed.join(key, same, "left_semi").dropDuplicates(["doc_id", "text"])
