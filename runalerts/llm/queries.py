"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runalerts.llm import importance, sharding
from runalerts.llm import quality as quality_rules
from runalerts.llm import toxicity as toxic_voters
from runalerts.llm.jaccard import similar
from runalerts.llm.packing import pack
from runalerts.llm.permutation_index import nearest
from runalerts.llm.sentence_pieces import decode_ids, encode, without_front
from runalerts.llm.suffix_levels import find_repeats, kept_bytes
from runalerts.llm.tag_paths import extract
from runalerts.llm.text_arrays import small_batches
from runalerts.llm.token_counts import token_count
from runalerts.llm.token_links import compare
from runalerts.llm.warc import find_captures, write_archive
from runalerts.session import fresh_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures, likelihood-ratio score and decision for every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    ratios = quality_rules.fit(documents, _table(spark, folder, "labels"))
    return documents.select("doc_id", quality_rules.quality(F.col("text"), ratios).alias("q")).select("doc_id", "q.*")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction for every document, learned outside the held-out fold."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    score = toxic_voters.toxicity(F.col("text"), toxic_voters.fit(documents, _table(spark, folder, "labels")))
    scored = documents.select("doc_id", toxic_voters.is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near copies and the number of documents it is similar to."""
    return similar(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def _digest(text: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for body, spans in zip(text.cast(pa.binary()).to_pylist(), removed.to_pylist()):
        kept = kept_bytes(body or b"", spans)
        size = len(body or b"")
        out.append((size, size - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in out], kinds[i]) for i in range(4)], names)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it an earlier document holds, and a digest of what remains."""
    marked = find_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    digest = F.arrow_udf(_digest, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    return marked.select("doc_id", digest("text", "removed").alias("d")).select("doc_id", "d.*")


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Definition of a tokenizer, by default from the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its training sequence and its offset there."""
    return pack(_table(spark, folder, "documents"), read_tokenizer())


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, with its length in characters."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as found by its URL in a fresh archive: payload size, digest and kind of record."""
    archive, pages = fresh_dir(spark, "archive"), _table(spark, folder, "pages")
    return find_captures(write_archive(pages, archive), archive, pages).drop("url", "payload")


def read_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """Content of a SentencePiece model file, by default from the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and a digest of the text that they decode to."""
    model = read_pieces()

    @F.arrow_udf("struct<n_tokens:bigint,text:string>")
    def decoded(ids: pa.Array) -> pa.Array:
        # With the ids as its only argument, Spark runs this in the Python worker that encodes.
        sizes = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
        return pa.StructArray.from_arrays([sizes, decode_ids(ids, model)], ["n_tokens", "text"])

    rows = encode(_table(spark, folder, "documents"), model).select("doc_id", decoded("ids").alias("d"))
    return rows.select("doc_id", "d.n_tokens", F.md5(without_front(F.col("d.text"))).alias("text_md5"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document."""
    return _table(spark, folder, "documents").select("doc_id", token_count(F.col("text"), read_pieces()).alias("n_tokens"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document with its shard and its place there, balanced by bytes through a stored map of virtual slots."""
    measured = sharding.measure(_table(spark, folder, "documents"))
    maps = fresh_dir(spark, "slot-maps")
    sharding.save_map(sharding.slot_map(sharding.slot_sizes(measured), shards), maps, version=1)
    placed = sharding.place(measured, sharding.read_map(spark, maps))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark texts, and the rank of those drawn."""
    drawn = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, measured against the whole corpus."""
    return compare(_table(spark, folder, "documents"), read_tokenizer(), read_pieces())[0]
