"""Prepare a document corpus for training: filter, remove copies, pack.

Every stage takes (spark, docs, folder) and returns a DataFrame; ``folder`` holds the labels that
the filters learn from. Results are written between the stages, so each one starts from files.
The last stage returns the pieces of the packed sequences with their token ids, all others the
columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runalerts.llm.jaccard import keep_one_of_each
from runalerts.llm.packing import pack
from runalerts.llm.quality import keep_good
from runalerts.llm.queries import read_tokenizer
from runalerts.llm.suffix_levels import without_repeats
from runalerts.llm.text_arrays import small_batches
from runalerts.llm.toxicity import keep_civil
from runalerts.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that fail the base rules or read unlike the trusted ones."""
    small_batches(spark)
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject toxic documents."""
    small_batches(spark)
    return keep_civil(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds."""
    small_batches(spark)
    return without_repeats(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    small_batches(spark)
    return pack(docs, read_tokenizer(), with_ids=True)


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("near_copies", near_copies),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
