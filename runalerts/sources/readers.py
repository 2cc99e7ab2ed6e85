"""Readers with declared schemas.

Each reader returns a lazy DataFrame; filters and projections applied afterwards are
pushed into the Parquet scan by Catalyst (``PushedFilters`` / ``ReadSchema`` in plans).
"""

from __future__ import annotations

import gzip
import os
import zlib
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from runalerts import schemas
from runalerts.session import local_path, maybe_broadcast, on_mounted_disk
from runalerts.functions.time import parse_calendar_date
from runalerts.settings import Settings, parse_settings


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet file or folder under a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """As read_parquet, but a path that does not exist yet reads as an empty table."""
    try:
        return read_parquet(spark, path, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def scan_task_history(spark: SparkSession, path: str) -> DataFrame:
    """The nine history columns the failure job uses, values unchanged."""
    return read_parquet(spark, path, schemas.TASK_HISTORY).select(*schemas.FAILURE_HISTORY_COLUMNS)


def read_task_history(spark: SparkSession, path: str) -> DataFrame:
    """All eleven history columns."""
    return read_parquet(spark, path, schemas.TASK_HISTORY)


def scan_graph_history(
    history: DataFrame, roots: list[str] | tuple[str, ...] | DataFrame, row_limit: int = 100_000
) -> DataFrame:
    """Runs of the chosen task graphs, with the columns the completion job uses.

    ``roots`` is a short literal list (pushed into the scan as an IN filter) or a
    DataFrame of root ids, which is deduplicated and joined by a left semi join; up to
    ``row_limit`` roots are broadcast, so the history is not shuffled on its hottest key.
    """
    if isinstance(roots, DataFrame):
        wanted = roots.select(F.col("root_task_id")).where(F.col("root_task_id").isNotNull()).distinct()
        picked = history.join(maybe_broadcast(wanted, row_limit), "root_task_id", "left_semi")
    else:
        picked = history.where(F.col("root_task_id").isin(*roots))
    return picked.select(*schemas.GRAPH_HISTORY_COLUMNS)


def scan_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """Mapping files as three positional text fields, c1..c3, padding kept.

    A new DataFrame is built on every call, so files added since the last run are
    listed and read. There is no header: a header line is data.
    """
    return (
        spark.read.schema(schemas.MAPPING_RAW)
        .option("header", "false")
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_workday_calendar(calendar_raw: DataFrame) -> DataFrame:
    """Calendar with its text dates as dates; a malformed date fails the read."""
    return calendar_raw.select(
        parse_calendar_date(F.col("calendar_date")).alias("calendar_date"),
        F.col("workday"),
    )


def scan_failure_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Failure ledger typed as declared; an absent ledger is empty."""
    return read_parquet_or_empty(spark, path, schemas.FAILURE_LEDGER)


def scan_success_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Success ledger typed as declared; an absent ledger is empty."""
    return read_parquet_or_empty(spark, path, schemas.SUCCESS_LEDGER)


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Settings from a JSON file on any storage that the cluster reads."""
    parts = spark.read.text(path, wholetext=True).collect()
    return parse_settings("".join(row["value"] for row in parts))


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.ROUTES)


def read_poll_times(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.POLL_TIMES)


def read_outbox_messages(spark: SparkSession, path: str) -> DataFrame:
    """Stored message files as (file_name, body, written_at) rows."""
    return read_parquet(spark, path, schemas.OUTBOX_MESSAGES)


def _message_lines(run_dir: str, shares: int) -> Callable[[Iterable[int]], Iterator[str]]:
    """Reads the lines of the message files whose folder names fall into the given shares of a run folder.

    The function is an inner one, so that machines without this library can run it.
    """
    def visible(folder: str) -> Iterator[os.DirEntry]:
        with os.scandir(folder) as entries:
            yield from (entry for entry in entries if not entry.name.startswith((".", "_")))

    def read(wanted: Iterable[int]) -> Iterator[str]:
        for share in wanted:
            for folder in visible(run_dir):
                if zlib.crc32(os.fsencode(folder.name)) % shares != share:
                    continue
                for entry in visible(folder.path):
                    with open(entry.path, "rb") as file:
                        data = file.read()
                    body = gzip.decompress(data) if entry.name.endswith(".gz") else data
                    yield from (line.decode("utf-8", "replace") for line in body.splitlines())

    return read


def read_outbox_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Message files written by an outbox sink run, one row per file, keys as columns.

    On a disk that all machines mount, each task lists the run folder and reads its share of the
    message folders itself. Spark's own file listing holds every file in the driver and starts a
    task for every 32 small files, which takes far longer than reading them. Other storage is
    still listed by Spark, without taking the folder names for column values; compressed files
    are recognised by their extension.
    """
    reader = spark.read.schema(schema)
    mounted = local_path(path.rstrip("/"))
    if on_mounted_disk(spark, path) and os.path.isdir(mounted):
        shares = spark.sparkContext.defaultParallelism
        lines = spark.sparkContext.parallelize(range(shares), shares).mapPartitions(_message_lines(mounted, shares))
        return reader.json(lines).select(*schema.fieldNames())
    return reader.option("recursiveFileLookup", "true").json(path.rstrip("/")).select(*schema.fieldNames())


class Tables:
    """The tables of one data folder, read under their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def task_runs(self) -> DataFrame:
        return read_task_history(self.spark, self.path("task_runs"))

    def mapping_raw(self) -> DataFrame:
        return read_parquet(self.spark, self.path("task_mapping_raw"), schemas.MAPPING_RAW)

    def calendar_raw(self) -> DataFrame:
        return read_parquet(self.spark, self.path("workday_calendar"), schemas.WORKDAY_CALENDAR_RAW)

    def failure_ledger(self) -> DataFrame:
        return scan_failure_ledger(self.spark, self.path("failure_ledger"))

    def success_ledger(self) -> DataFrame:
        return scan_success_ledger(self.spark, self.path("success_ledger"))

    def routes(self) -> DataFrame:
        return read_routes(self.spark, self.path("notification_routes"))

    def poll_times(self) -> DataFrame:
        return read_poll_times(self.spark, self.path("poll_times"))

    def late_deliveries(self) -> DataFrame:
        return read_parquet(self.spark, self.path("late_deliveries"), schemas.LATE_DELIVERIES)

    def outbox_messages(self) -> DataFrame:
        return read_outbox_messages(self.spark, self.path("outbox_messages"))
