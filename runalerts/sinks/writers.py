"""Outbox, ledger and table writers."""

from __future__ import annotations

import gzip as gzip_module
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runalerts import schemas
from runalerts.functions.ids import fresh_prefix
from runalerts.functions.time import utc_date
from runalerts.session import frozen, local_path, on_mounted_disk, path_exists

MESSAGE_FOLDER = "message"


def _file_writer(run_dir: str, gzipped: bool) -> Callable[[Iterable[Row]], None]:
    """Writes (folder, body) rows as files on a mounted disk; a task that runs again replaces its own files.

    The function is an inner one, so that machines without this library can run it.
    """
    def write(messages: Iterable[Row]) -> None:
        for folder, body in messages:
            os.makedirs(folder_path := f"{run_dir}/{MESSAGE_FOLDER}={folder}", exist_ok=True)
            data = f"{body}\n".encode()
            with open(f"{folder_path}/message.json{'.gz' if gzipped else ''}", "wb") as file:
                file.write(gzip_module.compress(data) if gzipped else data)

    return write


def write_outbox(messages: DataFrame, outbox_dir: str, keys: list[str], gzip: bool = False) -> str:
    """Write each message as one JSON object in its own file; returns this run's folder.

    The run gets a new folder ``<outbox_dir>/<uuid>`` and every message a new folder
    below it, named by a fresh random UUID unrelated to the message id, which holds
    exactly one file. Only the message keys are written, NULL fields as JSON null.
    Existing files are never touched.

    Messages are first spread round-robin over the cluster's parallelism, because a
    file per message makes the write cost per file, and a message table that comes
    from one small input file would otherwise be written by a single task.

    On a disk that all machines mount, the tasks write the files themselves: there Spark's writer
    starts several processes per file to set permissions, which takes far longer than the message.
    The folder names are fixed beforehand, so a repeated task adds no second file.
    """
    spark = messages.sparkSession
    run_dir = f"{outbox_dir.rstrip('/')}/{uuid.uuid4()}"
    spread = messages.select(*keys).repartition(spark.sparkContext.defaultParallelism)
    named = spread.withColumn(MESSAGE_FOLDER, fresh_prefix())
    if on_mounted_disk(spark, run_dir):
        bodies = frozen(named.select(MESSAGE_FOLDER, F.to_json(F.struct(*keys), {"ignoreNullFields": "false"})))
        mounted = local_path(run_dir)
        os.makedirs(mounted)
        bodies.foreachPartition(_file_writer(mounted, gzip))
        return run_dir
    (
        named.write.mode("errorifexists")
        .partitionBy(MESSAGE_FOLDER)
        .option("ignoreNullFields", "false")
        .option("compression", "gzip" if gzip else "none")
        .json(run_dir)
    )
    return run_dir


def write_failure_outbox(messages: DataFrame, outbox_dir: str) -> str:
    """Failure messages, uncompressed."""
    return write_outbox(messages, outbox_dir, schemas.FAILURE_MESSAGE_KEYS, gzip=False)


def write_success_outbox(messages: DataFrame, outbox_dir: str) -> str:
    """Completion messages, gzip-compressed, five keys only."""
    return write_outbox(messages, outbox_dir, schemas.SUCCESS_MESSAGE_KEYS, gzip=True)


def _ledger_frame(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows in the ledger's declared column order and types, instants to milliseconds."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        if isinstance(field.dataType, T.TimestampType):
            col = F.date_trunc("millisecond", col)
        cols.append(col.alias(field.name))
    return rows.select(*cols)


def append_ledger(rows: DataFrame, ledger_path: str, schema: T.StructType) -> None:
    """Append ``rows`` to a Parquet ledger; earlier files stay as they are."""
    _ledger_frame(rows, schema).write.mode("append").parquet(ledger_path)


def append_failure_ledger(rows: DataFrame, ledger_path: str) -> None:
    append_ledger(rows, ledger_path, schemas.FAILURE_LEDGER)


def append_success_ledger(rows: DataFrame, ledger_path: str) -> None:
    append_ledger(rows, ledger_path, schemas.SUCCESS_LEDGER)


def ensure_ledger(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """Create an empty ledger at ``path`` if nothing is there; True when it was created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return True


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new Parquet table; fails rather than replace an existing one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_history(runs: DataFrame, path: str) -> None:
    """Write run history partitioned by UTC completion date, for pruned daily reads.

    Rows are range-partitioned on completion time, so a busy day is split over several
    tasks instead of landing in one, each task writes a contiguous time range (one or
    two date folders), and row-group statistics within the files prune further. Rows
    without a completion time go to the NULL-date partition; their schedule and id spread them.
    """
    dated = runs.select(*schemas.HISTORY_COLUMNS).withColumn(schemas.HISTORY_PARTITION, utc_date(F.col("completed_time")))
    (
        dated.repartitionByRange("completed_time", "scheduled_time", "query_id")
        .sortWithinPartitions("completed_time")
        .write.mode("errorifexists")
        .partitionBy(schemas.HISTORY_PARTITION)
        .parquet(path)
    )
