"""Streams over a folder of run-history Parquet files.

Each stream keeps its durable state in tables, not in executor memory: the failure
stream in the failure ledger, the completion stream in the success ledger and in a table
of counts per batch, graph and day, the dedupe stream in its own output table. A micro-batch
re-run after a crash therefore skips what its first attempt already committed, and a
restart from the checkpoint neither skips nor repeats committed batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runalerts import schemas
from runalerts.functions.time import local_date
from runalerts.operators.completion import label_dates, max_ledger_id, success_runs
from runalerts.operators.exclusion import exclude_notified_dates, exclude_notified_runs
from runalerts.operators.failures import FAILURE_LEDGER_COLUMNS, number_failures, project_failures
from runalerts.operators.mapping import join_team, team_mapping
from runalerts.operators.messages import failure_messages, success_messages
from runalerts.operators.numbering import number_rows
from runalerts.operators.selection import failure_scope, filter_since
from runalerts.plans.jobs import read_mapping
from runalerts.session import frozen, maybe_broadcast, shared_dir
from runalerts.settings import UTC, DEFAULT_SETTINGS, Settings
from runalerts.sinks.stored_history import DAY, DIGEST, append_stored, compact, in_days, read_stored, rows_per_day
from runalerts.sinks.writers import (
    append_failure_ledger,
    append_success_ledger,
    write_failure_outbox,
    write_success_outbox,
)
from runalerts.sources.readers import read_parquet_or_empty, scan_failure_ledger, scan_success_ledger


def history_stream(spark: SparkSession, history_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The run history folder as a stream, under the declared schema."""
    reader = spark.readStream.schema(schemas.TASK_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(history_dir)


def _start(stream: DataFrame, name: str, checkpoint: str, handler, available_now: bool) -> StreamingQuery:
    shared_dir(stream.sparkSession)
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_failure_alerts(
    spark: SparkSession,
    history_dir: str,
    mapping_path: str,
    ledger_path: str,
    outbox_dir: str,
    routes: DataFrame,
    checkpoint: str,
    since: dt.datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Report every failure of a mapped task once, as soon as its row arrives.

    No day window and no lateness cutoff: a failure that completed after the last poll
    of its day, or arrives days late, is still reported. Each micro-batch re-reads the
    mapping, drops run ids already in the ledger (which holds earlier batches too),
    numbers the rest, writes their messages and then appends them to the ledger.
    """
    since = since or settings.stream_since

    def handle(batch: DataFrame, batch_id: int) -> None:
        as_of = dt.datetime.now(UTC)
        # Copies within the batch go before the mapping join, which may rightly give a run several rows.
        runs = failure_scope(batch, settings.failure).dropDuplicates(schemas.HISTORY_COLUMNS)
        if since is not None:
            runs = filter_since(runs, since)
        mapping = team_mapping(read_mapping(spark, mapping_path), settings.failure)
        joined = join_team(runs, mapping, settings.broadcast_row_limit)
        shaped = project_failures(joined, as_of).where(F.col("query_id").isNotNull())
        ledger = scan_failure_ledger(spark, ledger_path)
        fresh = exclude_notified_runs(shaped, ledger, drop_null_keys=True, row_limit=settings.broadcast_row_limit)
        pending = number_failures(fresh).select(*FAILURE_LEDGER_COLUMNS)
        if pending.count():
            write_failure_outbox(failure_messages(pending, routes, as_of, settings), outbox_dir)
            append_failure_ledger(pending, ledger_path)

    stream = history_stream(spark, history_dir, max_files_per_trigger)
    return _start(stream, "failure_alerts", checkpoint, handle, available_now)


SUCCESS_COUNTS = T.StructType([
    T.StructField("batch", T.LongType(), True),
    T.StructField("root_task_id", T.StringType(), True),
    T.StructField("count_task", T.LongType(), True),
    T.StructField("completed_time", T.TimestampType(), True),
    T.StructField("local_date", T.DateType(), True),
])


def success_totals(spark: SparkSession, counts_path: str, days: DataFrame, row_limit: int) -> DataFrame:
    """Successes so far of the given (root_task_id, local_date) pairs, from the counts of all batches.

    Only the folders of the dates asked for are read. A batch that was run again wrote the same rows
    again, which count once.
    """
    span = days.agg(F.min("local_date").alias("lo"), F.max("local_date").alias("hi")).first()
    counts = read_parquet_or_empty(spark, counts_path, SUCCESS_COUNTS)
    counts = counts.where(F.col("local_date").between(F.lit(span["lo"]), F.lit(span["hi"]))).distinct()
    asked = maybe_broadcast(days.select("root_task_id", "local_date"), row_limit)
    return counts.join(asked, ["root_task_id", "local_date"], "left_semi").groupBy("root_task_id", "local_date").agg(
        F.sum("count_task").alias("count_task"), F.max("completed_time").alias("completed_time")
    )


def stream_success_notices(
    spark: SparkSession,
    history_dir: str,
    calendar_raw: DataFrame,
    ledger_path: str,
    outbox_dir: str,
    routes: DataFrame,
    checkpoint: str,
    settings: Settings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running per-graph, per-local-day success counts; notify when a count is seen at the expected value.

    Each micro-batch appends its own counts, under its batch id, to a table in the checkpoint folder and
    adds up those of the graphs and days that it touched. Nothing is held in the state store, so a
    stream that runs for years needs no more memory than on its first day, and a success counts however
    late it arrives. Like a poll, a micro-batch that jumps past the expected value never shows it; the
    success ledger makes each (graph, day) notify once.
    """
    rules = settings.completion
    labels = label_dates(calendar_raw, settings).withColumnRenamed("calendar_date", "local_date")
    counts_path = f"{checkpoint.rstrip('/')}/success-counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        as_of = dt.datetime.now(UTC)
        counted = frozen(success_runs(batch, settings).groupBy("root_task_id", "local_date").agg(
            F.count(F.lit(1)).alias("count_task"), F.max("completed_time").alias("completed_time")
        ))
        if counted.isEmpty():
            return
        stamped = counted.withColumn("batch", F.lit(batch_id).cast("long"))
        stamped.repartition("local_date").write.mode("append").partitionBy("local_date").parquet(counts_path)
        totals = success_totals(spark, counts_path, counted, settings.broadcast_row_limit)
        ledger = scan_success_ledger(spark, ledger_path)
        at_expected = totals.where(F.col("count_task") == F.lit(rules.expected))
        fresh = exclude_notified_dates(at_expected, ledger, settings.tz, settings.broadcast_row_limit)
        notices = fresh.join(F.broadcast(labels), "local_date").select(
            "day", "completed_time", "count_task", F.lit(as_of).alias("load_time"), "root_task_id"
        )
        numbered = number_rows(notices, [F.col("root_task_id"), F.col("day")], start=max_ledger_id(ledger) + 1)
        numbered = numbered.select(*schemas.SUCCESS_LEDGER_COLUMNS)
        if numbered.count():
            write_success_outbox(success_messages(numbered, routes, as_of, settings), outbox_dir)
            append_success_ledger(numbered, ledger_path)

    stream = history_stream(spark, history_dir, max_files_per_trigger)
    return _start(stream, "success_notices", checkpoint, handle, available_now)


def row_digest(cols: list[str]) -> F.Column:
    """128-bit digest of a history row; equal rows (NULL equal to NULL) get equal digests.

    Instants enter as epoch microseconds, so the digest does not depend on the session
    time zone, and NULL is kept apart from the text 'null'.
    """
    parts = [
        F.unix_micros(F.col(c)).alias(c) if schemas.TASK_HISTORY[c].dataType == T.TimestampType() else F.col(c)
        for c in cols
    ]
    return F.md5(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}))


def not_stored(rows: DataFrame, seen: DataFrame, row_limit: int) -> DataFrame:
    """The rows that ``seen``, the stored history of some days, doesn't hold; both carry their digest.

    Short keys made of the digests find the few rows that may be stored. Only these are compared with the
    stored ones on all columns (NULL-safe), so equal keys of different rows lose nothing.
    """
    key = F.xxhash64(DIGEST)
    keyed = rows.withColumn("_key", key)
    stored = seen.withColumn("_key", key)
    known = frozen(stored.select("_key").join(keyed.select("_key"), "_key", "left_semi").distinct())
    known = maybe_broadcast(known, row_limit)
    doubtful = keyed.join(known, "_key", "left_semi")
    stored = stored.join(known, "_key", "left_semi")
    same = [doubtful["_key"] == stored["_key"], *[doubtful[c].eqNullSafe(stored[c]) for c in schemas.HISTORY_COLUMNS]]
    return keyed.join(known, "_key", "left_anti").unionByName(doubtful.join(stored, same, "left_anti")).drop("_key")


def stream_dedupe_task_history(
    spark: SparkSession,
    history_dir: str,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    tz: str = "UTC",
    slack: int = 16,
) -> StreamingQuery:
    """Append each distinct run row to the stored history at ``output_path`` exactly once, however late its copy.

    The history is the memory of what was seen, in one folder per completion date in ``tz``, and
    carries a digest of each row. Days of a batch that have over ``slack`` times the files they need
    are compacted after it. Rows of days that the history doesn't hold yet are new; those of other days
    are looked up by digest, and compared on all columns where a digest was seen. New rows are shuffled
    once, into the files of their days, where repeats within the batch meet.

    State therefore lives in the table, not in executor memory, and a batch without
    late rows reads none of it.
    """
    cols = schemas.HISTORY_COLUMNS

    def handle(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn(DAY, local_date(F.col("completed_time"), tz))
        counts = rows_per_day(dated)
        rows = dated.withColumn(DIGEST, row_digest(cols))
        seen = read_stored(spark, output_path).where(in_days(counts))
        # Equal rows share their day, so only days that are stored already can hold copies.
        begun = in_days(rows_per_day(seen))
        late = not_stored(rows.where(begun), seen, DEFAULT_SETTINGS.broadcast_row_limit)
        append_stored(rows.where(~begun).unionByName(late), output_path, counts)
        compact(spark, output_path, in_days(counts), slack)

    stream = history_stream(spark, history_dir, max_files_per_trigger)
    return _start(stream, "dedupe_task_history", checkpoint, handle, available_now)


def read_deduped(spark: SparkSession, output_path: str) -> DataFrame:
    """The dedupe stream's output with the history columns only."""
    return read_stored(spark, output_path).select(*schemas.HISTORY_COLUMNS)
