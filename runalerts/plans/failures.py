"""Failure-alert queries: pending rows, their numbering, messages, status and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runalerts.functions.ids import stable_message_id
from runalerts.operators import failures as ops
from runalerts.operators import polling, reports
from runalerts.operators.exclusion import exclude_notified_runs as exclude_op
from runalerts.operators.mapping import team_mapping
from runalerts.operators.messages import failure_messages
from runalerts.operators.messages import route_recipients as route_op
from runalerts.operators.selection import completed, failure_scope
from runalerts.schemas import HISTORY_COLUMNS
from runalerts.settings import DEFAULT_SETTINGS, Settings, resolve_as_of
from runalerts.sources.readers import Tables


def _mapping(tables: Tables, settings: Settings) -> DataFrame:
    return team_mapping(tables.mapping_raw(), settings.failure)


def _pending(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(None, settings.failure_as_of)
    return ops.pending_failures(tables.task_runs(), _mapping(tables, settings), tables.failure_ledger(), as_of, settings)


def pending_failures(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Today's unreported failures of mapped tasks, as numbered ledger rows; writes nothing."""
    return _pending(spark, tables_dir, settings)


def snapshot_pending(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The pending rows materialised once; re-reading them after a ledger append gives the same rows."""
    return _pending(spark, tables_dir, settings)


def project_failures(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mapped in-scope failures of any date shaped as ledger columns (no id)."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(None, settings.failure_as_of)
    return ops.project_failures(ops.mapped_failures(tables.task_runs(), _mapping(tables, settings), settings), as_of)


def order_by_completion(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pending failures oldest first (ties by id): id, query_id, completed_time."""
    return _pending(spark, tables_dir, settings).select("id", "query_id", "completed_time").orderBy(
        F.asc_nulls_last("completed_time"), F.asc("id")
    )


def number_failures(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All mapped in-scope failures with a completion, numbered 1..N by run id and team."""
    tables = Tables(spark, tables_dir)
    rows = completed(ops.mapped_failures(tables.task_runs(), _mapping(tables, settings), settings))
    return ops.number_failures(rows).select("id", "query_id", "team")


def message_ids(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Pending failures with their stable, UUID-shaped message id."""
    pending = _pending(spark, tables_dir, settings)
    return pending.select("id", "query_id", "team", stable_message_id(F.col("query_id"), F.col("team")).alias("message_id"))


def build_failure_payload(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The ten-key JSON failure message of each pending failure."""
    tables = Tables(spark, tables_dir)
    as_of = resolve_as_of(None, settings.failure_as_of)
    return failure_messages(_pending(spark, tables_dir, settings), tables.routes(), as_of, settings)


def failure_status(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The failure job's return text for the pending rows."""
    return ops.failure_status(_pending(spark, tables_dir, settings))


def _scoped_candidates(tables: Tables, settings: Settings) -> DataFrame:
    return failure_scope(tables.task_runs(), settings.failure)


def exclude_notified_runs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """In-scope failures not in the failure ledger, with exact NOT IN semantics for NULL ids."""
    tables = Tables(spark, tables_dir)
    kept = exclude_op(_scoped_candidates(tables, settings), tables.failure_ledger(), drop_null_keys=False)
    return kept.select(*HISTORY_COLUMNS)


def exclude_notified_runs_drop_nulls(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """In-scope failures not in the failure ledger, NULL ids ignored on both sides."""
    tables = Tables(spark, tables_dir)
    kept = exclude_op(_scoped_candidates(tables, settings), tables.failure_ledger(), drop_null_keys=True)
    return kept.select(*HISTORY_COLUMNS)


def route_recipients(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each reported failure with its team's ordered recipient list."""
    tables = Tables(spark, tables_dir)
    ledger = tables.failure_ledger().select("query_id", "team", "load_time")
    return route_op(ledger, tables.routes())


def _assigned(spark: SparkSession, tables_dir: str, settings: Settings) -> DataFrame:
    tables = Tables(spark, tables_dir)
    failures = completed(ops.mapped_failures(tables.task_runs(), _mapping(tables, settings), settings))
    return polling.assign_polls(failures, tables.poll_times(), settings.tz, settings.broadcast_row_limit)


def backfill_failure_alerts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every mapped in-scope failure with the poll that reported it, NULL if none did."""
    return _assigned(spark, tables_dir, settings).select(
        "query_id", F.col("name").alias("task_name"), "team", "completed_time", "local_date", "notified_at"
    )


def polling_gap_failures(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mapped in-scope failures completed after their local day's last poll."""
    return (
        _assigned(spark, tables_dir, settings)
        .where(F.col("notified_at").isNull())
        .select("query_id", F.col("name").alias("task_name"), "team", "completed_time", "local_date")
    )


def alert_latency(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per team and month: how long failures waited for their poll, and how many none reported."""
    return polling.alert_latency(_assigned(spark, tables_dir, settings))


def daily_failure_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per local day and team: mapped in-scope failures and distinct failing tasks."""
    tables = Tables(spark, tables_dir)
    return reports.daily_failure_counts(ops.mapped_failures(tables.task_runs(), _mapping(tables, settings), settings), settings.tz)
