"""Queries for the time after an alert: recoveries, missed alerts, silent tasks, causes, notices not sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runalerts.operators import incidents, notice_audits
from runalerts.operators.mapping import team_mapping
from runalerts.operators.selection import failure_scope
from runalerts.session import maybe_broadcast
from runalerts.settings import DEFAULT_SETTINGS, Settings, resolve_as_of
from runalerts.sources.readers import Tables


def outage_recovery(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """For every reported outage, when its task next succeeded and how long it was down."""
    tables = Tables(spark, tables_dir)
    return incidents.outage_recovery(tables.failure_ledger(), tables.task_runs())


def missed_alert_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every mapped failure of the ledger's time span that the ledger doesn't hold, with the reason."""
    tables = Tables(spark, tables_dir)
    names = team_mapping(tables.mapping_raw(), settings.failure).select(F.col("task_name").alias("name")).distinct()
    failures = failure_scope(tables.task_runs(), settings.failure)
    failures = failures.where(F.col("completed_time") < F.lit(resolve_as_of(None, settings.ledger_until)))
    mapped = failures.join(maybe_broadcast(names, settings.broadcast_row_limit), "name", "left_semi")
    return incidents.missed_alerts(
        mapped, tables.failure_ledger(), tables.poll_times(), tables.late_deliveries(), settings.tz, settings.broadcast_row_limit
    )


def task_heartbeats(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every task's last start, its longest gap between starts, and whether it has been silent for longer."""
    return incidents.task_heartbeats(Tables(spark, tables_dir).task_runs(), resolve_as_of(None, settings.failure_as_of))


def failure_causes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """All failures grouped by their error text without its changing names and numbers."""
    return incidents.failure_causes(Tables(spark, tables_dir).task_runs())


def late_success_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Completion notices that a check at the day's end loses or sends wrongly because successes arrive late."""
    tables = Tables(spark, tables_dir)
    return notice_audits.late_success_audit(tables.task_runs(), tables.calendar_raw(), tables.late_deliveries(), settings)


def shut_gate_causes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """For every completion notice that wasn't due, the tasks without a success and those with several."""
    tables = Tables(spark, tables_dir)
    return notice_audits.shut_gate_causes(tables.task_runs(), tables.calendar_raw(), settings)
