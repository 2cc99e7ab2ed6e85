"""Queries over the run history: scans, filters, checks and per-task reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runalerts.operators import quality, reports
from runalerts.plans import jobs
from runalerts.schemas import HISTORY_COLUMNS
from runalerts.operators.selection import filter_run_date as filter_run_date_op
from runalerts.operators.selection import filter_scope as filter_scope_op
from runalerts.operators.selection import filter_state as filter_state_op
from runalerts.session import fresh_dir
from runalerts.settings import DEFAULT_SETTINGS, Settings, resolve_as_of
from runalerts.sources.readers import Tables
from runalerts.sources.readers import scan_graph_history as scan_graph_history_op
from runalerts.sources.readers import scan_task_history as scan_task_history_op


def scan_task_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The nine history columns of the failure job, read under the declared schema."""
    return scan_task_history_op(spark, Tables(spark, tables_dir).path("task_runs"))


def scan_graph_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs of the configured graph roots and of every root named in the success ledger."""
    tables = Tables(spark, tables_dir)
    roots = tables.success_ledger().select("root_task_id").unionByName(
        spark.createDataFrame([(r,) for r in settings.graph_roots], "root_task_id string")
    )
    return scan_graph_history_op(tables.task_runs(), roots)


def filter_scope(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs of the failure job's databases and schemas."""
    rules = settings.failure
    return filter_scope_op(Tables(spark, tables_dir).task_runs(), rules.databases, rules.schemas).select(*HISTORY_COLUMNS)


def filter_state(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs in a failure state."""
    return filter_state_op(Tables(spark, tables_dir).task_runs(), settings.failure.states).select(*HISTORY_COLUMNS)


def filter_run_date(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs completed today (business zone) up to the failure job's run instant."""
    as_of = resolve_as_of(None, settings.failure_as_of)
    return filter_run_date_op(Tables(spark, tables_dir).task_runs(), as_of, settings.tz).select(*HISTORY_COLUMNS)


def validate_task_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Quarantined history rows with the first reason that applies.

    Valid rows go to a clean history table and quarantined rows to a quarantine table,
    both new folders under the shared checkpoint folder; the quarantine is returned.
    """
    out = fresh_dir(spark, "history-check")
    _, quarantined = jobs.split_history(Tables(spark, tables_dir).task_runs(), f"{out}/clean", f"{out}/quarantine")
    return quarantined.select("query_id", "name", "state", "completed_time", "reason")


def dedupe_task_history(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Distinct history rows with their number of copies, written as a table and read back."""
    return jobs.write_distinct_history(Tables(spark, tables_dir).task_runs(), fresh_dir(spark, "history-distinct"))


def task_failure_rates(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per task: finished runs, failed runs and the failure rate over the whole history."""
    return reports.task_failure_rates(Tables(spark, tables_dir).task_runs())


def approx_distinct_failed_tasks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per local day: estimated number of distinct failing tasks (HyperLogLog++)."""
    return reports.approx_distinct_failed_tasks(Tables(spark, tables_dir).task_runs(), settings.tz)


def graph_daily_success_counts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per graph and local day: successes, failures, distinct successful tasks, last success."""
    return reports.graph_daily_success_counts(Tables(spark, tables_dir).task_runs(), settings.tz)



def run_duration_stats(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per task: minutes from schedule to completion (mean, median, 95th percentile, max)."""
    return reports.run_duration_stats(Tables(spark, tables_dir).task_runs())


def failure_streaks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per task: failures since its last success, for escalation beyond a single alert."""
    return reports.failure_streaks(Tables(spark, tables_dir).task_runs(), settings.broadcast_row_limit)


def stale_open_runs(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs still open six hours after their schedule at the failure job's run instant."""
    as_of = resolve_as_of(None, settings.failure_as_of)
    return quality.stale_open_runs(Tables(spark, tables_dir).task_runs(), as_of, 6.0, settings.broadcast_row_limit)


def longest_failure_streaks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per task: finished runs, failures, and the longest and current runs of consecutive failures."""
    return reports.longest_failure_streaks(Tables(spark, tables_dir).task_runs())
