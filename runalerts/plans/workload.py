"""Queries for sizing and scheduling: concurrent runs, slow tasks of the month start, intervals of the completion check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runalerts.operators import workload
from runalerts.settings import DEFAULT_SETTINGS, Settings
from runalerts.sources.readers import Tables


def hourly_concurrency(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per hour, the most runs under way at once and the minutes that all runs spend in it."""
    return workload.hourly_concurrency(Tables(spark, tables_dir).task_runs())


def graph_bottlenecks(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per graph and task, how long the month-start data waited for it, and how much of that for failed runs."""
    tables = Tables(spark, tables_dir)
    return workload.graph_bottlenecks(tables.task_runs(), tables.calendar_raw(), settings)


def completion_check_schedule(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per interval between completion checks, the notices sent, missed and sent too early."""
    tables = Tables(spark, tables_dir)
    return workload.completion_check_schedule(tables.task_runs(), tables.calendar_raw(), tables.late_deliveries(), settings)
