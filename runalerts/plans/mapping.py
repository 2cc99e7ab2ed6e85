"""Queries over the task-to-team mapping and how it meets the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runalerts.operators import audits
from runalerts.operators.mapping import classify_team as classify_team_op
from runalerts.operators.mapping import join_team as join_team_op
from runalerts.operators.mapping import normalize_mapping as normalize_mapping_op
from runalerts.operators.mapping import team_mapping
from runalerts.operators.selection import completed, failure_scope
from runalerts.schemas import HISTORY_COLUMNS
from runalerts.settings import DEFAULT_SETTINGS, Settings
from runalerts.sources.readers import Tables


def normalize_mapping(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mapping task names trimmed of spaces and upper-cased, db_schema passed through."""
    return normalize_mapping_op(Tables(spark, tables_dir).mapping_raw())


def classify_team(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each mapping row's team: the named team on an exact match, else the default."""
    return classify_team_op(Tables(spark, tables_dir).mapping_raw(), settings.failure)


def join_team(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Every run joined to each mapping row of its name, all dates and states."""
    tables = Tables(spark, tables_dir)
    mapping = team_mapping(tables.mapping_raw(), settings.failure)
    return join_team_op(tables.task_runs(), mapping, settings.broadcast_row_limit).select(*HISTORY_COLUMNS, "team")


def unmapped_failures(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Failing in-scope tasks that no mapping row covers, which the alert job drops."""
    tables = Tables(spark, tables_dir)
    failures = completed(failure_scope(tables.task_runs(), settings.failure))
    mapping = team_mapping(tables.mapping_raw(), settings.failure)
    return audits.unmapped_failures(failures, mapping, settings.broadcast_row_limit)


def near_miss_mappings(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Mapping rows that miss a run name only by case or edge white space."""
    tables = Tables(spark, tables_dir)
    return audits.near_miss_mappings(tables.task_runs(), tables.mapping_raw())


def mapping_fanout(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Tasks the mapping names more than once, with their teams."""
    return audits.mapping_fanout(Tables(spark, tables_dir).mapping_raw(), settings.failure)
