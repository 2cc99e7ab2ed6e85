"""Row filters over the run history: scope, state and time window.

All are plain predicates on scan columns, so Catalyst pushes them into the Parquet
scan; the day window is an instant range computed on the driver, which row-group
statistics (and a date-partitioned history) can prune.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.functions.time import day_bounds, local_date
from runalerts.schemas import HISTORY_PARTITION
from runalerts.settings import CompletionRules, FailureRules


def filter_scope(runs: DataFrame, databases: tuple[str, ...], schemas: tuple[str, ...]) -> DataFrame:
    """Runs whose database and schema are listed; the two lists are independent."""
    return runs.where(F.col("database_name").isin(*databases) & F.col("schema_name").isin(*schemas))


def filter_state(runs: DataFrame, states: tuple[str, ...]) -> DataFrame:
    """Runs in one of ``states`` (exact, case-sensitive); NULL never passes."""
    return runs.where(F.col("state").isin(*states))


def _partitioned(runs: DataFrame) -> bool:
    return HISTORY_PARTITION in runs.columns


def filter_run_date(runs: DataFrame, as_of: dt.datetime, tz: str) -> DataFrame:
    """Runs completed from local midnight of ``as_of``'s date through ``as_of``.

    On a history partitioned by completion date the same window also selects the (at
    most two) UTC date partitions it spans, so other days are not even listed.
    """
    start, end = day_bounds(as_of, tz)
    picked = runs.where(F.col("completed_time").between(F.lit(start), F.lit(end)))
    if _partitioned(runs):
        picked = picked.where(F.col(HISTORY_PARTITION).between(F.lit(start.date()), F.lit(end.date())))
    return picked


def filter_since(runs: DataFrame, since: dt.datetime) -> DataFrame:
    """Runs completed at or after ``since``; no upper bound."""
    picked = runs.where(F.col("completed_time") >= F.lit(since))
    if _partitioned(runs):
        picked = picked.where(F.col(HISTORY_PARTITION) >= F.lit(since.astimezone(dt.timezone.utc).date()))
    return picked


def failure_scope(runs: DataFrame, rules: FailureRules) -> DataFrame:
    """Runs the failure job looks at: scope plus failure states."""
    return filter_state(filter_scope(runs, rules.databases, rules.schemas), rules.states)


def completion_scope(runs: DataFrame, rules: CompletionRules) -> DataFrame:
    """Successful runs the completion job counts, optionally limited to chosen roots."""
    picked = filter_state(filter_scope(runs, rules.databases, rules.schemas), (rules.state,))
    if rules.roots is not None:
        picked = picked.where(F.col("root_task_id").isin(*rules.roots))
    return picked


def with_local_date(runs: DataFrame, tz: str, column: str = "completed_time", name: str = "local_date") -> DataFrame:
    """Adds the ``tz`` calendar date of ``column``."""
    return runs.withColumn(name, local_date(F.col(column), tz))


def completed(runs: DataFrame) -> DataFrame:
    """Runs with a completion time."""
    return runs.where(F.col("completed_time").isNotNull())
