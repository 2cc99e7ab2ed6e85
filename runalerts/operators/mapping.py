"""Task-to-team mapping: cleaning, team choice and the join to runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.functions.text import task_key, team_of
from runalerts.session import maybe_broadcast
from runalerts.settings import FailureRules


def normalize_mapping(raw: DataFrame) -> DataFrame:
    """(c1, task_name, db_schema): c1 trimmed of spaces and upper-cased; c2 passed through."""
    return raw.select(F.col("c1"), task_key(F.col("c1")).alias("task_name"), F.col("c2").alias("db_schema"))


def classify_team(raw: DataFrame, rules: FailureRules) -> DataFrame:
    """(c1, c3, team): the named team on an exact match, else the default team."""
    return raw.select(F.col("c1"), F.col("c3"), team_of(F.col("c3"), rules.named_teams, rules.default_team).alias("team"))


def team_mapping(raw: DataFrame, rules: FailureRules) -> DataFrame:
    """(task_name, db_schema, team), one row per mapping row; repeats are kept."""
    return raw.select(
        task_key(F.col("c1")).alias("task_name"),
        F.col("c2").alias("db_schema"),
        team_of(F.col("c3"), rules.named_teams, rules.default_team).alias("team"),
    )


def join_team(runs: DataFrame, mapping: DataFrame, row_limit: int) -> DataFrame:
    """Runs with their team: inner join of the raw run name to the mapped task name.

    k mapping rows for a name give k rows. The mapping grows with the number of tasks,
    not runs, so it is broadcast when its checked size allows; that also keeps a hot
    task (a large share of all runs) from landing in one shuffle partition. Beyond the
    limit the join shuffles and adaptive execution splits skewed partitions.
    """
    keys = mapping.select(F.col("task_name").alias("_task_name"), F.col("team")).where(F.col("_task_name").isNotNull())
    keys = maybe_broadcast(keys, row_limit)
    return runs.join(keys, runs["name"] == keys["_task_name"], "inner").drop("_task_name")
