"""Replaying the twice-daily polling schedule against failures (an as-of match)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.functions.time import delay_minutes, local_date
from runalerts.session import maybe_broadcast


def poll_schedule(polls: DataFrame, tz: str) -> DataFrame:
    """(local_date, polls): each local date's distinct poll instants, sorted.

    One row per date whatever the number of poll rows, so repeated polls change
    nothing and the table's size is bounded by the number of days polled.
    """
    return (
        polls.where(F.col("poll_time").isNotNull())
        .groupBy(local_date(F.col("poll_time"), tz).alias("local_date"))
        .agg(F.array_sort(F.collect_set("poll_time")).alias("polls"))
    )


def assign_polls(failures: DataFrame, polls: DataFrame, tz: str, row_limit: int) -> DataFrame:
    """Failures plus ``local_date`` and ``notified_at``.

    ``notified_at`` is the earliest poll at or after the completion on the same local
    date, NULL when that day's last poll came before it. Spark has no as-of join: the
    failures equi-join the per-date schedule (broadcast when its checked size allows)
    and pick the first qualifying poll from the short sorted array, so no row pairs are
    expanded and no group of failures is collected.
    """
    schedule = maybe_broadcast(poll_schedule(polls, tz), row_limit)
    dated = failures.withColumn("local_date", local_date(F.col("completed_time"), tz))
    done = F.col("completed_time")
    return dated.join(schedule, "local_date", "left").withColumn(
        "notified_at", F.array_min(F.filter(F.col("polls"), lambda p: p >= done))
    ).drop("polls")


def alert_latency(assigned: DataFrame) -> DataFrame:
    """Per team and month ('YYYY-MM' of local_date): failures, missed, delay in minutes."""
    delay = delay_minutes(F.col("notified_at"), F.col("completed_time"))
    return assigned.groupBy("team", F.date_format("local_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_if(F.col("notified_at").isNull()).alias("missed"),
        F.avg(delay).alias("avg_delay_minutes"),
        F.max(delay).alias("max_delay_minutes"),
    )
