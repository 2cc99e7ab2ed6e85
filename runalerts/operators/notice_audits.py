"""Why month-start completion notices were lost, premature or not due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.functions.time import local_date
from runalerts.operators.completion import label_dates, success_runs
from runalerts.operators.incidents import first_arrivals
from runalerts.operators.selection import completed, filter_scope, with_local_date
from runalerts.settings import Settings


def _on_label_dates(runs: DataFrame, calendar_raw: DataFrame, settings: Settings) -> DataFrame:
    """Runs with a local date that carries a working-day label; the labels are two rows per month."""
    labels = label_dates(calendar_raw, settings)
    return runs.withColumnRenamed("local_date", "calendar_date").join(F.broadcast(labels), "calendar_date")


def late_success_audit(runs: DataFrame, calendar_raw: DataFrame, late: DataFrame, settings: Settings) -> DataFrame:
    """Graph working days where the count known at the day's end and the final one disagree about the notice.

    A notice is ``lost`` if only the final count is the expected one, ``premature`` if only the earlier is.
    """
    expected = F.lit(settings.completion.expected)
    dated = _on_label_dates(success_runs(runs, settings).where(F.col("query_id").isNotNull()), calendar_raw, settings)
    group = ["root_task_id", "calendar_date", "day"]
    distinct = dated.groupBy(*group, "query_id").agg(F.min("completed_time").alias("completed_time"))
    arrived = distinct.join(first_arrivals(late), "query_id", "left").withColumn(
        "arrived_at", F.coalesce("arrived_at", "completed_time")
    )
    in_time = local_date(F.col("arrived_at"), settings.tz) <= F.col("calendar_date")
    counts = arrived.groupBy(*group).agg(
        F.count_if(in_time).alias("seen_count"), F.count(F.lit(1)).alias("final_count"), F.max("arrived_at").alias("settled_at")
    )
    lost = F.col("final_count") == expected
    return counts.where(lost != (F.col("seen_count") == expected)).select(
        *group, "seen_count", "final_count", F.when(lost, "lost").otherwise("premature").alias("outcome"), "settled_at"
    )


def shut_gate_causes(runs: DataFrame, calendar_raw: DataFrame, settings: Settings) -> DataFrame:
    """Graph working days without a notice due: the tasks that had no success, and those that had several.

    A graph's tasks are all names that it ever ran. Runs are counted by name before anything is
    collected, so a list never holds more than the graph's tasks.
    """
    rules = settings.completion
    scope = filter_scope(runs, rules.databases, rules.schemas)
    names = scope.select("root_task_id", "name").distinct().groupBy("root_task_id").agg(F.collect_list("name").alias("members"))
    dated = _on_label_dates(with_local_date(completed(scope), settings.tz), calendar_raw, settings)
    group = ["root_task_id", "calendar_date", "day"]
    by_name = dated.groupBy(*group, "name").agg(F.count_if(F.col("state") == rules.state).alias("n"))
    days = by_name.groupBy(*group).agg(
        F.sum("n").alias("success_count"),
        F.collect_list(F.when(F.col("n") > 0, F.col("name"))).alias("succeeded"),
        F.array_sort(F.collect_list(F.when(F.col("n") > 1, F.col("name")))).alias("repeated_tasks"),
    )
    shut = days.where(F.col("success_count") != rules.expected).join(names.where(F.size("members") > 1), "root_task_id")
    return shut.select(
        *group, "success_count", F.size("members").cast("long").alias("tasks"),
        F.array_sort(F.array_except("members", "succeeded")).alias("missing_tasks"), "repeated_tasks",
    )
