"""Daily and per-task reports over the history and the failure ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runalerts.functions.time import local_date
from runalerts.operators.selection import completed, filter_state, with_local_date
from runalerts.session import frozen, frozen_broadcast
from runalerts.settings import FAILURE_STATES, SUCCEEDED


def daily_failure_counts(mapped_failures: DataFrame, tz: str) -> DataFrame:
    """Per local date and team: mapped failure rows and distinct run names."""
    return with_local_date(completed(mapped_failures), tz).groupBy("local_date", "team").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("name").alias("distinct_tasks"),
    )


def task_failure_rates(runs: DataFrame) -> DataFrame:
    """Per run name over the whole history: finished runs, failed runs, failure rate."""
    finished = filter_state(completed(runs), (SUCCEEDED, *FAILURE_STATES))
    return (
        finished.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("state") != F.lit(SUCCEEDED)).alias("failures"),
        )
        .withColumn("failure_rate", F.col("failures") / F.col("runs"))
    )


def team_daily_digest(ledger: DataFrame, tz: str) -> DataFrame:
    """Per team and local load date: alerts sent, distinct tasks and their sorted names."""
    return ledger.groupBy("team", local_date(F.col("load_time"), tz).alias("load_date")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("task_name").alias("distinct_tasks"),
        F.array_sort(F.collect_set("task_name")).alias("tasks"),
    )


def approx_distinct_failed_tasks(runs: DataFrame, tz: str, rsd: float = 0.01) -> DataFrame:
    """Per local date: HyperLogLog++ estimate of distinct failing run names.

    Sketches merge map-side, so each task ships one small sketch per date however many
    failures a day has; ``rsd`` 0.01 keeps estimates well inside a 5% error.
    """
    failed = filter_state(completed(runs), FAILURE_STATES)
    return failed.groupBy(local_date(F.col("completed_time"), tz).alias("local_date")).agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("distinct_failed_tasks")
    )


def graph_daily_success_counts(runs: DataFrame, tz: str) -> DataFrame:
    """Per graph root and local date: successes, failures, distinct successful tasks, last success."""
    ok = F.col("state") == F.lit(SUCCEEDED)
    return with_local_date(completed(runs), tz).groupBy("root_task_id", "local_date").agg(
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("state").isin(*FAILURE_STATES)).alias("failed"),
        F.count_distinct(F.when(ok, F.col("name"))).alias("distinct_succeeded_tasks"),
        F.max(F.when(ok, F.col("completed_time"))).alias("last_success"),
    )


def without_copies(runs: DataFrame, *cols: str) -> DataFrame:
    """``cols`` of each distinct history row; a re-delivered copy is not another run."""
    return runs.select(*cols, F.md5(F.to_json(F.struct(*runs.columns))).alias("_row")).distinct().drop("_row")


def run_duration_stats(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per task: finished runs with both times, and minutes from schedule to completion.

    The median and 95th percentile come from mergeable quantile sketches
    (``percentile_approx``), so a hot task is summarised map-side like any other.
    """
    minutes = (F.unix_micros("completed_time") - F.unix_micros("scheduled_time")) / F.lit(60_000_000.0)
    finished = filter_state(completed(runs), (SUCCEEDED, *FAILURE_STATES)).where(F.col("scheduled_time").isNotNull())
    finished = without_copies(finished, "name", "completed_time", "scheduled_time")
    return finished.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(minutes).alias("avg_minutes"),
        F.percentile_approx(minutes, 0.5, accuracy).alias("median_minutes"),
        F.percentile_approx(minutes, 0.95, accuracy).alias("p95_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


def failure_streaks(runs: DataFrame, row_limit: int) -> DataFrame:
    """Per task with failures: failures since its last success (the current streak).

    Computed from two aggregates instead of ordering each task's runs, so a task with a
    large share of all runs never has to sit in one window partition: the latest
    success per task (one row per task, materialised once and broadcast when its
    checked size allows) is joined back to the failures, which are then counted after it.
    """
    finished = completed(runs)
    last_ok = finished.where(F.col("state") == F.lit(SUCCEEDED)).groupBy("name").agg(
        F.max("completed_time").alias("last_success")
    )
    failed = without_copies(filter_state(finished, FAILURE_STATES), "name", "completed_time").join(frozen_broadcast(last_ok, row_limit), "name", "left")
    after = F.col("last_success").isNull() | (F.col("completed_time") > F.col("last_success"))
    return (
        failed.groupBy("name")
        .agg(
            F.count_if(after).alias("current_streak"),
            F.min(F.when(after, F.col("completed_time"))).alias("streak_started"),
            F.max("completed_time").alias("last_failure"),
            F.max("last_success").alias("last_success"),
        )
        .where(F.col("current_streak") > 0)
    )


def longest_failure_streaks(runs: DataFrame) -> DataFrame:
    """Per task: finished runs, failures, the longest and the current run of consecutive failures.

    Order is completion time, then run id and state. Ordering each task's runs in one
    window would put a task holding a large share of all runs into a single task, so
    instead the finished runs are range-partitioned in that order (a hot task spans
    many partitions) and checkpointed. Within each (partition, task) piece a running
    count of successes splits the failures into runs, and the piece is summarised:
    failures before its first success, after its last, and the longest run between.
    The pieces of a task, at most one per partition, are folded in partition order.
    """
    finished = filter_state(completed(runs), (SUCCEEDED, *FAILURE_STATES))
    finished = without_copies(finished, "name", "completed_time", "query_id", "state").select(
        "name",
        "completed_time",
        "query_id",
        "state",
        (F.col("state") != F.lit(SUCCEEDED)).cast("long").alias("fail"),
        F.rand(seed=29).alias("_salt"),
    )
    order = [F.col("name"), F.col("completed_time"), F.asc_nulls_last("query_id"), F.col("state"), F.col("_salt")]
    placed = frozen(finished.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    piece = Window.partitionBy("_part", "name").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    runs_in_piece = placed.withColumn("_oks", F.sum(F.lit(1) - F.col("fail")).over(piece))
    groups = runs_in_piece.where(F.col("fail") == 1).groupBy("_part", "name", "_oks").agg(F.count(F.lit(1)).alias("n"))
    totals = placed.groupBy("_part", "name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("fail").alias("fails"), F.sum(F.lit(1) - F.col("fail")).alias("oks")
    )
    edges = groups.join(totals.select("_part", "name", "oks"), ["_part", "name"]).groupBy("_part", "name").agg(
        F.sum(F.when(F.col("_oks") == 0, F.col("n"))).alias("prefix"),
        F.sum(F.when((F.col("_oks") == F.col("oks")) & (F.col("oks") > 0), F.col("n"))).alias("suffix"),
        F.max(F.when((F.col("_oks") > 0) & (F.col("_oks") < F.col("oks")), F.col("n"))).alias("inner"),
    )
    pieces = totals.join(edges, ["_part", "name"], "left").select(
        "name",
        F.struct(
            F.col("_part").alias("part"),
            (F.col("oks") > 0).alias("has_ok"),
            F.col("fails").cast("long").alias("fails"),
            F.coalesce("prefix", F.lit(0)).cast("long").alias("prefix"),
            F.coalesce("suffix", F.lit(0)).cast("long").alias("suffix"),
            F.coalesce("inner", F.lit(0)).cast("long").alias("inner"),
            F.col("rows").cast("long").alias("rows"),
        ).alias("piece"),
    )
    per_task = pieces.groupBy("name").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    start = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("current"))

    def step(acc, p):
        joined = acc["current"] + p["fails"]
        with_ok = F.struct(
            F.greatest(acc["best"], acc["current"] + p["prefix"], p["inner"], p["suffix"]).alias("best"),
            p["suffix"].alias("current"),
        )
        without_ok = F.struct(F.greatest(acc["best"], joined).alias("best"), joined.alias("current"))
        return F.when(p["has_ok"], with_ok).otherwise(without_ok)

    folded = per_task.select("name", "pieces", F.aggregate("pieces", start, step).alias("s"))
    return folded.select(
        "name",
        F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["rows"]).alias("runs"),
        F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["fails"]).alias("failures"),
        F.col("s.best").alias("longest_streak"),
        F.col("s.current").alias("current_streak"),
    )
