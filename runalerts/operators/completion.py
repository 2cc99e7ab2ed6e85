"""Month-start completion notices: per-graph success counts, the gate and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.functions.time import local_day_of
from runalerts.operators.calendar import first_calendar_row
from runalerts.operators.exclusion import exclude_notified_dates
from runalerts.operators.numbering import number_rows
from runalerts.operators.selection import completed, completion_scope, filter_run_date, with_local_date
from runalerts.schemas import SUCCESS_LEDGER_COLUMNS
from runalerts.settings import Settings


def success_runs(runs: DataFrame, settings: Settings) -> DataFrame:
    """In-scope successful runs with a completion time and their local date."""
    return with_local_date(completed(completion_scope(runs, settings.completion)), settings.tz)


def completion_gate(runs: DataFrame, settings: Settings) -> DataFrame:
    """(root_task_id, local_date, success_count, passed) over the whole history.

    Counts rows, not distinct tasks: seven tasks and a rerun pass, nine rows never do.
    The aggregate is partial before the shuffle, so a hot graph sends one row per map
    task rather than all its runs.
    """
    counts = success_runs(runs, settings).groupBy("root_task_id", "local_date").agg(
        F.count(F.lit(1)).alias("success_count")
    )
    return counts.withColumn("passed", F.col("success_count") == F.lit(settings.completion.expected))


def label_dates(calendar_raw: DataFrame, settings: Settings) -> DataFrame:
    """(calendar_date, day): the dates carrying a working-day label."""
    return first_calendar_row(calendar_raw, settings.completion).select("calendar_date", "day")


def match_workday(counts: DataFrame, calendar_raw: DataFrame, settings: Settings) -> DataFrame:
    """Counts whose local date carries a label, one row per label.

    The label table has a bounded size (two rows per month of calendar), so it is
    broadcast and the counts are not shuffled.
    """
    labels = F.broadcast(label_dates(calendar_raw, settings).withColumnRenamed("calendar_date", "local_date"))
    return counts.join(labels, "local_date").select("root_task_id", "local_date", "day", "success_count")


def success_candidates(runs: DataFrame, ledger: DataFrame, as_of: dt.datetime, settings: Settings) -> DataFrame:
    """Today's in-scope successes not yet covered by the success ledger."""
    today = filter_run_date(completion_scope(runs, settings.completion), as_of, settings.tz)
    return exclude_notified_dates(with_local_date(today, settings.tz), ledger, settings.tz, settings.broadcast_row_limit)


def summarize_success(candidates: DataFrame, day: str, as_of: dt.datetime) -> DataFrame:
    """Per graph root: label, latest candidate completion, candidate rows and load time."""
    return candidates.groupBy("root_task_id").agg(
        F.max("completed_time").alias("completed_time"),
        F.count(F.lit(1)).alias("count_task"),
    ).select(
        "root_task_id",
        F.lit(day).alias("day"),
        "completed_time",
        "count_task",
        F.lit(as_of).alias("load_time"),
    )


def max_ledger_id(ledger: DataFrame) -> int:
    """Largest success-ledger id, 0 for an empty ledger (one aggregate row)."""
    return ledger.agg(F.max("id")).first()[0] or 0


def success_notices(
    runs: DataFrame, calendar_raw: DataFrame, ledger: DataFrame, as_of: dt.datetime, settings: Settings
) -> DataFrame:
    """Ledger rows of today's notices: one per graph root and label whose count is exact.

    Ids continue after the ledger's largest id, ordered by root and label.
    """
    today = local_day_of(as_of, settings.tz)
    counts = success_candidates(runs, ledger, as_of, settings).groupBy("root_task_id").agg(
        F.max("completed_time").alias("completed_time"),
        F.count(F.lit(1)).alias("count_task"),
    )
    labels = F.broadcast(label_dates(calendar_raw, settings).where(F.col("calendar_date") == F.lit(today)))
    passed = counts.where(F.col("count_task") == F.lit(settings.completion.expected)).withColumn(
        "calendar_date", F.lit(today)
    )
    notices = passed.join(labels, "calendar_date").select(
        "day", "completed_time", "count_task", F.lit(as_of).alias("load_time"), "root_task_id"
    )
    numbered = number_rows(notices, [F.col("root_task_id"), F.col("day")], start=max_ledger_id(ledger) + 1)
    return numbered.select(*SUCCESS_LEDGER_COLUMNS)


def success_status(
    runs: DataFrame, calendar_raw: DataFrame, ledger: DataFrame, as_of: dt.datetime, settings: Settings
) -> DataFrame:
    """(root_task_id, status) for every graph root with any in-scope run.

    On a labelled day a root whose count of unreported successes today is not the
    expected value gets the job's text; otherwise status is NULL. After a notice the
    count reads 0, because the ledger then covers the day.
    """
    rules = settings.completion
    today = local_day_of(as_of, settings.tz)
    # At most len(workdays) rows: the labels of one date.
    todays = [r["day"] for r in label_dates(calendar_raw, settings).where(F.col("calendar_date") == F.lit(today)).collect()]
    label = min(todays) if todays else None
    roots = completion_scope(runs, rules).select("root_task_id").distinct()
    counts = success_candidates(runs, ledger, as_of, settings).groupBy("root_task_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    text = F.concat(
        F.lit(f"Already Mail sent for {label}{today.isoformat()} | Or Task in progress with Count: "),
        n.cast("string"),
        F.lit(f"/{rules.expected}"),
    )
    status = F.when(F.lit(label is not None) & (n != F.lit(rules.expected)), text)
    return roots.join(counts, "root_task_id", "left").select("root_task_id", status.alias("status"))


def backfill_success_notices(runs: DataFrame, calendar_raw: DataFrame, settings: Settings) -> DataFrame:
    """For each label date in the replay window and root with runs that day: count, gate."""
    labels = F.broadcast(
        label_dates(calendar_raw, settings).where(
            F.col("calendar_date").between(F.lit(settings.backfill_start), F.lit(settings.backfill_end))
        )
    )
    counts = completion_gate(runs, settings).withColumnRenamed("local_date", "calendar_date")
    return counts.join(labels, "calendar_date").select(
        "root_task_id", "day", "calendar_date", "success_count", "passed"
    )


def assign_ledger_ids(new_rows: DataFrame, ledger: DataFrame, order: list[str]) -> DataFrame:
    """New ledger rows with ids m+1, m+2, ... (m = the ledger's largest id) in ``order``."""
    return number_rows(new_rows, [F.col(c) for c in order], start=max_ledger_id(ledger) + 1)


def gate_rerun_audit(runs: DataFrame, calendar_raw: DataFrame, settings: Settings) -> DataFrame:
    """Graph working days where counting rows and counting distinct tasks disagree."""
    expected = F.lit(settings.completion.expected)
    labels = F.broadcast(
        label_dates(calendar_raw, settings).where(
            F.col("calendar_date").between(F.lit(settings.backfill_start), F.lit(settings.backfill_end))
        )
    )
    counts = success_runs(runs, settings).groupBy("root_task_id", F.col("local_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("success_rows"),
        F.count_distinct("name").alias("distinct_tasks"),
    )
    return (
        counts.join(labels, "calendar_date")
        .where((F.col("success_rows") == expected) != (F.col("distinct_tasks") == expected))
        .select("root_task_id", "calendar_date", "day", "success_rows", "distinct_tasks")
    )
