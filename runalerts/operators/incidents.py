"""What follows an alert: recoveries, alerts never sent, tasks gone silent, and common causes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runalerts.functions.time import delay_minutes, local_date
from runalerts.operators.exclusion import exclude_notified_runs
from runalerts.operators.pieces import PIECE, in_pieces, piece, pieces_of
from runalerts.operators.polling import poll_schedule
from runalerts.operators.selection import filter_state
from runalerts.schemas import HISTORY_COLUMNS
from runalerts.session import maybe_broadcast
from runalerts.settings import FAILURE_STATES, SUCCEEDED

TASK = ["database_name", "schema_name", "task_name"]


def outage_recovery(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """Per team, task and recovery: the failures reported before it, the first of them and the minutes down.

    A report's recovery is its task's next success, strictly later. Reports without one form a row
    with a NULL recovery. This is a forward as-of join: reports and successes are laid out by task and
    time together, and a report takes the next success of its piece, else the first of a later piece.
    """
    reports = ledger.where(F.col("query_id").isNotNull()).select(
        *TASK, F.unix_micros("completed_time").alias("at"), "team", "query_id", F.lit(None).cast("long").alias("success")
    ).distinct()
    done = F.unix_micros("completed_time")
    successes = filter_state(runs, (SUCCEEDED,)).where(F.col("completed_time").isNotNull()).select(
        "database_name", "schema_name", F.col("name").alias("task_name"), done.alias("at"),
        F.lit(None).cast("string").alias("team"), F.lit(None).cast("string").alias("query_id"), done.alias("success"),
    ).distinct()
    rows = in_pieces(reports.unionByName(successes), TASK, "at")
    # Latest first, the rows strictly later than a row are those before it.
    later = piece(TASK, F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    later_pieces = pieces_of(TASK, F.desc(PIECE)).rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(PIECE, *TASK).agg(F.min("success").alias("first"))
    first = first.withColumn("next_piece", F.min("first").over(later_pieces)).drop("first")
    nearest = rows.withColumn("next", F.min("success").over(later)).where(F.col("query_id").isNotNull())
    met = nearest.join(first, [PIECE, *TASK], "left").withColumn("recovered", F.coalesce("next", "next_piece"))
    return met.groupBy("team", *TASK, "recovered").agg(
        F.count_distinct("query_id").alias("failures"), F.min("at").alias("failed")
    ).select(
        "team", *TASK, F.timestamp_micros("recovered").alias("recovered_at"), "failures",
        F.timestamp_micros("failed").alias("first_failure"),
        ((F.col("recovered") - F.col("failed")) / F.lit(60_000_000.0)).alias("down_minutes"),
    )


def first_arrivals(late: DataFrame) -> DataFrame:
    """query_id and arrived_at of every run whose first row reached the history late."""
    return late.where(~F.col("repeated")).groupBy("query_id").agg(F.min("delivered_at").alias("arrived_at"))


def missed_alerts(
    failures: DataFrame, ledger: DataFrame, polls: DataFrame, late: DataFrame, tz: str, row_limit: int
) -> DataFrame:
    """Distinct failures that the ledger doesn't hold, each with the first reason that explains it.

    In this order: ``no_run_id``; ``polling_gap``, no poll came between the completion and the end of
    its local day; ``late_delivery``, the row arrived after all of those polls; ``not_reported``, a poll
    saw the row and the job didn't report it.
    """
    columns = ["query_id", "database_name", "schema_name", "name", "state", "completed_time"]
    found = failures.select(*columns).distinct()
    unkeyed = found.where(F.col("query_id").isNull()).withColumn("reason", F.lit("no_run_id"))
    unsent = exclude_notified_runs(found, ledger, drop_null_keys=True, row_limit=row_limit)
    dated = unsent.withColumn("local_date", local_date(F.col("completed_time"), tz))
    known = dated.join(maybe_broadcast(poll_schedule(polls, tz), row_limit), "local_date", "left").join(
        first_arrivals(late), "query_id", "left"
    )
    last_poll = F.array_max("polls")
    reason = (
        F.when(last_poll.isNull() | (last_poll < F.col("completed_time")), "polling_gap")
        .when(last_poll < F.coalesce("arrived_at", "completed_time"), "late_delivery")
        .otherwise("not_reported")
    )
    return known.withColumn("reason", reason).select(*columns, "reason").unionByName(unkeyed).withColumnRenamed("name", "task_name")


def task_heartbeats(runs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per task: its last start up to ``as_of``, its longest gap between starts, and whether it is silent for longer.

    Starts are distinct schedule times, in any state. A gap can lie between two pieces of a task, so
    each piece also meets the last start of the piece before it.
    """
    task = ["database_name", "schema_name", "name"]
    starts = runs.where(F.col("scheduled_time") <= F.lit(as_of)).select(*task, "scheduled_time").distinct()
    rows = in_pieces(starts, task, "scheduled_time")
    gap = delay_minutes(F.col("scheduled_time"), F.lag("scheduled_time").over(piece(task, "scheduled_time")))
    pieces = rows.withColumn("gap", gap).groupBy(PIECE, *task).agg(
        F.min("scheduled_time").alias("first"), F.max("scheduled_time").alias("last"), F.max("gap").alias("gap")
    )
    between = delay_minutes(F.col("first"), F.lag("last").over(pieces_of(task)))
    beats = pieces.withColumn("gap", F.greatest("gap", between)).groupBy(*task).agg(
        F.max("last").alias("last_scheduled"), F.max("gap").alias("longest_gap_minutes")
    )
    silent = delay_minutes(F.lit(as_of), F.col("last_scheduled"))
    return beats.withColumn("silent_minutes", silent).withColumn(
        "overdue", F.coalesce(F.col("silent_minutes") > F.col("longest_gap_minutes"), F.lit(False))
    )


def cause_of(message: Column) -> Column:
    """An error text's first line with quoted names as ``?`` and numbers as ``#``."""
    line = F.substring_index(message, "\n", 1)
    return F.regexp_replace(F.regexp_replace(line, "'[^']*'", "?"), "[0-9]+", "#")


def failure_causes(runs: DataFrame) -> DataFrame:
    """Per cause: failures, the tasks they hit, and when it was first and last seen; copies count once."""
    failed = filter_state(runs, FAILURE_STATES).select(*HISTORY_COLUMNS).distinct()
    return failed.groupBy(cause_of(F.col("error_message")).alias("cause")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct(F.struct("database_name", "schema_name", "name")).alias("tasks"),
        F.min("completed_time").alias("first_seen"),
        F.max("completed_time").alias("last_seen"),
    )
