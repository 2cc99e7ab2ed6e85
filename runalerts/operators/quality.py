"""Checks and clean-up of the delivered run history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.schemas import HISTORY_COLUMNS
from runalerts.session import fits_broadcast, frozen
from runalerts.settings import KNOWN_STATES, OPEN_STATES


def history_issue() -> F.Column:
    """The first reason a run row cannot be keyed or dated, NULL for a valid row."""
    state = F.col("state")
    return (
        F.when(~F.coalesce(state.isin(*KNOWN_STATES), F.lit(False)), F.lit("unknown_state"))
        .when(F.col("query_id").isNull(), F.lit("null_query_id"))
        .when(F.col("completed_time").isNull() & ~state.isin(*OPEN_STATES), F.lit("null_completed_time"))
    )


def validate_task_history(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``); together they are the input."""
    tagged = runs.withColumn("reason", history_issue())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def dedupe_task_history(runs: DataFrame) -> DataFrame:
    """Each distinct run row once with its number of ``copies`` (NULL equals NULL).

    Nearly all rows are distinct, so combining them before the shuffle would only hold a whole input
    split in memory. They are shuffled first, by a hash, and each task then groups its small share.
    """
    dealt = runs.select(*HISTORY_COLUMNS, F.xxhash64(*HISTORY_COLUMNS).alias("_hash")).repartition("_hash")
    return dealt.groupBy("_hash", *HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).drop("_hash")


def stale_open_runs(runs: DataFrame, as_of, max_age_hours: float, row_limit: int) -> DataFrame:
    """Runs still EXECUTING or SCHEDULED more than ``max_age_hours`` after their schedule.

    A run whose id also appears with a finished row is not stale: the open row was only
    an earlier state. The open rows are materialised once; when their checked count is
    small their ids are broadcast into a semi join against the finished rows, so the
    history is scanned twice at most and never shuffled.
    """
    cutoff = as_of - dt.timedelta(hours=max_age_hours)
    open_rows = frozen(runs.where(F.col("state").isin(*OPEN_STATES) & (F.col("scheduled_time") <= F.lit(cutoff))))
    finished = runs.where(~F.col("state").isin(*OPEN_STATES) & F.col("query_id").isNotNull()).select("query_id")
    if fits_broadcast(open_rows, row_limit):
        ids = open_rows.select("query_id").where(F.col("query_id").isNotNull()).distinct()
        finished = finished.join(F.broadcast(ids), "query_id", "left_semi")
    stale = open_rows.join(finished.distinct(), "query_id", "left_anti")
    age = (F.lit(as_of).cast("long") - F.col("scheduled_time").cast("long")) / F.lit(3600.0)
    return stale.select("query_id", "name", "root_task_id", "state", "scheduled_time", age.alias("open_hours"))
