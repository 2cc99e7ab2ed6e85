"""Failure alerts: today's unreported failures of mapped tasks, shaped as ledger rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runalerts.functions.text import procedure_name, strip_quotes
from runalerts.operators.exclusion import exclude_notified_runs
from runalerts.operators.mapping import join_team
from runalerts.operators.numbering import number_rows
from runalerts.operators.selection import failure_scope, filter_run_date
from runalerts.schemas import FAILURE_LEDGER_COLUMNS
from runalerts.settings import Settings

# Ledger columns without the per-load number.
FAILURE_ROW_COLUMNS = FAILURE_LEDGER_COLUMNS[1:]


def mapped_failures(runs: DataFrame, mapping: DataFrame, settings: Settings) -> DataFrame:
    """In-scope failed runs joined to each of their mapping rows (any date)."""
    return join_team(failure_scope(runs, settings.failure), mapping, settings.broadcast_row_limit)


def project_failures(joined: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Joined runs as failure-ledger columns (no id), stamped with ``load_time``."""
    return joined.select(
        "query_id",
        "database_name",
        "schema_name",
        F.col("name").alias("task_name"),
        procedure_name(F.col("query_text")).alias("sp_name"),
        "error_code",
        strip_quotes(F.col("error_message")).alias("error_message"),
        "completed_time",
        "team",
        F.lit(as_of).alias("load_time"),
    )


def failure_order(extra: list[str]) -> list[Column]:
    """Send order: run id (NULL last, code-point order), team, then ``extra`` columns."""
    return [F.asc_nulls_last("query_id"), F.asc_nulls_last("team")] + [F.asc_nulls_last(c) for c in extra]


def number_failures(rows: DataFrame) -> DataFrame:
    """``rows`` with id 1..N by query_id, team and then the remaining columns.

    The trailing columns only break ties: rows equal on everything may take their ids
    in any order, and a hot run id never forms one oversized range partition.
    """
    extra = [c for c in rows.columns if c not in ("query_id", "team")]
    return number_rows(rows, failure_order(extra))


def pending_failures(
    runs: DataFrame, mapping: DataFrame, ledger: DataFrame, as_of: dt.datetime, settings: Settings
) -> DataFrame:
    """Today's unreported failures with their teams as numbered ledger rows.

    The day window and scope filters reach the scan; the mapping join is broadcast
    after a size check; the ledger anti join ignores NULL ids on both sides; the
    numbering is distributed and its input is checkpointed, so the returned rows stay
    fixed when the ledger is appended to afterwards.
    """
    today = filter_run_date(failure_scope(runs, settings.failure), as_of, settings.tz)
    joined = join_team(today, mapping, settings.broadcast_row_limit)
    shaped = project_failures(joined, as_of).where(F.col("query_id").isNotNull())
    fresh = exclude_notified_runs(shaped, ledger, drop_null_keys=True, row_limit=settings.broadcast_row_limit)
    return number_failures(fresh).select(*FAILURE_LEDGER_COLUMNS)


def failure_status(pending: DataFrame) -> DataFrame:
    """One row: 'Total Task Failed : N', also for N = 0."""
    return pending.agg(F.count(F.lit(1)).alias("n")).select(
        F.concat(F.lit("Total Task Failed : "), F.col("n").cast("string")).alias("status")
    )
