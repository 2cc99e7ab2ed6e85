"""The two notification jobs, end to end, with their writes.

Each run: read the mapping anew, build one lazy plan, materialise the pending rows
once (checkpoint), write the outbox, append the ledger, return a status. The number of
Spark actions is fixed, whatever the number of notices.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runalerts import schemas
from runalerts.operators import audits, quality
from runalerts.operators.completion import success_notices, success_status
from runalerts.operators.failures import number_failures, pending_failures
from runalerts.operators.mapping import team_mapping
from runalerts.operators.messages import failure_messages, success_messages
from runalerts.session import frozen
from runalerts.settings import DEFAULT_SETTINGS, Settings, resolve_as_of
from runalerts.sinks.writers import (
    append_failure_ledger,
    append_success_ledger,
    ensure_ledger,
    write_failure_outbox,
    write_success_outbox,
    write_table,
)
from runalerts.sources.readers import (
    read_parquet,
    scan_failure_ledger,
    scan_mapping_csv,
    scan_success_ledger,
)


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Raw mapping (c1, c2, c3) from CSV files, or from a Parquet copy of them."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, schemas.MAPPING_RAW)
    return scan_mapping_csv(spark, path)


@dataclass
class FailureRun:
    """Outcome of one failure run: the frozen rows sent and appended, and the status."""

    rows: DataFrame
    status: str
    outbox_run: str | None


@dataclass
class SuccessRun:
    """Outcome of one completion run: notices sent and appended, statuses of shut gates."""

    rows: DataFrame
    statuses: DataFrame
    outbox_run: str | None


def run_failure_alerts(
    spark: SparkSession,
    history: DataFrame,
    mapping_path: str,
    ledger_path: str,
    outbox_dir: str,
    routes: DataFrame,
    as_of: dt.datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> FailureRun:
    """Report today's unreported failures: messages first, then the ledger.

    Delivery is at least once: a run stopped between the two writes is simply run
    again; its messages are resent with the same messageId and the ledger then gets
    the rows exactly once. A second run with the same ``as_of`` sends nothing.
    """
    as_of = resolve_as_of(as_of, settings.failure_as_of)
    mapping = team_mapping(read_mapping(spark, mapping_path), settings.failure)
    ledger = scan_failure_ledger(spark, ledger_path)
    pending = pending_failures(history, mapping, ledger, as_of, settings)
    count = pending.count()
    run_dir = None
    if count:
        run_dir = write_failure_outbox(failure_messages(pending, routes, as_of, settings), outbox_dir)
        append_failure_ledger(pending, ledger_path)
    return FailureRun(pending, f"Total Task Failed : {count}", run_dir)


def run_environment_failure_alerts(
    spark: SparkSession,
    history: DataFrame,
    mapping_path: str,
    routes: DataFrame,
    settings: Settings,
    as_of: dt.datetime | None = None,
) -> FailureRun:
    """The failure job of one environment: its ledger and outbox are those that its settings name.

    The ledger is created at the first run. Environments that name places of their own never see each
    other's alerts.
    """
    places = settings.places
    if not places.failure_ledger or not places.failure_outbox:
        raise ValueError("the settings name no places for the failure ledger and outbox")
    ensure_ledger(spark, places.failure_ledger, schemas.FAILURE_LEDGER)
    return run_failure_alerts(
        spark, history, mapping_path, places.failure_ledger, places.failure_outbox, routes, as_of, settings
    )


def run_success_notices(
    spark: SparkSession,
    history: DataFrame,
    calendar_raw: DataFrame,
    ledger_path: str,
    outbox_dir: str,
    routes: DataFrame,
    as_of: dt.datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> SuccessRun:
    """Send today's completion notices, then record them in the success ledger.

    Statuses are computed before the append, so a shut gate reports the count it saw.
    A second run with the same ``as_of`` finds the day in the ledger and sends nothing.
    """
    as_of = resolve_as_of(as_of, settings.completion_as_of)
    ledger = scan_success_ledger(spark, ledger_path)
    notices = success_notices(history, calendar_raw, ledger, as_of, settings)
    statuses = frozen(success_status(history, calendar_raw, ledger, as_of, settings))
    count = notices.count()
    run_dir = None
    if count:
        run_dir = write_success_outbox(success_messages(notices, routes, as_of, settings), outbox_dir)
        append_success_ledger(notices, ledger_path)
    return SuccessRun(notices, statuses, run_dir)


def send_failure_messages(messages: DataFrame, outbox_dir: str) -> tuple[int, str]:
    """Publish caller-supplied failure fields, one uncompressed JSON file each; returns (0, run folder).

    Fields are written as given: a NULL stays a JSON null.
    """
    return 0, write_failure_outbox(messages, outbox_dir)


def send_success_messages(messages: DataFrame, outbox_dir: str) -> tuple[int, str]:
    """Publish caller-supplied completion fields, one gzip JSON file each; returns (0, run folder)."""
    return 0, write_success_outbox(messages, outbox_dir)


def split_history(runs: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write valid history rows to ``clean_path`` and rows the jobs cannot key or date,
    with their reason, to ``quarantine_path``; returns both tables as read back."""
    valid, quarantined = quality.validate_task_history(runs)
    write_table(valid, clean_path)
    write_table(quarantined, quarantine_path)
    spark = runs.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def write_distinct_history(runs: DataFrame, path: str) -> DataFrame:
    """Write each distinct history row once, with its number of copies; returns the table."""
    write_table(quality.dedupe_task_history(runs), path)
    return runs.sparkSession.read.parquet(path)


def split_by_length(rows: DataFrame, fitting_path: str, quarantine_path: str) -> DataFrame:
    """Write failures that the ledger's declared lengths admit to ``fitting_path`` and the others to ``quarantine_path``.

    The first table has the ledger's columns and can be appended to it as it stands; the second names each
    row's overlong columns. Returns the report per column.
    """
    lengths = schemas.FAILURE_LEDGER_LENGTHS
    checked = frozen(rows.withColumn("too_long", audits.too_long_columns(lengths)))
    append_failure_ledger(number_failures(checked.where("size(too_long) = 0").drop("too_long")), fitting_path)
    write_table(checked.where("size(too_long) > 0"), quarantine_path)
    return audits.length_report(checked, lengths)


def restore_failure_ledger(rows: DataFrame, ledger_path: str) -> bool:
    """Fill an absent or empty failure ledger with ``rows``, numbered; one that holds rows stays untouched.

    Returns whether the ledger was filled.
    """
    if not scan_failure_ledger(rows.sparkSession, ledger_path).isEmpty():
        return False
    append_failure_ledger(number_failures(rows), ledger_path)
    return True
