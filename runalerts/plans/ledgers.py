"""Ledger queries: typed scans, creation and audits of what was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runalerts import schemas
from runalerts.operators import audits, reports
from runalerts.operators.restoration import restored_rows
from runalerts.plans import failures, jobs
from runalerts.session import fresh_dir, frozen
from runalerts.settings import DEFAULT_SETTINGS, Settings
from runalerts.sinks.writers import ensure_ledger
from runalerts.sources.readers import Tables


def scan_failure_ledger(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The failure ledger typed as declared; empty if it does not exist yet."""
    return Tables(spark, tables_dir).failure_ledger()


def scan_success_ledger(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The success ledger typed as declared; empty if it does not exist yet."""
    return Tables(spark, tables_dir).success_ledger()


def init_ledgers_at(spark: SparkSession, failure_path: str, success_path: str) -> DataFrame:
    """Create each ledger if absent (never replacing one) and report its row count."""
    ensure_ledger(spark, failure_path, schemas.FAILURE_LEDGER)
    ensure_ledger(spark, success_path, schemas.SUCCESS_LEDGER)
    failure_rows = spark.read.schema(schemas.FAILURE_LEDGER).parquet(failure_path).select(
        F.lit("failure_ledger").alias("ledger")
    )
    success_rows = spark.read.schema(schemas.SUCCESS_LEDGER).parquet(success_path).select(
        F.lit("success_ledger").alias("ledger")
    )
    both = failure_rows.unionByName(success_rows)
    names = spark.createDataFrame([("failure_ledger",), ("success_ledger",)], "ledger string")
    counts = both.groupBy("ledger").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "ledger", "left").select(
        "ledger", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def init_ledgers(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The ledgers of a data folder, created only where absent, with their row counts."""
    tables = Tables(spark, tables_dir)
    return init_ledgers_at(spark, tables.path("failure_ledger"), tables.path("success_ledger"))


def ledger_null_key_audit(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Failure-ledger rows without a run id; they would block all alerts under exact NOT IN."""
    return audits.ledger_null_key_audit(Tables(spark, tables_dir).failure_ledger())


def ledger_duplicate_sends(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs reported more than once, by a second team row or by a resend."""
    return audits.ledger_duplicate_sends(Tables(spark, tables_dir).failure_ledger())


def team_daily_digest(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per team and local day: alerts sent and the tasks they were for."""
    return reports.team_daily_digest(Tables(spark, tables_dir).failure_ledger(), settings.tz)


def ledger_length_check(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ledger column with a declared length, the longest text and the failures that don't fit.

    Failures that fit and those that don't go to tables of their own in a new folder.
    """
    out = fresh_dir(spark, "ledger-lengths")
    return jobs.split_by_length(failures.project_failures(spark, tables_dir, settings), f"{out}/fitting", f"{out}/quarantine")


def restore_failure_ledger(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The failures that the sent messages stand for, after filling a new ledger with them."""
    tables = Tables(spark, tables_dir)
    rows = frozen(restored_rows(tables.outbox_messages(), tables.task_runs(), tables.routes(), settings))
    jobs.restore_failure_ledger(rows, fresh_dir(spark, "restored-ledger"))
    return rows
