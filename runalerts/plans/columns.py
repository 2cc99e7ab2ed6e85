"""Column-level queries: one output row per input row, computed with column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runalerts.functions.text import message_text, procedure_name, strip_quotes as strip_quotes_expr
from runalerts.functions.time import local_date as local_date_expr
from runalerts.functions.time import sent_at_text
from runalerts.operators.calendar import date_parts as date_parts_op
from runalerts.settings import DEFAULT_SETTINGS, Settings
from runalerts.sources.readers import Tables


def extract_procedure_name(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Called procedure, with its arguments, from each run's statement text."""
    runs = Tables(spark, tables_dir).task_runs()
    return runs.select("query_id", "query_text", procedure_name(F.col("query_text")).alias("sp_name"))


def strip_quotes(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Error text without single quotes, as stored in the failure ledger."""
    runs = Tables(spark, tables_dir).task_runs()
    return runs.select("query_id", strip_quotes_expr(F.col("error_message")).alias("error_message"))


def sanitize_error(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Error text reduced to letters and a few marks, as sent in failure messages."""
    runs = Tables(spark, tables_dir).task_runs()
    return runs.select("query_id", message_text(F.col("error_message")).alias("message_text"))


def local_date(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Business-zone calendar date of each run's completion."""
    runs = Tables(spark, tables_dir).task_runs()
    return runs.select("query_id", "completed_time", local_date_expr(F.col("completed_time"), settings.tz).alias("local_date"))


def date_parts(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Year and month of each calendar date."""
    return date_parts_op(Tables(spark, tables_dir).calendar_raw())


def format_sent_at(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Send-time text of each poll: business-zone wall time, with and without the place suffix."""
    polls = Tables(spark, tables_dir).poll_times()
    t = F.col("poll_time")
    return polls.select(
        "poll_time",
        sent_at_text(t, settings.tz, settings.failure.place_suffix).alias("failure_sent_at"),
        sent_at_text(t, settings.tz).alias("success_sent_at"),
    )


def success_label(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Completion message type of each success-ledger row: its label plus the fixed suffix."""
    ledger = Tables(spark, tables_dir).success_ledger()
    return ledger.select("id", "day", F.concat(F.col("day"), F.lit(settings.completion.type_suffix)).alias("message_type"))
