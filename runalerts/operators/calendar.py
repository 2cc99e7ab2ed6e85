"""Working-day calendar: labels of working days 1 and 2 and a monthly quality check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.functions.time import parse_calendar_date
from runalerts.settings import CompletionRules


def date_parts(calendar_raw: DataFrame) -> DataFrame:
    """(calendar_date, year, month) for every calendar row."""
    day = parse_calendar_date(F.col("calendar_date"))
    return calendar_raw.select(day.alias("calendar_date"), F.year(day).alias("year"), F.month(day).alias("month"))


def workday_lookup(calendar_raw: DataFrame, rules: CompletionRules) -> DataFrame:
    """Rows of the selected working days (exact text) with their labels, e.g. WD1."""
    day = parse_calendar_date(F.col("calendar_date"))
    return calendar_raw.where(F.col("workday").isin(*rules.workdays)).select(
        day.alias("calendar_date"),
        F.concat(F.lit(rules.label_prefix), F.col("workday")).alias("day"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
    )


def first_calendar_row(calendar_raw: DataFrame, rules: CompletionRules) -> DataFrame:
    """One date per (year, month, label): the earliest when several rows carry the label.

    The result has at most ``len(workdays)`` rows per month, a size bounded by the
    calendar's span, which makes it safe to broadcast into joins with run counts.
    """
    return (
        workday_lookup(calendar_raw, rules)
        .groupBy("year", "month", "day")
        .agg(F.min("calendar_date").alias("calendar_date"))
    )


def calendar_quality_check(calendar_raw: DataFrame, rules: CompletionRules) -> DataFrame:
    """Per month of the calendar's span (empty months included): WD1/WD2 dates and repeats.

    ``ok`` holds when the month has exactly one working day 1, one working day 2 and
    no repeated row.
    """
    first, second = rules.workdays[0], rules.workdays[1]
    text = F.col("calendar_date")
    dated = calendar_raw.select(
        F.substring(text, 1, 4).cast("int").alias("year"),
        F.substring(text, 6, 2).cast("int").alias("month"),
        parse_calendar_date(text).alias("date"),
        F.col("calendar_date"),
        F.col("workday"),
    )
    distinct_rows = dated.groupBy("year", "month", "calendar_date", "workday", "date").agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_month = distinct_rows.groupBy("year", "month").agg(
        F.count_distinct(F.when(F.col("workday") == first, F.col("date"))).alias("wd1_dates"),
        F.count_distinct(F.when(F.col("workday") == second, F.col("date"))).alias("wd2_dates"),
        F.min(F.when(F.col("workday") == first, F.col("date"))).alias("wd1_date"),
        F.min(F.when(F.col("workday") == second, F.col("date"))).alias("wd2_date"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    span = dated.agg(
        F.min(F.make_date("year", "month", F.lit(1))).alias("lo"),
        F.max(F.make_date("year", "month", F.lit(1))).alias("hi"),
    )
    months = span.select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.year("m").alias("year"), F.month("m").alias("month"))
    joined = months.join(per_month, ["year", "month"], "left")
    return joined.select(
        "year",
        "month",
        F.coalesce("wd1_dates", F.lit(0)).cast("long").alias("wd1_dates"),
        F.coalesce("wd2_dates", F.lit(0)).cast("long").alias("wd2_dates"),
        "wd1_date",
        "wd2_date",
        F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
    ).withColumn(
        "ok", (F.col("wd1_dates") == 1) & (F.col("wd2_dates") == 1) & (F.col("repeated_rows") == 0)
    )
