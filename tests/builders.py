"""Small hand-built tables for the tests. All names, ids and texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from runalerts import schemas
from runalerts.settings import CompletionRules, FailureRules, Settings

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An instant from 'YYYY-MM-DD HH:MM:SS[.fff]' read as UTC."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


# Rules of a small invented deployment used by the hand-written cases.
TEST_SETTINGS = Settings(
    failure=FailureRules(
        databases=("BUSINESS", "ANALYTICS"),
        schemas=("SUPPLY", "DELIVERY"),
        named_teams=("LOGISTICS",),
        default_team="PLANNING",
    ),
    completion=CompletionRules(databases=("BUSINESS",), schemas=("SUPPLY",)),
    failure_as_of=ts("2024-01-16 07:00:00"),
    completion_as_of=ts("2024-01-03 07:00:00"),
    stream_since=ts("2024-01-01 00:00:00"),
)


def run(
    query_id,
    name,
    state,
    completed,
    database="BUSINESS",
    schema="SUPPLY",
    root="ROOT_A",
    query_text="CALL DB.S.SP_X()",
    error_code="001234",
    error_message="Table 'T_1' missing at line 42.",
):
    completed_at = ts(completed) if isinstance(completed, str) else completed
    return (
        query_id, name, root, database, schema, state, query_text, error_code, error_message,
        completed_at, completed_at - dt.timedelta(minutes=5) if completed_at else None,
    )


def history(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.TASK_HISTORY)


def mapping(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw mapping rows (c1, c3); c2 is filled with a fixed database-schema text."""
    return spark.createDataFrame([(c1, "BUSINESS.SUPPLY", c3) for c1, c3 in rows], schemas.MAPPING_RAW)


def failure_ledger(spark: SparkSession, query_ids: list) -> DataFrame:
    rows = [
        (i + 1, q, "BUSINESS", "SUPPLY", "TSK_A", "SP_X()", "001234", "old", ts("2024-01-10 00:00:00"), "LOGISTICS",
         ts("2024-01-10 00:05:00"))
        for i, q in enumerate(query_ids)
    ]
    return spark.createDataFrame(rows, schemas.FAILURE_LEDGER)


def success_ledger(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (id, day, completed, root)."""
    data = [(i, day, ts(c), 8, ts(c) + dt.timedelta(minutes=10), root) for i, day, c, root in rows]
    return spark.createDataFrame(data, schemas.SUCCESS_LEDGER)


def routes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [
            ("LOGISTICS", ["ops@example.com", "logistics@example.com", "owner@example.com"]),
            ("PLANNING", ["ops@example.com", "planning@example.com", "owner@example.com"]),
            ("Completion-Notice", ["readers@example.com", "owner@example.com"]),
        ],
        schemas.ROUTES,
    )


def calendar(spark: SparkSession, rows: list[tuple[str, str | None]]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.WORKDAY_CALENDAR_RAW)


def weekday_calendar(spark: SparkSession, year: int = 2024) -> DataFrame:
    """Monday to Friday of ``year`` except 1 January, numbered from 1 in each month."""
    rows = []
    day = dt.date(year, 1, 1)
    count = {}
    while day.year == year:
        number = None
        if day.weekday() < 5 and not (day.month == 1 and day.day == 1):
            count[day.month] = count.get(day.month, 0) + 1
            number = str(count[day.month])
        rows.append((day.isoformat(), number))
        day += dt.timedelta(days=1)
    return calendar(spark, rows)
