"""Helpers shared by the tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQL_DIR = Path(__file__).resolve().parent.parent / "runalerts" / "plans" / "sql"

TABLES = [
    "task_runs", "task_mapping_raw", "workday_calendar", "failure_ledger", "success_ledger",
    "notification_routes", "poll_times", "outbox_messages", "late_deliveries",
]


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def data_dir(name: str) -> str:
    return str(data_root() / name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per table of ``folder``, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def oracle(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta // dt.timedelta(microseconds=1))
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of a Spark result with timestamps as epoch microseconds (zone-independent)."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        cols.append(c.alias(field.name))
    ts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for row in df.select(*cols).collect():
        out.append(tuple(("ts", v) if (k in ts and v is not None) else _norm(v) for k, v in zip(df.columns, row)))
    return out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> int:
    """Assert that the Spark result and the SQL result hold the same rows; returns the count."""
    names, expected = duck_rows(con, sql)
    assert [n.lower() for n in names] == [n.lower() for n in df.columns], (names, df.columns)
    got = spark_rows(df)
    if ordered:
        assert len(got) == len(expected) and all(_close(a, b) for a, b in zip(got, expected))
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        if missing or extra:
            # Rows may differ only by float rounding: pair them on their other values.
            left, right = sorted(missing.elements(), key=_shape), sorted(extra.elements(), key=_shape)
            paired = len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))
            assert paired, (
                f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
            )
    return len(got)


def _shape(row: tuple) -> str:
    return repr(tuple(None if isinstance(v, float) else v for v in row))


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-5):
                return False
        elif x != y:
            return False
    return True
