"""Column expressions: text cleaning, zone-aware dates, ids."""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F
from runalerts.functions.text import loose_key, message_text, procedure_name, strip_quotes, task_key, team_of
from runalerts.functions.time import day_bounds, local_date, sent_at_text, utc_date
from tests.builders import ts


def _one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_procedure_name(spark):
    values = ["CALL a.b.P();", "CALL a.P(1.5)", "SELECT 1", "EXECUTE P", "a.", "", None, "MERGE INTO x.y\nUSING z.w\nON 1 = 1"]
    assert _one_column(spark, values, procedure_name) == [
        "P();", "5)", "SELECT 1", "EXECUTE P", None, None, None, "w\nON 1 = 1",
    ]


def test_strip_quotes_and_message_text(spark):
    text = "Table 'T_1' missing at line 42."
    assert _one_column(spark, [text, None, "it''s"], strip_quotes) == ["Table T_1 missing at line 42.", None, "its"]
    assert _one_column(spark, [text, "a\nb", "Tést: 99 «x»", None, "123"], message_text) == [
        "Table T_ missing at line .", "ab", "Tst  x", None, "",
    ]


def test_strip_quotes_is_idempotent(spark):
    values = ["a'b''c", "''", "\"quoted\" ‘typographic’", None]
    once = _one_column(spark, values, strip_quotes)
    assert _one_column(spark, once, strip_quotes) == once
    assert once[2] == "\"quoted\" ‘typographic’"


def test_task_key_trims_spaces_only(spark):
    values = ["  tsk_a ", "\ttsk_b", "tsk_c\r", " Tsk d ", "", None]
    assert _one_column(spark, values, task_key) == ["TSK_A", "\tTSK_B", "TSK_C\r", "TSK D", "", None]
    twice = _one_column(spark, _one_column(spark, values, task_key), task_key)
    assert twice == _one_column(spark, values, task_key)


def test_loose_key_trims_all_white_space(spark):
    assert _one_column(spark, ["\ttsk_b\r\n", "  x  "], loose_key) == ["TSK_B", "X"]


def test_team_of_exact_match(spark):
    expr = lambda c: team_of(c, ("Freight-Operations",), "Demand-Planning")
    values = ["Freight-Operations", "freight-operations", "Freight-Operations ", "Finance-Close", None]
    assert _one_column(spark, values, expr) == ["Freight-Operations"] + ["Demand-Planning"] * 4


def test_local_date_ignores_session_zone(spark):
    instants = [ts("2024-01-16 07:59:59.999"), ts("2024-01-16 08:00:00"), ts("2024-03-10 07:59:00"), ts("2024-03-10 08:00:00")]
    expected = [dt.date(2024, 1, 15), dt.date(2024, 1, 16), dt.date(2024, 3, 9), dt.date(2024, 3, 10)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Tokyo", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = _one_column(spark, instants, lambda c: local_date(c, "America/Los_Angeles"), "timestamp")
            assert got == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_day_bounds_follow_local_midnight():
    tz = "America/Los_Angeles"
    assert day_bounds(ts("2024-01-16 07:00:00"), tz) == (ts("2024-01-15 08:00:00"), ts("2024-01-16 07:00:00"))
    # 2024-03-10 is 23 hours long, 2024-11-03 25 hours.
    start, end = day_bounds(ts("2024-03-11 06:00:00"), tz)
    assert start == ts("2024-03-10 08:00:00")
    start, _ = day_bounds(ts("2024-03-11 07:30:00"), tz)
    assert start == ts("2024-03-11 07:00:00")
    start, _ = day_bounds(ts("2024-11-04 07:30:00"), tz)
    assert start == ts("2024-11-03 07:00:00")


def test_sent_at_text(spark):
    f = lambda c: sent_at_text(c, "America/Los_Angeles", " Los Angeles, USA")
    got = _one_column(spark, [ts("2024-12-05 07:00:00"), ts("2024-07-01 00:00:00.5")], f, "timestamp")
    assert got == ["2024-12-04 23:00:00.000 Los Angeles, USA", "2024-06-30 17:00:00.500 Los Angeles, USA"]


def test_malformed_calendar_date_fails_the_read(spark):
    import pytest

    from runalerts.functions.time import parse_calendar_date

    good = _one_column(spark, ["2024-03-01", None], parse_calendar_date)
    assert good == [dt.date(2024, 3, 1), None]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            with pytest.raises(Exception, match="bad calendar date"):
                _one_column(spark, ["2024-03-01", "2024-13-45"], parse_calendar_date)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_wall_times_hour_by_hour_in_other_session_zones(spark):
    tz = ZoneInfo("America/Los_Angeles")
    instants = [ts(day) + dt.timedelta(minutes=30 * i) for day in
                ("2024-03-09 12:00:00", "2024-03-30 12:00:00", "2024-10-26 12:00:00", "2024-11-02 12:00:00") for i in range(72)]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/Chicago", "Europe/Berlin"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert _one_column(spark, instants, lambda c: local_date(c, tz.key), "timestamp") == [i.astimezone(tz).date() for i in instants]
            assert _one_column(spark, instants, utc_date, "timestamp") == [i.date() for i in instants]
            texts = [i.astimezone(tz).strftime("%Y-%m-%d %H:%M:%S.000") for i in instants]
            assert _one_column(spark, instants, lambda c: sent_at_text(c, tz.key), "timestamp") == texts
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
