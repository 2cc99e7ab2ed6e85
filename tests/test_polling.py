"""Poll assignment (as-of match) and latency against a brute-force replay."""

from __future__ import annotations

import datetime as dt
import random
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from runalerts.operators.polling import alert_latency, assign_polls
from tests.builders import ts

TZ = "America/Los_Angeles"


def _brute(failures, polls):
    zone = ZoneInfo(TZ)
    out = []
    for q, done in failures:
        day = done.astimezone(zone).date()
        later = [p for p in polls if p.astimezone(zone).date() == day and p >= done]
        out.append((q, min(later) if later else None))
    return out


def test_assign_polls_matches_replay(spark):
    rng = random.Random(3)
    start = ts("2024-03-08 00:00:00")
    polls = []
    for d in range(8):
        for hour in (0, 7):
            polls.append(start + dt.timedelta(days=d, hours=hour))
    polls += polls[:3]  # repeated poll rows change nothing
    polls.append(start + dt.timedelta(days=2, hours=19))  # a manual extra poll
    failures = [(f"q{i}", start + dt.timedelta(minutes=rng.randint(0, 8 * 24 * 60))) for i in range(300)]
    f_df = spark.createDataFrame(failures, "query_id string, completed_time timestamp")
    p_df = spark.createDataFrame([(p,) for p in polls], "poll_time timestamp")
    got = {r.query_id: r.notified_at for r in assign_polls(f_df, p_df, TZ, 1000).collect()}
    for q, expected in _brute(failures, polls):
        value = got[q].replace(tzinfo=dt.timezone.utc) if got[q] else None
        assert value == expected, q


def test_latency_summary(spark):
    rows = [
        ("A", ts("2024-01-15 06:00:00"), ts("2024-01-15 07:00:00")),
        ("A", ts("2024-01-15 06:30:00"), ts("2024-01-15 07:00:00")),
        ("A", ts("2024-01-16 07:30:00"), None),
    ]
    df = spark.createDataFrame(rows, "team string, completed_time timestamp, notified_at timestamp").withColumn(
        "local_date", F.to_date(F.convert_timezone(None, F.lit(TZ), F.col("completed_time")))
    )
    out = alert_latency(df).collect()
    assert [(r.team, r.month, r.failures, r.missed, r.avg_delay_minutes, r.max_delay_minutes) for r in out] == [
        ("A", "2024-01", 3, 1, 45.0, 60.0)
    ]
