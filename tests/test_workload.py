"""Concurrency, bottlenecks, check intervals and the restored ledger on small histories with hand-written results."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from runalerts import schemas
from runalerts.operators import failures, restoration, workload
from runalerts.operators.messages import failure_messages
from runalerts.plans import jobs
from runalerts.sinks.writers import ensure_ledger
from tests.builders import TEST_SETTINGS, calendar, history, routes, run, ts


def _spans(spark, spans):
    rows = []
    for i, (begin, end, state) in enumerate(spans):
        row = list(run(f"q{i}", f"T{i}", state, end))
        rows.append(tuple(row[:10] + [ts(begin) if isinstance(begin, str) else begin]))
    return history(spark, rows + rows[:1])  # one row comes twice


def _hours(df):
    return {h: (p, round(m, 6)) for h, p, m in df.select(F.date_format("hour_start", "dd HH"), "peak_runs", "run_minutes").collect()}


def test_runs_under_way_are_counted_in_every_hour(spark):
    got = workload.hourly_concurrency(_spans(spark, [
        ("2024-01-01 10:30:00", "2024-01-01 13:00:00", "SUCCEEDED"),  # under way through two quiet hours, over at 13:00
        ("2024-01-01 10:40:00", "2024-01-01 10:50:00", "FAILED"),
        ("2024-01-01 10:50:00", "2024-01-01 10:55:00", "FAILED"),  # begins as the other ends
        ("2024-01-01 10:50:00", "2024-01-01 10:59:00", "SKIPPED"),
        ("2024-01-01 15:00:00", "2024-01-01 15:00:00", "SUCCEEDED"),
        ("2024-01-01 17:00:00", "2024-01-01 17:00:30", "EXECUTING"),
    ]))
    assert _hours(got) == {"01 10": (2, 45.0), "01 11": (1, 60.0), "01 12": (1, 60.0), "01 17": (1, 0.5)}


def test_concurrency_equals_a_count_at_every_change(spark):
    rng, start = random.Random(8), ts("2024-01-01 00:00:00")
    after = lambda seconds: start + dt.timedelta(seconds=seconds)
    spans = [(b, b + rng.choice([1, 60, 3600, 20000])) for b in (rng.randrange(0, 90000, 30) for _ in range(300))]
    got = _hours(workload.hourly_concurrency(_spans(spark, [(after(b), after(e), "SUCCEEDED") for b, e in spans])))
    expected = {}
    for hour in range(0, 120000, 3600):
        moments = {hour} | {b for b, _ in spans if hour <= b < hour + 3600}
        peak = max(sum(b <= m < e for b, e in spans) for m in moments)
        if peak:
            spent = sum(max(0, min(e, hour + 3600) - max(b, hour)) for b, e in spans)
            expected[after(hour).strftime("%d %H")] = (peak, round(spent / 60, 6))
    assert got == expected


def test_waits_are_charged_to_the_run_that_ended_them(spark):
    days = calendar(spark, [("2024-01-02", "1"), ("2024-01-03", "2"), ("2024-01-04", "3")])
    rows = [
        run("a", "A", "FAILED", "2024-01-02 20:00:00"),  # scheduled five minutes before
        run("b", "A", "SUCCEEDED", "2024-01-02 20:30:00"), run("c", "B", "SUCCEEDED", "2024-01-02 20:30:00"),
        run("d", "B", "SUCCEEDED", "2024-01-03 20:00:00"), run("e", "B", "SUCCEEDED", "2024-01-04 20:00:00"),
        run("f", "ALONE", "SUCCEEDED", "2024-01-03 20:00:00", root="ROOT_B"),
    ]
    got = workload.graph_bottlenecks(history(spark, rows + rows[:2]), days, TEST_SETTINGS).collect()
    assert sorted(tuple(r) for r in got) == [("ROOT_A", "A", 1, 35.0, 5.0, 35 / 40), ("ROOT_A", "B", 2, 5.0, 0.0, 5 / 40)]


def test_rarer_checks_miss_short_windows(spark):
    settings = replace(TEST_SETTINGS, completion=replace(TEST_SETTINGS.completion, expected=2))
    days = calendar(spark, [("2024-01-02", "1"), ("2024-01-03", "2")])
    rows = [
        run("a", "A", "SUCCEEDED", "2024-01-02 20:00:00"), run("b", "B", "SUCCEEDED", "2024-01-02 20:01:00"),
        run("c", "C", "SUCCEEDED", "2024-01-02 20:12:00"),  # the count stands at two for eleven minutes
        run("d", "A", "SUCCEEDED", "2024-01-03 20:00:00"), run("e", "B", "SUCCEEDED", "2024-01-03 20:00:00"),
        run("f", "A", "SUCCEEDED", "2024-01-03 20:00:00", root="ROOT_B"),
    ]
    late = spark.createDataFrame([("e", ts("2024-01-04 07:50:00"), False), ("f", ts("2024-01-09 00:00:00"), True)], schemas.LATE_DELIVERIES)
    got = workload.completion_check_schedule(history(spark, rows), days, late, settings, (5, 15, 60)).collect()
    assert sorted(tuple(r) for r in got) == [(5, 2, 0, 1, 2.0), (15, 0, 2, 0, None), (60, 0, 2, 0, None)]
    none = workload.completion_check_schedule(history(spark, []), days, late, settings, (5,)).collect()
    assert [tuple(r) for r in none] == [(5, 0, 0, 0, None)]


def test_overlong_failures_are_set_aside(spark, tmp_path):
    rows = [run("q" * 50, "T", "FAILED", "2024-01-01 10:00:00"), run("q" * 51, "é" * 201, "FAILED", "2024-01-01 10:00:00", error_code=None)]
    shaped = failures.project_failures(history(spark, rows).withColumn("team", F.lit("A")), ts("2024-01-02 00:00:00"))
    report = {r.column_name: (r.max_length, r.longest, r.too_long) for r in jobs.split_by_length(shaped, f"{tmp_path}/fit", f"{tmp_path}/long").collect()}
    assert len(report) == 7 and report["query_id"] == (50, 51, 1) and report["task_name"] == (200, 201, 1) and report["error_code"] == (10, 6, 0)
    assert [r.query_id for r in spark.read.schema(schemas.FAILURE_LEDGER).parquet(f"{tmp_path}/fit").collect()] == ["q" * 50]
    assert [r.too_long for r in spark.read.parquet(f"{tmp_path}/long").collect()] == [["query_id", "task_name"]]


@pytest.fixture
def sent(spark):
    """Four like failures of one task and one of another, each reported at 12:00; copies of the messages came twice."""
    rows = [run(f"q{i}", "T", "FAILED", f"2024-01-01 1{i}:00:00") for i in range(4)] + [run("u", "U", "SKIPPED", "2024-01-01 10:00:00", error_code=None)]
    runs = history(spark, rows)
    shaped = failures.project_failures(runs.withColumn("team", F.lit("LOGISTICS")), ts("2024-01-01 12:00:00"))
    numbered = failures.number_failures(shaped.where("query_id in ('q1', 'q2', 'u')"))
    messages = [failure_messages(numbered, routes(spark), ts(at), TEST_SETTINGS) for at in ("2024-01-01 12:00:00", "2024-01-01 12:30:00")]
    bodies = [r.payload for m in messages for r in m.collect()]
    bodies += bodies[:1] + ["{", '{"emails": []}', bodies[0].replace("ops@", "nobody@")]
    outbox = [(f"failure/{i}/data.json", body, ts("2024-01-01 12:00:00")) for i, body in enumerate(bodies)]
    return runs, spark.createDataFrame(outbox, schemas.OUTBOX_MESSAGES)


def test_messages_restore_the_failures_they_stand_for(spark, sent, tmp_path):
    runs, outbox = sent
    rows = restoration.restored_rows(outbox, runs, routes(spark), TEST_SETTINGS)
    got = rows.select("query_id", "team", F.date_format("load_time", "HH:mm"), "error_code").collect()
    assert sorted(tuple(r) for r in got) == [
        ("q1", "LOGISTICS", "12:00", "001234"), ("q2", "LOGISTICS", "12:00", "001234"), ("u", "LOGISTICS", "12:00", None),
    ]
    ledger = f"{tmp_path}/ledger"
    ensure_ledger(spark, ledger, schemas.FAILURE_LEDGER)
    assert jobs.restore_failure_ledger(rows, ledger)
    assert not jobs.restore_failure_ledger(rows, ledger)
    assert sorted(r.id for r in spark.read.parquet(ledger).collect()) == [1, 2, 3]


def test_restored_failures_equal_a_search_by_time(spark):
    rng, start = random.Random(5), ts("2024-02-01 00:00:00")
    minute = lambda m: start + dt.timedelta(minutes=m)
    rows = [(f"q{i:03}", rng.choice(["HOT"] * 9 + ["COLD"]), rng.randrange(3000)) for i in range(600)]
    runs = history(spark, [run(q, task, "FAILED", minute(m)) for q, task, m in rows])
    parts, expected = [], {}
    for at in range(100, 3000, 400):
        for task in ("HOT", "COLD"):
            n = rng.randrange(1, 60)
            fits = sorted((r for r in rows if r[1] == task and r[2] <= at), key=lambda r: (-r[2], r[0]))[:n]
            for r in fits:
                expected.setdefault(r[0], at)
            parts += [(i, f"{at}-{i}", "BUSINESS", "SUPPLY", task, "SP_X()", "001234", "Table T_1 missing at line 42.", minute(0), "PLANNING", at) for i in range(n)]
    outbox = []
    for at in sorted({p[-1] for p in parts}):
        pending = spark.createDataFrame([(*p[:-1], minute(at)) for p in parts if p[-1] == at], schemas.FAILURE_LEDGER)
        outbox += [(f"failure/{at}/{r.id}", r.payload, minute(at)) for r in failure_messages(pending, routes(spark), minute(at), TEST_SETTINGS).collect()]
    got = restoration.restored_rows(spark.createDataFrame(outbox, schemas.OUTBOX_MESSAGES), runs, routes(spark), TEST_SETTINGS)
    found = {r.query_id: r.at for r in got.select("query_id", F.unix_seconds("load_time").alias("at")).collect()}
    assert found == {q: int(minute(at).timestamp()) for q, at in expected.items()}
