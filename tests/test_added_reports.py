"""Run durations, failure streaks and stale open runs against brute force on built rows."""

from __future__ import annotations

import datetime as dt
import random

from runalerts import schemas
from runalerts.operators.quality import stale_open_runs
from runalerts.operators.reports import failure_streaks, run_duration_stats
from tests.builders import history, run, ts


def test_failure_streaks_match_replay(spark):
    rng = random.Random(11)
    start = ts("2024-02-01 00:00:00")
    rows, by_task = [], {}
    for i in range(400):
        task = rng.choice(["HOT", "HOT", "HOT", "A", "B", "C"])
        state = rng.choice(["SUCCEEDED", "FAILED", "CANCELLED", "SKIPPED", "SUCCEEDED"])
        done = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        rows.append(run(f"q{i}", task, state, done))
        by_task.setdefault(task, []).append((done, state))
    got = {r.name: (r.current_streak, r.streak_started) for r in failure_streaks(history(spark, rows), 100).collect()}
    for task, events in by_task.items():
        last_ok = max((d for d, s in events if s == "SUCCEEDED"), default=None)
        after = [d for d, s in events if s != "SUCCEEDED" and (last_ok is None or d > last_ok)]
        if not after:
            assert task not in got
        else:
            assert got[task][0] == len(after)
            assert got[task][1].replace(tzinfo=dt.timezone.utc) == min(after)


def test_run_duration_stats(spark):
    rows = [run(f"q{i}", "T", "SUCCEEDED", ts("2024-01-01 10:00:00") + dt.timedelta(minutes=i)) for i in range(5)]
    out = run_duration_stats(history(spark, rows)).collect()
    assert [(r.name, r.runs, r.avg_minutes, r.median_minutes, r.max_minutes) for r in out] == [("T", 5, 5.0, 5.0, 5.0)]


def test_stale_open_runs(spark):
    as_of = ts("2024-01-10 12:00:00")

    def open_run(qid, state, scheduled):
        return (qid, "T", "R", "DB", "S", state, None, None, None, None, ts(scheduled))

    rows = [
        open_run("q1", "EXECUTING", "2024-01-10 01:00:00"),
        open_run("q2", "EXECUTING", "2024-01-10 01:00:00"),
        run("q2", "T", "SUCCEEDED", "2024-01-10 03:00:00"),
        open_run("q3", "SCHEDULED", "2024-01-10 10:00:00"),
        open_run(None, "SCHEDULED", "2024-01-09 10:00:00"),
    ]
    df = spark.createDataFrame(rows, schemas.TASK_HISTORY)
    out = sorted((str(r.query_id), r.open_hours) for r in stale_open_runs(df, as_of, 6.0, 10).collect())
    assert out == [("None", 26.0), ("q1", 11.0)]


def _brute_streaks(rows):
    by_task = {}
    for r in set(rows):  # a re-delivered copy is not another run
        if r[9] is None or r[5] not in ("SUCCEEDED", "FAILED", "FAILED_AND_AUTO_SUSPENDED", "CANCELLED", "SKIPPED"):
            continue
        by_task.setdefault(r[1], []).append((r[9], r[0] is None, r[0] or "", r[5]))
    out = {}
    for name, events in by_task.items():
        events.sort()
        best = cur = fails = 0
        for _, _, _, state in events:
            if state == "SUCCEEDED":
                cur = 0
            else:
                cur += 1
                fails += 1
                best = max(best, cur)
        out[name] = (len(events), fails, best, cur)
    return out


def test_longest_failure_streaks_match_brute_force(spark):
    from runalerts.operators.reports import longest_failure_streaks

    rng = random.Random(21)
    start = ts("2024-02-01 00:00:00")
    rows = []
    for i in range(1500):
        task = rng.choice(["HOT"] * 6 + ["A", "B", "C", "ALLFAIL"])
        state = "FAILED" if task == "ALLFAIL" else rng.choice(["SUCCEEDED", "FAILED", "FAILED", "CANCELLED", "SKIPPED"])
        done = start + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 5))
        rows.append(run(f"q{i}", task, state, done))
    rows.append(run("open", "A", "EXECUTING", None))
    rows += [rows[3]] * 4  # re-delivered copies
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {r.name: (r.runs, r.failures, r.longest_streak, r.current_streak)
               for r in longest_failure_streaks(history(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == _brute_streaks(rows)
    assert got["ALLFAIL"][2] == got["ALLFAIL"][1] == got["ALLFAIL"][3]


def test_copies_are_not_further_failures_or_runs(spark):
    rows = [run("q1", "T", "SUCCEEDED", "2024-01-01 10:00:00"), *[run("q2", "T", "FAILED", "2024-01-01 11:00:00")] * 3]
    df = history(spark, rows)
    assert [r.current_streak for r in failure_streaks(df, 100).collect()] == [1]
    assert [r.runs for r in run_duration_stats(df).collect()] == [2]


def test_estimated_failing_tasks_are_close_to_the_exact_number(spark):
    from runalerts.operators.reports import approx_distinct_failed_tasks

    rows = [run(f"q{i}", f"T{i % 700}", "FAILED", "2024-01-02 18:00:00") for i in range(1500)]
    (row,) = approx_distinct_failed_tasks(history(spark, rows), "America/Los_Angeles").collect()
    assert abs(row.distinct_failed_tasks - 700) <= 35
