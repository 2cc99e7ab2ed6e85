"""Recoveries, missed alerts, silent tasks and causes on small histories with hand-written results."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

from pyspark.sql import functions as F

from runalerts import schemas
from runalerts.operators import incidents, notice_audits
from tests.builders import TEST_SETTINGS, calendar, history, run, ts

TZ = "America/Los_Angeles"


def _ledger(spark, rows):
    """Ledger rows of (query_id, task, completed, team)."""
    return spark.createDataFrame(
        [(i, q, "BUSINESS", "SUPPLY", task, "SP_X()", None, None, ts(done), team, ts(done)) for i, (q, task, done, team) in enumerate(rows)],
        schemas.FAILURE_LEDGER,
    )


def _late(spark, rows):
    return spark.createDataFrame([(q, ts(at), repeated) for q, at, repeated in rows], schemas.LATE_DELIVERIES)


def test_an_outage_ends_with_the_next_success(spark):
    ledger = _ledger(spark, [
        ("f1", "T", "2024-01-01 10:00:00", "A"), ("f2", "T", "2024-01-01 10:30:00", "A"), ("f2", "T", "2024-01-01 10:30:00", "B"),
        ("f2", "T", "2024-01-01 10:30:00", "A"), ("f3", "T", "2024-01-01 12:00:00", "A"), (None, "T", "2024-01-01 09:00:00", "A"),
        ("f4", "U", "2024-01-01 12:00:00", "A"),
    ])
    runs = history(spark, [
        run("s0", "T", "SUCCEEDED", "2024-01-01 09:30:00"), run("s1", "T", "SUCCEEDED", "2024-01-01 11:00:00"),
        run("s1", "T", "SUCCEEDED", "2024-01-01 11:00:00"), run("s2", "T", "SUCCEEDED", "2024-01-01 12:00:00"),
        run("f5", "T", "FAILED", "2024-01-01 13:00:00"), run("s3", "T", "SUCCEEDED", "2024-01-01 14:00:00", schema="OTHER"),
    ])
    got = {(r.team, r.task_name, str(r.recovered_at)): (r.failures, r.down_minutes) for r in incidents.outage_recovery(ledger, runs).collect()}
    assert got == {
        ("A", "T", "2024-01-01 11:00:00"): (2, 60.0), ("B", "T", "2024-01-01 11:00:00"): (1, 30.0),
        ("A", "T", "None"): (1, None),  # a success at the same instant is no recovery
        ("A", "U", "None"): (1, None),
    }


def test_recoveries_and_gaps_reach_over_partitions(spark):
    rng, start = random.Random(4), ts("2024-02-01 00:00:00")
    rows, reports = [], []
    for i in range(900):
        task, done = rng.choice(["HOT"] * 8 + ["A", "B"]), start + dt.timedelta(minutes=rng.randrange(20000))
        failed = rng.random() < 0.9
        rows.append(run(f"q{i}", task, "FAILED" if failed else "SUCCEEDED", done))
        if failed:
            reports.append((i, f"q{i}", "BUSINESS", "SUPPLY", task, None, None, None, done, "A", done))
    got = incidents.outage_recovery(spark.createDataFrame(reports, schemas.FAILURE_LEDGER), history(spark, rows))
    ends = {}
    for r in reports:
        later = [x[9] for x in rows if x[1] == r[4] and x[5] == "SUCCEEDED" and x[9] > r[8]]
        ends.setdefault((r[4], min(later, default=None)), []).append(r[8])
    micros = lambda t: t and (t - ts("1970-01-01 00:00:00")) // dt.timedelta(microseconds=1)
    found = got.select("task_name", F.unix_micros("recovered_at"), "failures", F.unix_micros("first_failure")).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(str((t, micros(e), len(f), micros(min(f)))) for (t, e), f in ends.items())

    as_of = start + dt.timedelta(minutes=21000)
    beats = {r.name: r.longest_gap_minutes for r in incidents.task_heartbeats(history(spark, rows), as_of).collect()}
    for task, gap in beats.items():
        starts = sorted({x[10] for x in rows if x[1] == task})
        assert gap == max((b - a).total_seconds() / 60 for a, b in zip(starts, starts[1:]))


def test_a_task_is_overdue_when_silent_for_longer_than_ever(spark):
    rows = [run(f"a{h}", "STEADY", "FAILED", f"2024-01-01 0{h}:05:00") for h in (1, 2, 4)]
    rows += [run("b", "ONCE", "SUCCEEDED", "2024-01-01 01:05:00"), run("c", "STEADY", "SUCCEEDED", "2024-01-01 09:05:00"), rows[0]]
    got = {r.name: (r.longest_gap_minutes, r.silent_minutes, r.overdue) for r in incidents.task_heartbeats(history(spark, rows), ts("2024-01-01 06:00:00")).collect()}
    assert got == {"STEADY": (120.0, 120.0, False), "ONCE": (None, 300.0, False)}
    later = incidents.task_heartbeats(history(spark, rows), ts("2024-01-01 06:00:01")).where("overdue")
    assert [r.name for r in later.collect()] == ["STEADY"]


def test_each_missed_alert_has_its_first_reason(spark):
    failures = history(spark, [
        run(None, "T", "SKIPPED", "2024-01-01 20:00:00"), run("gap", "T", "FAILED", "2024-01-02 07:30:00"),
        run("late", "T", "FAILED", "2024-01-01 20:00:00"), run("copied", "T", "FAILED", "2024-01-01 20:00:00"),
        run("copied", "T", "FAILED", "2024-01-01 20:00:00"), run("sent", "T", "FAILED", "2024-01-01 20:00:00"),
        run("in time", "T", "FAILED", "2024-01-01 20:00:00"),
    ])
    polls = spark.createDataFrame([(ts("2024-01-02 00:00:00"),), (ts("2024-01-02 07:00:00"),)], schemas.POLL_TIMES)
    late = _late(spark, [("late", "2024-01-02 07:00:01", False), ("late", "2024-01-04 00:00:00", False),
                         ("copied", "2024-01-03 00:00:00", True), ("in time", "2024-01-02 07:00:00", False)])
    ledger = _ledger(spark, [("sent", "T", "2024-01-01 20:00:00", "A"), (None, "T", "2024-01-01 20:00:00", "A")])
    got = incidents.missed_alerts(failures, ledger, polls, late, TZ, 100).collect()
    assert sorted((str(r.query_id), r.reason) for r in got) == [
        ("None", "no_run_id"), ("copied", "not_reported"), ("gap", "polling_gap"), ("in time", "not_reported"), ("late", "late_delivery"),
    ]


def test_errors_are_grouped_by_cause(spark):
    texts = ["Table 'A_1' missing at line 42.\ntrace 7", "Table 'B' missing at line 9.", "it's 5'", "it's 12 o'clock", "", None, None]
    rows = [run(f"q{i}", f"T{i}", "FAILED", "2024-01-01 10:00:00", error_message=t) for i, t in enumerate(texts)]
    rows += [rows[0], run("ok", "T", "SUCCEEDED", "2024-01-01 10:00:00")]
    got = {r.cause: (r.failures, r.tasks) for r in incidents.failure_causes(history(spark, rows)).collect()}
    assert got == {"Table ? missing at line #.": (2, 2), "it?": (1, 1), "it?clock": (1, 1), "": (1, 1), None: (2, 2)}


def _graph_days(spark):
    """A graph of three tasks that should succeed three times on working days."""
    rows = [run(f"a{i}", f"T{i}", "SUCCEEDED", "2024-01-02 20:00:00") for i in range(3)]  # complete
    rows += [run("b0", "T0", "SUCCEEDED", "2024-01-03 20:00:00"), run("b1", "T0", "SUCCEEDED", "2024-01-03 21:00:00"),
             run("b2", "T1", "FAILED", "2024-01-03 20:00:00")]
    rows += [run("c0", "ALONE", "SUCCEEDED", "2024-01-03 20:00:00", root="ROOT_B")]
    settings = replace(TEST_SETTINGS, completion=replace(TEST_SETTINGS.completion, expected=3))
    return rows, calendar(spark, [("2024-01-02", "1"), ("2024-01-03", "2"), ("2024-01-04", "3")]), settings


def test_a_shut_gate_names_missing_and_repeated_tasks(spark):
    rows, days, settings = _graph_days(spark)
    (row,) = notice_audits.shut_gate_causes(history(spark, rows), days, settings).collect()
    assert (row.root_task_id, row.day, row.success_count, row.tasks) == ("ROOT_A", "WD2", 2, 3)
    assert (row.missing_tasks, row.repeated_tasks) == (["T1", "T2"], ["T0"])


def test_late_successes_lose_or_hasten_notices(spark):
    rows, days, settings = _graph_days(spark)
    rows += [run("b3", "T1", "SUCCEEDED", "2024-01-03 22:00:00"), run("b4", "T2", "SUCCEEDED", "2024-01-03 22:00:00"), rows[0]]
    late = _late(spark, [("a1", "2024-01-03 08:00:00", False), ("b4", "2024-01-05 10:00:00", False), ("a0", "2024-01-09 00:00:00", True)])
    got = notice_audits.late_success_audit(history(spark, rows), days, late, settings).collect()
    assert sorted((r.day, r.seen_count, r.final_count, r.outcome, str(r.settled_at)) for r in got) == [
        ("WD1", 2, 3, "lost", "2024-01-03 08:00:00"), ("WD2", 3, 4, "premature", "2024-01-05 10:00:00"),
    ]
