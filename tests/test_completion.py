"""Completion notices: the exact-count gate, labels, ledger and statuses."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from runalerts.operators.calendar import first_calendar_row
from runalerts.operators.completion import completion_gate, success_notices, success_status
from runalerts.plans.jobs import run_success_notices
from runalerts.sinks.writers import append_success_ledger
from runalerts.sources.readers import read_outbox_files, scan_success_ledger
from runalerts import schemas
from tests.builders import TEST_SETTINGS, calendar, history, routes, run, success_ledger, ts, weekday_calendar

WD1 = ts("2024-01-03 07:00:00")  # 2024-01-02 23:00 local, working day 1 of January 2024
WD2 = ts("2024-01-04 07:00:00")


def _successes(spark, tasks, day="2024-01-02", root="ROOT_A", hour=18):
    rows = [run(f"{root}-{day}-{i}", t, "SUCCEEDED", f"{day} {hour}:{i:02d}:00", root=root) for i, t in enumerate(tasks)]
    return rows


def _empty_ledger(spark):
    return spark.createDataFrame([], schemas.SUCCESS_LEDGER)


def _notices(spark, rows, as_of=WD1, cal=None, ledger=None):
    cal = cal if cal is not None else weekday_calendar(spark)
    ledger = ledger if ledger is not None else _empty_ledger(spark)
    runs = history(spark, rows)
    notes = success_notices(runs, cal, ledger, as_of, TEST_SETTINGS).collect()
    status = {r.root_task_id: r.status for r in success_status(runs, cal, ledger, as_of, TEST_SETTINGS).collect()}
    return notes, status


EIGHT = [f"T{i}" for i in range(8)]


def test_eight_successes_notify_once(spark, workdir):
    ledger_path, outbox = f"{workdir}/ledger", f"{workdir}/outbox"
    _empty_ledger(spark).write.parquet(ledger_path)
    runs = history(spark, _successes(spark, EIGHT))
    cal = weekday_calendar(spark)
    first = run_success_notices(spark, runs, cal, ledger_path, outbox, routes(spark), as_of=WD1, settings=TEST_SETTINGS)
    rows = first.rows.collect()
    assert [(r.id, r.day, r.count_task, r.root_task_id) for r in rows] == [(1, "WD1", 8, "ROOT_A")]
    assert rows[0].completed_time == dt.datetime(2024, 1, 2, 18, 7)
    assert first.statuses.first().status is None
    messages = read_outbox_files(spark, first.outbox_run, schemas.SUCCESS_MESSAGE).collect()
    assert len(messages) == 1 and messages[0].messageType == "WD1 Updated4"
    assert messages[0].timestamp == "2024-01-02 23:00:00.000"
    assert messages[0].emails == ["readers@example.com", "owner@example.com"]

    again = run_success_notices(spark, runs, cal, ledger_path, outbox, routes(spark), as_of=WD1, settings=TEST_SETTINGS)
    assert again.rows.count() == 0 and again.outbox_run is None
    assert again.statuses.first().status.endswith("Count: 0/8")
    assert scan_success_ledger(spark, ledger_path).count() == 1


@pytest.mark.parametrize(
    "tasks, failures, notices, status_end",
    [
        (EIGHT[:7], 0, 0, "Count: 7/8"),
        (EIGHT[:7], 1, 0, "Count: 7/8"),
        (EIGHT + ["T8"], 0, 0, "Count: 9/8"),
        (EIGHT[:7] + ["T0"], 0, 1, None),
    ],
)
def test_gate_counts_rows(spark, tasks, failures, notices, status_end):
    rows = _successes(spark, tasks) + [run("f1", "T0", "FAILED", "2024-01-02 19:00:00", root="ROOT_A")] * failures
    notes, status = _notices(spark, rows)
    assert len(notes) == notices
    if status_end is None:
        assert status["ROOT_A"] is None
    else:
        assert status["ROOT_A"] == f"Already Mail sent for WD12024-01-02 | Or Task in progress with Count: {status_end.split(': ')[1]}"


def test_not_a_working_day_or_no_calendar_month(spark):
    notes, status = _notices(spark, _successes(spark, EIGHT, day="2024-01-04"), as_of=ts("2024-01-05 07:00:00"))
    assert notes == [] and status["ROOT_A"] is None
    notes, status = _notices(spark, _successes(spark, EIGHT), cal=calendar(spark, [("2024-02-01", "1")]))
    assert notes == [] and status["ROOT_A"] is None


def test_wd1_and_wd2_on_one_date_both_fire(spark):
    cal = calendar(spark, [("2024-01-02", "1"), ("2024-01-02", "2"), ("2024-01-03", "3")])
    notes, _ = _notices(spark, _successes(spark, EIGHT), cal=cal)
    assert sorted(r.day for r in notes) == ["WD1", "WD2"]
    assert sorted(r.id for r in notes) == [1, 2]
    _, status = _notices(spark, _successes(spark, EIGHT[:3]), cal=cal)
    assert status["ROOT_A"].startswith("Already Mail sent for WD12024-01-02")


def test_ids_continue_after_ledger_and_roots_are_separate(spark):
    ledger = success_ledger(spark, [(41, "WD1", "2023-12-01 20:00:00", "ROOT_Z")])
    rows = _successes(spark, EIGHT, root="ROOT_B") + _successes(spark, EIGHT, root="ROOT_A") + _successes(spark, EIGHT[:2], root="ROOT_C")
    notes, status = _notices(spark, rows, ledger=ledger)
    assert [(r.id, r.root_task_id) for r in sorted(notes, key=lambda r: r.id)] == [(42, "ROOT_A"), (43, "ROOT_B")]
    assert status["ROOT_C"].endswith("Count: 2/8")


def test_working_day_two(spark):
    notes, _ = _notices(spark, _successes(spark, EIGHT, day="2024-01-03"), as_of=WD2)
    assert [r.day for r in notes] == ["WD2"]


@pytest.mark.parametrize("day", ["2024-03-10", "2024-11-03"])
def test_daylight_saving_days_count_whole_local_day(spark, day):
    # Runs spread over the whole local day, in UTC: local 00:30 to 23:30.
    local = dt.datetime.fromisoformat(day)
    from zoneinfo import ZoneInfo

    zone = ZoneInfo("America/Los_Angeles")
    instants = [(local + dt.timedelta(minutes=30) + dt.timedelta(hours=3 * i)).replace(tzinfo=zone) for i in range(8)]
    rows = [run(f"r{i}", f"T{i}", "SUCCEEDED", t.astimezone(dt.timezone.utc)) for i, t in enumerate(instants)]
    outside = (local - dt.timedelta(minutes=1)).replace(tzinfo=zone).astimezone(dt.timezone.utc)
    rows.append(run("early", "T9", "SUCCEEDED", outside))
    gate = completion_gate(history(spark, rows), TEST_SETTINGS).where(F.col("local_date") == F.lit(local.date())).collect()
    assert [(g.success_count, g.passed) for g in gate] == [(8, True)]


def test_first_calendar_row_takes_earliest(spark):
    cal = calendar(spark, [("2025-03-03", "1"), ("2025-03-04", "2"), ("2025-03-17", "1"), ("2025-03-03", "1"), ("2025-04-01", None)])
    rows = {(r.year, r.month, r.day): r.calendar_date for r in first_calendar_row(cal, TEST_SETTINGS.completion).collect()}
    assert rows == {(2025, 3, "WD1"): dt.date(2025, 3, 3), (2025, 3, "WD2"): dt.date(2025, 3, 4)}


def test_success_ledger_append_is_append_only(spark, workdir):
    ledger_path = f"{workdir}/ledger"
    success_ledger(spark, [(1, "WD1", "2023-12-01 20:00:00", None)]).write.parquet(ledger_path)
    runs = history(spark, _successes(spark, EIGHT))
    notes = success_notices(runs, weekday_calendar(spark), scan_success_ledger(spark, ledger_path), WD1, TEST_SETTINGS)
    append_success_ledger(notes, ledger_path)
    after = scan_success_ledger(spark, ledger_path).orderBy("id").collect()
    assert [(r.id, r.root_task_id) for r in after] == [(1, None), (2, "ROOT_A")]
