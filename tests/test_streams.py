"""Streams over a folder of history files, one file per micro-batch, with restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from runalerts import schemas
from runalerts.sources.readers import scan_failure_ledger, scan_success_ledger
from runalerts.streaming.streams import (
    read_deduped,
    stream_dedupe_task_history,
    stream_failure_alerts,
    stream_success_notices,
)
from tests.builders import TEST_SETTINGS, failure_ledger, history, mapping, routes, run, weekday_calendar


def _drop(spark, rows, folder, name):
    history(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def _files_in(folder):
    return f"{folder}/*"


def test_failure_stream_reports_each_failure_once(spark, workdir):
    src = f"{workdir}/history"
    mapping(spark, [("TSK_A", "LOGISTICS"), ("TSK_B", None)]).write.parquet(f"{workdir}/mapping.parquet")
    ledger = f"{workdir}/ledger"
    failure_ledger(spark, ["old"]).write.parquet(ledger)
    q1 = run("q1", "TSK_A", "FAILED", "2024-01-15 20:00:00")
    _drop(spark, [q1, q1, q1, run("q2", "TSK_U", "FAILED", "2024-01-15 20:00:00"), run("s1", "TSK_A", "SUCCEEDED", "2024-01-15 20:00:00"),
                  run("old", "TSK_A", "FAILED", "2024-01-14 20:00:00")], src, "part1")
    # A re-delivered copy, a late failure (after the day's last poll) and a NULL id.
    _drop(spark, [q1, run("q3", "TSK_B", "CANCELLED", "2024-01-16 07:30:00"), run(None, "TSK_A", "SKIPPED", "2024-01-16 01:00:00"),
                  run("q0", "TSK_A", "FAILED", "2023-12-31 20:00:00")], src, "part2")

    def go():
        query = stream_failure_alerts(
            spark, _files_in(src), f"{workdir}/mapping.parquet", ledger, f"{workdir}/outbox", routes(spark),
            f"{workdir}/checkpoint", settings=TEST_SETTINGS, max_files_per_trigger=1,
        )
        query.awaitTermination()

    go()
    reported = scan_failure_ledger(spark, ledger).where(F.col("query_id") != "old")
    assert sorted((r.query_id, r.team) for r in reported.collect()) == [("q1", "LOGISTICS"), ("q3", "PLANNING")]

    # Restart: committed batches are not repeated; a new file is read.
    _drop(spark, [run("q4", "TSK_A", "FAILED", "2024-01-20 20:00:00"), q1], src, "part3")
    go()
    reported = scan_failure_ledger(spark, ledger).where(F.col("query_id") != "old")
    assert sorted(r.query_id for r in reported.collect()) == ["q1", "q3", "q4"]


def test_dedupe_stream_passes_each_row_once(spark, workdir):
    src = f"{workdir}/history"
    a = run("a", "T", "SUCCEEDED", "2024-01-02 10:00:00")
    b = run("b", "T", "FAILED", "2024-01-02 11:00:00", error_message=None)
    open_run = (None, "T", "R", "BUSINESS", "SUPPLY", "EXECUTING", None, None, None, None, None)
    _drop(spark, [a, b, a, open_run], src, "part1")
    _drop(spark, [b, run("c", "T", "SUCCEEDED", "2024-01-05 10:00:00"), open_run], src, "part2")
    out = f"{workdir}/distinct"

    def go():
        stream_dedupe_task_history(spark, _files_in(src), out, f"{workdir}/checkpoint", max_files_per_trigger=1).awaitTermination()

    go()
    rows = read_deduped(spark, out).collect()
    assert sorted(str(r.query_id) for r in rows) == ["None", "a", "b", "c"]
    _drop(spark, [a, run("d", "T", "SUCCEEDED", "2024-01-02 10:00:00")], src, "part3")
    go()
    rows = read_deduped(spark, out).collect()
    assert sorted(str(r.query_id) for r in rows) == ["None", "a", "b", "c", "d"]
    assert read_deduped(spark, out).columns == schemas.HISTORY_COLUMNS


def test_success_stream_notifies_when_count_reaches_expected(spark, workdir):
    src = f"{workdir}/history"
    ledger = f"{workdir}/ledger"
    spark.createDataFrame([], schemas.SUCCESS_LEDGER).write.parquet(ledger)
    day = dt.datetime(2024, 1, 2, 18, 0, tzinfo=dt.timezone.utc)
    rows = [run(f"r{i}", f"T{i}", "SUCCEEDED", day + dt.timedelta(minutes=i)) for i in range(10)]
    _drop(spark, rows[:7], src, "part1")
    _drop(spark, rows[7:8], src, "part2")
    _drop(spark, rows[8:9], src, "part3")

    def go():
        stream_success_notices(
            spark, _files_in(src), weekday_calendar(spark), ledger, f"{workdir}/outbox", routes(spark),
            f"{workdir}/checkpoint", settings=TEST_SETTINGS, max_files_per_trigger=1,
        ).awaitTermination()

    go()
    notices = scan_success_ledger(spark, ledger).collect()
    assert [(n.id, n.day, n.count_task, n.root_task_id) for n in notices] == [(1, "WD1", 8, "ROOT_A")]
    _drop(spark, rows[9:], src, "part4")
    go()
    assert scan_success_ledger(spark, ledger).count() == 1


def test_success_stream_counts_rows_however_late(spark, workdir):
    src = f"{workdir}/history"
    ledger = f"{workdir}/ledger"
    spark.createDataFrame([], schemas.SUCCESS_LEDGER).write.parquet(ledger)
    day = dt.datetime(2024, 1, 3, 18, 0, tzinfo=dt.timezone.utc)  # working day 2 of January 2024
    rows = [run(f"r{i}", f"T{i}", "SUCCEEDED", day + dt.timedelta(minutes=i), root="ROOT_L") for i in range(8)]
    later = run("x1", "T0", "SUCCEEDED", day + dt.timedelta(days=7), root="ROOT_M")
    _drop(spark, rows[:6] + [later], src, "part1")
    _drop(spark, rows[6:], src, "part2")  # arrive after a row that completed a week later

    def go():
        stream_success_notices(
            spark, _files_in(src), weekday_calendar(spark), ledger, f"{workdir}/outbox", routes(spark),
            f"{workdir}/checkpoint", settings=TEST_SETTINGS, max_files_per_trigger=1,
        ).awaitTermination()

    go()
    notices = scan_success_ledger(spark, ledger).collect()
    assert [(n.day, n.count_task, n.root_task_id) for n in notices] == [("WD2", 8, "ROOT_L")]
    go()
    assert scan_success_ledger(spark, ledger).count() == 1


def test_success_stream_keeps_no_state_and_counts_a_repeated_batch_once(spark, workdir):
    src, ledger, checkpoint = f"{workdir}/history", f"{workdir}/ledger", f"{workdir}/checkpoint"
    spark.createDataFrame([], schemas.SUCCESS_LEDGER).write.parquet(ledger)
    day = dt.datetime(2024, 1, 2, 18, 0, tzinfo=dt.timezone.utc)

    def go():
        stream_success_notices(
            spark, _files_in(src), weekday_calendar(spark), ledger, f"{workdir}/outbox", routes(spark), checkpoint,
            settings=TEST_SETTINGS, max_files_per_trigger=1,
        ).awaitTermination()

    _drop(spark, [run(f"r{i}", f"T{i}", "SUCCEEDED", day) for i in range(5)], src, "part1")
    go()
    # The stream stops before it notes that its first batch is done, and runs it again.
    Path(f"{checkpoint}/commits/0").unlink()
    Path(f"{checkpoint}/commits/.0.crc").unlink(missing_ok=True)
    _drop(spark, [run(f"r{i}", f"T{i}", "SUCCEEDED", day) for i in range(5, 8)], src, "part2")
    go()
    assert [(n.day, n.count_task) for n in scan_success_ledger(spark, ledger).collect()] == [("WD1", 8)]
    assert not Path(f"{checkpoint}/state").exists()


def test_dedupe_stream_never_drops_a_row_on_a_digest_match(spark, workdir, monkeypatch):
    from runalerts.streaming import streams

    # A digest that collides for every row, so each later row takes the exact comparison.
    monkeypatch.setattr(streams, "row_digest", lambda cols: F.lit("collide"))
    src = f"{workdir}/history"
    a = run("a", "T", "SUCCEEDED", "2024-01-02 10:00:00")
    _drop(spark, [a], src, "part1")
    _drop(spark, [a, run("b", "T", "SUCCEEDED", "2024-01-02 10:00:00"), run("c", "T", "FAILED", "2024-01-02 12:00:00")], src, "part2")
    out = f"{workdir}/distinct"
    stream_dedupe_task_history(spark, _files_in(src), out, f"{workdir}/checkpoint", max_files_per_trigger=1).awaitTermination()
    assert sorted(r.query_id for r in read_deduped(spark, out).collect()) == ["a", "b", "c"]


def test_failure_stream_reads_mapping_files_added_between_batches(spark, workdir):
    import os

    src, maps, ledger = f"{workdir}/history", f"{workdir}/mapping", f"{workdir}/ledger"
    os.makedirs(maps)
    # Made-up mapping lines, written as header-less CSV as the mapping export would be.
    with open(f"{maps}/part-1.csv", "w") as handle:
        handle.write("  tsk_a ,BUSINESS.SUPPLY,LOGISTICS\n")
    spark.createDataFrame([], schemas.FAILURE_LEDGER).write.parquet(ledger)
    _drop(spark, [run("n1", "TSK_NEW", "FAILED", "2024-01-15 20:00:00"), run("a1", "TSK_A", "FAILED", "2024-01-15 20:00:00")], src, "part1")

    def go():
        stream_failure_alerts(
            spark, _files_in(src), maps, ledger, f"{workdir}/outbox", routes(spark), f"{workdir}/checkpoint",
            settings=TEST_SETTINGS, max_files_per_trigger=1,
        ).awaitTermination()

    go()
    assert sorted(r.query_id for r in scan_failure_ledger(spark, ledger).collect()) == ["a1"]
    with open(f"{maps}/part-2.csv", "w") as handle:
        handle.write("TSK_NEW,BUSINESS.SUPPLY,\n")
    _drop(spark, [run("n2", "TSK_NEW", "CANCELLED", "2024-01-16 20:00:00")], src, "part2")
    go()
    rows = sorted((r.query_id, r.team) for r in scan_failure_ledger(spark, ledger).collect())
    assert rows == [("a1", "LOGISTICS"), ("n2", "PLANNING")]
