"""The failure pipeline on hand-written runs, and the job's writes and reruns."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from runalerts import schemas
from runalerts.operators.failures import failure_status, pending_failures
from runalerts.operators.mapping import team_mapping
from runalerts.plans.jobs import run_failure_alerts
from runalerts.sinks.writers import append_failure_ledger, write_failure_outbox
from runalerts.operators.messages import failure_messages
from runalerts.sources.readers import read_outbox_files, scan_failure_ledger
from tests.builders import TEST_SETTINGS, failure_ledger, history, mapping, routes, run

MAPPING_ROWS = [("  tsk_a ", "LOGISTICS"), ("TSK_B", "logistics"), ("TSK_C", None), ("TSK_D", "LOGISTICS"), ("TSK_D", "OTHER")]


def _runs(spark):
    return history(spark, [
        run("q01", "TSK_A", "FAILED", "2024-01-15 20:00:00"),
        run("q02", "TSK_B", "CANCELLED", "2024-01-15 18:00:00", database="ANALYTICS"),
        run("q03", "TSK_C", "SKIPPED", "2024-01-16 06:59:00", error_code=None, error_message=None),
        run("q04", "TSK_D", "FAILED_AND_AUTO_SUSPENDED", "2024-01-15 08:00:00"),
        run("q05", "TSK_A", "FAILED", "2024-01-15 07:59:59.999"),
        run("q06", "tsk_a", "FAILED", "2024-01-15 20:00:00"),
        run("q07", "TSK_X", "FAILED", "2024-01-15 20:00:00"),
        run("q08", "TSK_A", "SUCCEEDED", "2024-01-15 20:00:00"),
        run("q09", "TSK_A", "FAILED", "2024-01-15 20:00:00"),
        run("q10", "TSK_A", "FAILED", "2024-01-15 20:00:00", database="SANDBOX"),
        run("q11", "TSK_A", "FAILED", "2024-01-16 07:30:00"),
        run(None, "TSK_A", "SKIPPED", "2024-01-15 21:00:00"),
    ])


def test_pending_failures_hand_written(spark):
    rows = pending_failures(
        _runs(spark), team_mapping(mapping(spark, MAPPING_ROWS), TEST_SETTINGS.failure),
        failure_ledger(spark, ["q09"]), TEST_SETTINGS.failure_as_of, TEST_SETTINGS,
    ).orderBy("id").collect()
    assert [(r.id, r.query_id, r.team) for r in rows] == [
        (1, "q01", "LOGISTICS"), (2, "q02", "PLANNING"), (3, "q03", "PLANNING"),
        (4, "q04", "LOGISTICS"), (5, "q04", "PLANNING"),
    ]
    first = rows[0]
    assert first.sp_name == "SP_X()" and first.error_message == "Table T_1 missing at line 42."
    assert first.task_name == "TSK_A" and first.load_time == TEST_SETTINGS.failure_as_of.replace(tzinfo=None)


def test_status_counts_rows(spark):
    pending = pending_failures(
        _runs(spark), team_mapping(mapping(spark, MAPPING_ROWS), TEST_SETTINGS.failure),
        failure_ledger(spark, ["q09"]), TEST_SETTINGS.failure_as_of, TEST_SETTINGS,
    )
    assert failure_status(pending).first().status == "Total Task Failed : 5"
    assert failure_status(pending.where(F.lit(False))).first().status == "Total Task Failed : 0"


def _job(spark, workdir, ledger_path, outbox):
    mapping_path = f"{workdir}/mapping.parquet"
    return run_failure_alerts(spark, _runs(spark), mapping_path, ledger_path, outbox, routes(spark), settings=TEST_SETTINGS)


def test_job_writes_messages_then_ledger_and_rerun_is_silent(spark, workdir):
    mapping(spark, MAPPING_ROWS).write.parquet(f"{workdir}/mapping.parquet")
    ledger_path, outbox = f"{workdir}/ledger", f"{workdir}/outbox"
    failure_ledger(spark, ["q09"]).write.parquet(ledger_path)

    first = _job(spark, workdir, ledger_path, outbox)
    assert first.status == "Total Task Failed : 5"
    files = [os.path.join(d, f) for d, _, fs in os.walk(first.outbox_run) for f in fs if f.endswith(".json")]
    assert len(files) == 5
    bodies = [json.loads(open(f).read()) for f in files]
    assert all(list(b) == schemas.FAILURE_MESSAGE_KEYS for b in bodies)
    by_task = {(b["taskName"], b["messageType"]) for b in bodies}
    assert ("TSK_C", "TASK FAILED") in by_task
    skipped = next(b for b in bodies if b["taskName"] == "TSK_C")
    assert skipped["errorCode"] == "null" and skipped["errorMessage"] == "null"
    assert skipped["timestamp"] == "2024-01-15 23:00:00.000 Los Angeles, USA"
    assert skipped["emails"] == ["ops@example.com", "planning@example.com", "owner@example.com"]
    assert scan_failure_ledger(spark, ledger_path).count() == 6
    # The frozen rows are unchanged after the append.
    assert first.rows.count() == 5

    second = _job(spark, workdir, ledger_path, outbox)
    assert second.status == "Total Task Failed : 0" and second.outbox_run is None
    assert scan_failure_ledger(spark, ledger_path).count() == 6


def test_restart_after_stop_before_ledger(spark, workdir):
    mapping(spark, MAPPING_ROWS).write.parquet(f"{workdir}/mapping.parquet")
    ledger_path, outbox = f"{workdir}/ledger", f"{workdir}/outbox"
    failure_ledger(spark, ["q09"]).write.parquet(ledger_path)
    settings = TEST_SETTINGS
    stopped = pending_failures(
        _runs(spark), team_mapping(mapping(spark, MAPPING_ROWS), settings.failure),
        scan_failure_ledger(spark, ledger_path), settings.failure_as_of, settings,
    )
    stopped_dir = write_failure_outbox(failure_messages(stopped, routes(spark), settings.failure_as_of, settings), outbox)
    first_ids = {r.messageId for r in read_outbox_files(spark, stopped_dir, schemas.FAILURE_MESSAGE).collect()}

    again = _job(spark, workdir, ledger_path, outbox)
    resent_ids = {r.messageId for r in read_outbox_files(spark, again.outbox_run, schemas.FAILURE_MESSAGE).collect()}
    assert resent_ids == first_ids and len(first_ids) == 5
    ledger = scan_failure_ledger(spark, ledger_path)
    assert ledger.count() == 6
    assert _job(spark, workdir, ledger_path, outbox).status == "Total Task Failed : 0"


def test_ledger_append_keeps_earlier_rows_and_milliseconds(spark, workdir):
    ledger_path = f"{workdir}/ledger"
    failure_ledger(spark, ["q09", None]).write.parquet(ledger_path)
    pending = pending_failures(
        _runs(spark), team_mapping(mapping(spark, MAPPING_ROWS), TEST_SETTINGS.failure),
        scan_failure_ledger(spark, ledger_path), TEST_SETTINGS.failure_as_of, TEST_SETTINGS,
    )
    append_failure_ledger(pending, ledger_path)
    after = scan_failure_ledger(spark, ledger_path)
    assert after.count() == 7
    assert after.where(F.col("query_id").isNull()).count() == 1
    micros = after.select((F.unix_micros("completed_time") % 1000).alias("m")).distinct().collect()
    assert [r.m for r in micros] == [0]


def _jobs_for(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_spark_jobs_per_run_do_not_grow_with_the_number_of_alerts(spark, workdir):
    mapping(spark, MAPPING_ROWS).write.parquet(f"{workdir}/mapping.parquet")
    counts = {}
    for n in (3, 60):
        rows = [run(f"x{n}-{i:03d}", "TSK_A", "FAILED", "2024-01-15 20:00:00") for i in range(n)]
        ledger = f"{workdir}/ledger{n}"
        failure_ledger(spark, ["q09"]).write.parquet(ledger)

        def job():
            result = run_failure_alerts(
                spark, history(spark, rows), f"{workdir}/mapping.parquet", ledger, f"{workdir}/outbox{n}",
                routes(spark), settings=TEST_SETTINGS,
            )
            assert result.status == f"Total Task Failed : {n}"

        counts[n] = _jobs_for(spark, f"failure-run-{n}", job)
    assert counts[3] == counts[60] and counts[3] > 0, counts
    print("spark jobs per failure run:", counts)
