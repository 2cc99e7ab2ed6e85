"""Message files: one per message, JSON nulls kept, stored bodies parsed and quarantined."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from runalerts import schemas
from runalerts.operators.messages import outbox_quarantine, parse_payload
from runalerts.plans.jobs import send_failure_messages, send_success_messages
from runalerts.sinks import writers
from runalerts.sources import readers
from runalerts.sources.readers import read_outbox_files


def _files(folder, suffix):
    return [os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(suffix)]


def test_send_failure_messages_one_file_each_with_nulls(spark, workdir):
    rows = [
        (["a@example.com"], None, "err", "m1", "TASK FAILED", "DB", "S", "T1", "P()", "2024-01-01 00:00:00.000"),
        (None, "000123", None, "m2", "TASK FAILED", "DB", "S", "T2", None, "2024-01-01 00:00:00.000"),
    ]
    df = spark.createDataFrame(rows, schemas.FAILURE_MESSAGE)
    status, run_dir = send_failure_messages(df, f"{workdir}/outbox")
    assert status == 0
    files = _files(run_dir, ".json")
    assert len(files) == 2 and len({os.path.dirname(f) for f in files}) == 2
    bodies = sorted((json.loads(open(f).read()) for f in files), key=lambda b: b["messageId"])
    assert list(bodies[0]) == schemas.FAILURE_MESSAGE_KEYS
    assert bodies[0]["errorCode"] is None and bodies[1]["emails"] is None and bodies[1]["spName"] is None
    assert read_outbox_files(spark, run_dir, schemas.FAILURE_MESSAGE).count() == 2
    # A second send lands in a new folder; the first run's files stay.
    _, second = send_failure_messages(df, f"{workdir}/outbox")
    assert second != run_dir and len(_files(run_dir, ".json")) == 2


def test_send_success_messages_gzip_five_keys(spark, workdir):
    rows = [(["r@example.com"], "SuccessMessage", "WD1 Updated4", "Month-start data load completed", "2024-01-02 23:00:00.000")]
    status, run_dir = send_success_messages(spark.createDataFrame(rows, schemas.SUCCESS_MESSAGE), f"{workdir}/outbox")
    files = _files(run_dir, ".json.gz")
    assert status == 0 and len(files) == 1
    body = json.loads(gzip.open(files[0]).read())
    assert list(body) == schemas.SUCCESS_MESSAGE_KEYS


def test_failure_message_folders_hold_one_file_and_nothing_else(spark, workdir):
    rows = [(["a@example.com"], "1", f"Zeile {i}\n\"ü\"", f"m{i}", "TASK FAILED", "DB", "S", "T", None, "t") for i in range(20)]
    _, run_dir = send_failure_messages(spark.createDataFrame(rows, schemas.FAILURE_MESSAGE), f"{workdir}/outbox")
    folders = os.listdir(run_dir)
    assert len([f for f in folders if f.startswith("message=")]) == 20
    # No checksum or other side file, so the cost per message is that of one small file.
    assert all(len(os.listdir(f"{run_dir}/{f}")) == 1 for f in folders if f.startswith("message="))
    assert sorted(tuple(r) for r in read_outbox_files(spark, run_dir, schemas.FAILURE_MESSAGE).collect()) == sorted(rows)


def test_completion_message_folders_hold_one_compressed_file_and_nothing_else(spark, workdir):
    rows = [(["r@example.com"], "SuccessMessage", f"WD{i} Updated4", "geladen: ü", None) for i in range(20)]
    _, run_dir = send_success_messages(spark.createDataFrame(rows, schemas.SUCCESS_MESSAGE), f"{workdir}/outbox")
    folders = [f"{run_dir}/{f}" for f in os.listdir(run_dir) if f.startswith("message=")]
    assert len(folders) == 20 and all(len(os.listdir(f)) == 1 for f in folders)
    assert sorted(tuple(r) for r in read_outbox_files(spark, run_dir, schemas.SUCCESS_MESSAGE).collect()) == sorted(rows)


def test_reading_many_messages_takes_no_more_tasks_than_the_cluster_runs_at_once(spark, workdir):
    tasks = spark.sparkContext.defaultParallelism
    texts = [(["r@example.com"], "SuccessMessage", f"WD{i}\u2028\r\n", None, "t") for i in range(40 * tasks)]
    _, run_dir = send_success_messages(spark.createDataFrame(texts, schemas.SUCCESS_MESSAGE), f"{workdir}/outbox")
    messages = read_outbox_files(spark, f"file://{run_dir}/", schemas.SUCCESS_MESSAGE)
    assert messages.rdd.getNumPartitions() <= tasks
    assert sorted(r.messageType for r in messages.collect()) == sorted(t[2] for t in texts)


@pytest.mark.parametrize("mounted", [True, False])
def test_messages_that_spark_wrote_are_read_without_its_side_files(spark, workdir, monkeypatch, mounted):
    monkeypatch.setattr(readers, "on_mounted_disk", lambda *_: mounted)
    rows = [(["r@example.com"], "SuccessMessage", f"WD{i}", None, None) for i in range(5)]
    named = spark.createDataFrame(rows, schemas.SUCCESS_MESSAGE).withColumn("message", F.uuid())
    named.write.partitionBy("message").option("compression", "gzip").json(f"{workdir}/run")
    assert sorted(tuple(r) for r in read_outbox_files(spark, f"{workdir}/run", schemas.SUCCESS_MESSAGE).collect()) == rows


def test_a_repeated_write_task_adds_no_second_file(workdir):
    write = writers._file_writer(workdir, gzipped=True)
    for _ in range(2):
        write([("f1", "{}"), ("f2", "{}")])
    assert len(_files(workdir, ".json.gz")) == 2


# Stored message bodies made up for the test, including broken ones.
STORED = [
    ("failure/u1/data_0_0_0.json", json.dumps({k: "x" for k in schemas.FAILURE_MESSAGE_KEYS} | {"emails": ["a"], "spName": None})),
    ("failure/u2/data_0_0_0.json", '{"emails": ["a"], "taskName": "T'),
    ("failure/u3/data_0_0_0.json", json.dumps({"emails": ["a"], "taskName": "T", "errorCode": "null"})),
    ("success/u4/data_0_0_0.json.gz", json.dumps({"emails": ["b"], "successMessage": "S", "messageType": "WD1 Updated4", "taskName": "Tü", "timestamp": "t"})),
    ("other/u5/data.json", json.dumps({"emails": []})),
    ("failure/u6/data.json", "[1, 2]"),
    ("failure/u7/data.json", '{"a": 1} trailing'),
]


def test_parse_payload(spark):
    df = spark.createDataFrame([(f, b, None) for f, b in STORED], schemas.OUTBOX_MESSAGES)
    out = {r.file_name: r for r in parse_payload(df).collect()}
    assert out["failure/u1/data_0_0_0.json"].valid and out["failure/u1/data_0_0_0.json"].spName is None
    assert out["failure/u1/data_0_0_0.json"].emails == ["a"]
    assert not out["failure/u2/data_0_0_0.json"].valid and out["failure/u2/data_0_0_0.json"].taskName is None
    assert out["failure/u3/data_0_0_0.json"].errorCode == "null" and out["failure/u3/data_0_0_0.json"].dbName is None
    assert out["success/u4/data_0_0_0.json.gz"].kind == "success" and out["success/u4/data_0_0_0.json.gz"].taskName == "Tü"
    assert out["other/u5/data.json"].kind is None and out["other/u5/data.json"].valid
    assert not out["failure/u6/data.json"].valid and not out["failure/u7/data.json"].valid


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(f, b, None) for f, b in STORED], schemas.OUTBOX_MESSAGES)
    clean, broken = outbox_quarantine(df)
    reasons = {r.file_name: r.reason for r in broken.collect()}
    assert reasons == {
        "failure/u2/data_0_0_0.json": "malformed_json",
        "failure/u3/data_0_0_0.json": "missing_key",
        "other/u5/data.json": "unknown_kind",
        "failure/u6/data.json": "malformed_json",
        "failure/u7/data.json": "malformed_json",
    }
    assert clean.count() + broken.count() == len(STORED)
    assert set(clean.columns) >= {"file_name", "body", "kind"} and clean.where(F.col("kind").isNull()).count() == 0
