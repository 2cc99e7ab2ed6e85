"""The command line runs the failure job on a folder of tables and prints its status."""

from __future__ import annotations

import json
from types import SimpleNamespace

import pytest

from runalerts.__main__ import main
from runalerts.plans.jobs import run_environment_failure_alerts
from runalerts.session import shared_dir
from runalerts.settings import DEFAULT_SETTINGS, load_settings
from runalerts.sources.readers import read_settings, scan_failure_ledger, scan_graph_history
from tests.builders import history, mapping, routes, run, ts, weekday_calendar


def test_failure_alerts_command(spark, workdir, capsys):
    tables = f"{workdir}/tables"
    history(spark, [
        run("q1", "TSK_A", "FAILED", "2024-12-04 20:00:00", database="CORE_PRD_REPORTING", schema="FULFILLMENT"),
        run("q2", "TSK_A", "FAILED", "2024-12-03 20:00:00", database="CORE_PRD_REPORTING", schema="FULFILLMENT"),
    ]).write.parquet(f"{tables}/task_runs.parquet")
    routes(spark).write.parquet(f"{tables}/notification_routes.parquet")
    weekday_calendar(spark).write.parquet(f"{tables}/workday_calendar.parquet")
    mapping(spark, [(" tsk_a ", "Freight-Operations")]).write.parquet(f"{workdir}/mapping.parquet")
    args = [
        "failure-alerts", "--tables", tables, "--mapping", f"{workdir}/mapping.parquet",
        "--ledger", f"{workdir}/ledger", "--outbox", f"{workdir}/outbox", "--as-of", "2024-12-05T07:00:00+00:00",
    ]
    assert main(args) == 0
    assert capsys.readouterr().out.strip().endswith("Total Task Failed : 1")
    assert [r.query_id for r in scan_failure_ledger(spark, f"{workdir}/ledger").collect()] == ["q1"]
    assert main(args) == 0
    assert capsys.readouterr().out.strip().endswith("Total Task Failed : 0")


def test_settings_file_replaces_the_sample_deployment(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text('{"failure": {"databases": ["MADE_UP_DB"]}, "tz": "Europe/Berlin", "completion_as_of": "2024-01-01T00:00:00"}')
    settings = load_settings(str(path))
    assert settings.failure.databases == ("MADE_UP_DB",) and settings.failure.schemas == DEFAULT_SETTINGS.failure.schemas
    assert settings.tz == "Europe/Berlin" and settings.failure_as_of is None and settings.completion_as_of.tzinfo
    path.write_text('{"failures": {}}')
    with pytest.raises(ValueError, match="unknown settings: failures"):
        load_settings(str(path))


def test_environments_keep_their_alerts_apart(spark, workdir):
    runs = history(spark, [run("q1", "TSK_A", "FAILED", "2024-12-04 20:00:00"), run("q2", "TSK_A", "FAILED", "2024-12-04 20:00:00", database="TRIAL")])
    mapping(spark, [("TSK_A", "NIGHT")]).write.parquet(f"{workdir}/mapping.parquet")

    def alerts(database):
        text = {
            "failure": {"databases": [database], "schemas": ["SUPPLY"], "named_teams": ["NIGHT"]},
            "places": {"failure_ledger": f"{workdir}/{database}/ledger", "failure_outbox": f"{workdir}/{database}/outbox"},
        }
        spark.createDataFrame([(json.dumps(text),)], "value string").write.mode("append").text(f"{workdir}/{database}/settings")
        settings = read_settings(spark, f"{workdir}/{database}/settings/part-*")
        done = run_environment_failure_alerts(
            spark, runs, f"{workdir}/mapping.parquet", routes(spark), settings, ts("2024-12-05 07:00:00")
        )
        return [(r.query_id, r.team) for r in done.rows.collect()], [r.query_id for r in scan_failure_ledger(spark, settings.places.failure_ledger).collect()]

    assert alerts("BUSINESS") == ([("q1", "NIGHT")], ["q1"])
    assert alerts("TRIAL") == ([("q2", "NIGHT")], ["q2"])
    with pytest.raises(ValueError, match="name no places"):
        run_environment_failure_alerts(spark, runs, "unused", routes(spark), DEFAULT_SETTINGS)


def test_cluster_without_a_shared_folder_is_an_error():
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="spark://made-up-host:7077"),
        conf=SimpleNamespace(get=lambda name, default=None: default),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_graph_history_is_not_shuffled(spark):
    runs = history(spark, [run("q1", "T", "SUCCEEDED", "2024-01-01 10:00:00", root="R")])
    picked = scan_graph_history(runs, spark.createDataFrame([("R",), ("R",)], "root_task_id string"))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(root_task_id" not in plan.split("BroadcastExchange")[0]
