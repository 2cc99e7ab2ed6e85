"""Physical plans: filters reach the scan, no Python in the plan, small sides broadcast."""

from __future__ import annotations

import contextlib
import io

from runalerts.plans import failures, history, mapping
from runalerts.operators.exclusion import exclude_notified_runs
from tests.support import data_dir


def _plan(df) -> str:
    """The formatted physical plan text."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()




def test_day_window_is_pushed_into_the_scan(spark):
    plan = _plan(history.filter_run_date(spark, data_dir("sf0.01")))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(completed_time" in plan and "LessThanOrEqual(completed_time" in plan


def test_scope_and_columns_are_pruned(spark):
    plan = _plan(failures.project_failures(spark, data_dir("sf0.01")))
    scan = next(part for part in plan.split("\n\n") if "Scan parquet" in part and "task_runs" in part)
    assert "In(database_name" in scan and "In(schema_name" in scan and "In(state" in scan
    read_schema = scan.split("ReadSchema: ")[1].splitlines()[0]
    assert "scheduled_time" not in read_schema and "root_task_id" not in read_schema


def test_mapping_join_is_broadcast(spark):
    plan = _plan(mapping.join_team(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_ledger_anti_join_runs_without_broadcast(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        runs = spark.createDataFrame([("a",), ("b",), (None,)], "query_id string")
        ledger = spark.createDataFrame([("a",)], "query_id string")
        out = exclude_notified_runs(runs, ledger, drop_null_keys=True)
        plan = _plan(out)
        assert "Broadcast" not in plan
        assert sorted(r.query_id for r in out.collect()) == ["b"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
