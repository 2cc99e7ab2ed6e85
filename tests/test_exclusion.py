"""Ledger anti joins: exact NOT IN and the jobs' NULL-ignoring variant."""

from __future__ import annotations

import pytest

from runalerts.operators.exclusion import exclude_notified_dates, exclude_notified_runs
from runalerts.operators.selection import with_local_date
from tests.builders import history, run, success_ledger

CANDIDATES = ["a", "b", None]


def _ids(df):
    return sorted((r.query_id for r in df.collect()), key=lambda v: (v is None, v))


@pytest.mark.parametrize(
    "ledger_ids, exact, drop_nulls",
    [
        ([], ["a", "b", None], ["a", "b"]),
        (["a"], ["b"], ["b"]),
        (["a", None], [], ["b"]),
    ],
)
def test_null_keys(spark, ledger_ids, exact, drop_nulls):
    candidates = spark.createDataFrame([(c,) for c in CANDIDATES], "query_id string")
    ledger = spark.createDataFrame([(q,) for q in ledger_ids], "query_id string")
    assert _ids(exclude_notified_runs(candidates, ledger, drop_null_keys=False)) == exact
    assert _ids(exclude_notified_runs(candidates, ledger, drop_null_keys=True)) == drop_nulls
    # The size-checked semi-join path gives the same rows.
    assert _ids(exclude_notified_runs(candidates, ledger, drop_null_keys=True, row_limit=10)) == drop_nulls
    assert _ids(exclude_notified_runs(candidates, ledger, drop_null_keys=True, row_limit=1)) == drop_nulls


def test_repeated_candidates_are_kept(spark):
    candidates = spark.createDataFrame([("a",), ("a",), ("b",)], "query_id string")
    ledger = spark.createDataFrame([("b",), ("b",)], "query_id string")
    assert _ids(exclude_notified_runs(candidates, ledger)) == ["a", "a"]


def test_notified_dates_by_root_and_for_all_roots(spark):
    runs = history(spark, [
        run("r1", "T1", "SUCCEEDED", "2024-01-02 20:00:00", root="ROOT_A"),
        run("r2", "T1", "SUCCEEDED", "2024-01-02 20:00:00", root="ROOT_B"),
        run("r3", "T1", "SUCCEEDED", "2024-01-03 20:00:00", root="ROOT_B"),
        run("r4", "T1", "SUCCEEDED", "2024-01-04 20:00:00", root="ROOT_C"),
    ])
    ledger = success_ledger(spark, [(1, "WD1", "2024-01-02 21:00:00", "ROOT_A"), (2, "WD2", "2024-01-04 02:00:00", None)])
    kept = exclude_notified_dates(with_local_date(runs, "America/Los_Angeles"), ledger, "America/Los_Angeles", 10)
    # ROOT_A's 2024-01-02 is notified; the rootless row silences 2024-01-03 (local) for every root.
    assert _ids(kept) == ["r2", "r4"]


def test_runs_are_not_shuffled_to_check_their_dates(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        runs = with_local_date(history(spark, [run("r1", "T1", "SUCCEEDED", "2024-01-02 20:00:00")]), "America/Los_Angeles")
        ledger = success_ledger(spark, [(1, "WD1", "2024-01-02 21:00:00", "ROOT_B"), (2, "WD2", "2024-01-04 02:00:00", None)])
        kept = exclude_notified_dates(runs, ledger, "America/Los_Angeles", 10)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
        assert _ids(kept) == ["r1"]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
