"""A history partitioned by completion date: same rows, and the day window prunes partitions."""

from __future__ import annotations

import contextlib
import io

from runalerts.operators.failures import pending_failures
from runalerts.operators.mapping import team_mapping
from runalerts.operators.selection import filter_run_date
from runalerts.sinks.writers import write_history
from runalerts.sources.readers import read_task_history
from tests.builders import TEST_SETTINGS, failure_ledger, history, mapping, run, ts
from tests.test_properties import MAPPING_ROWS, _random_failures


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_partitioned_history_gives_the_same_pending_rows(spark, workdir):
    rows = _random_failures(n=250, seed=8, days=4) + [run("open", "TSK_A", "EXECUTING", None)]
    write_history(history(spark, rows), f"{workdir}/history")
    partitioned = read_task_history(spark, f"{workdir}/history")
    assert "completed_date" in partitioned.columns
    m = team_mapping(mapping(spark, MAPPING_ROWS), TEST_SETTINGS.failure)
    ledger = failure_ledger(spark, ["q003"])
    as_of = ts("2024-01-17 07:00:00")
    flat = sorted(tuple(r) for r in pending_failures(history(spark, rows), m, ledger, as_of, TEST_SETTINGS).collect())
    split = sorted(tuple(r) for r in pending_failures(partitioned, m, ledger, as_of, TEST_SETTINGS).collect())
    assert split == flat and flat
    assert partitioned.count() == len(rows)


def test_day_window_selects_date_partitions(spark, workdir):
    rows = _random_failures(n=60, seed=1, days=6)
    write_history(history(spark, rows), f"{workdir}/history")
    today = filter_run_date(read_task_history(spark, f"{workdir}/history"), ts("2024-01-17 07:00:00"), "America/Los_Angeles")
    plan = _plan(today)
    assert "PartitionFilters: [isnotnull(completed_date" in plan
    assert "2024-01-16" in plan.split("PartitionFilters")[1].splitlines()[0]
