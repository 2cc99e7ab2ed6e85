"""History checks: quarantine reasons, the clean/quarantine split, and deduplication with copies."""

from __future__ import annotations

from collections import Counter

from runalerts import schemas
from runalerts.operators.quality import dedupe_task_history, validate_task_history
from runalerts.plans.jobs import split_history, write_distinct_history
from tests.builders import history, run


def _rows():
    def raw(qid, state, done):
        return (qid, "T", "R", "DB", "S", state, None, None, None, done, None)

    base = run("q1", "T", "FAILED", "2024-01-02 10:00:00")
    return [
        base, base, base,
        run("q2", "T", "SUCCEEDED", "2024-01-02 11:00:00"),
        raw("q3", "succeeded", None),
        raw("q4", None, None),
        raw(None, "FAILED", None),
        raw("q5", "CANCELLED", None),
        raw("q6", "EXECUTING", None),
        raw("q7", "SCHEDULED", None),
        raw(None, "SKIPPED", base[9]),
    ]


def test_quarantine_reasons(spark):
    _, quarantined = validate_task_history(history(spark, _rows()))
    got = sorted((str(r.query_id), r.reason) for r in quarantined.collect())
    assert got == [
        ("None", "null_query_id"), ("None", "null_query_id"),
        ("q3", "unknown_state"), ("q4", "unknown_state"), ("q5", "null_completed_time"),
    ]


def test_split_keeps_every_row(spark, workdir):
    rows = _rows()
    clean, quarantined = split_history(history(spark, rows), f"{workdir}/clean", f"{workdir}/quarantine")
    assert clean.count() + quarantined.count() == len(rows)
    assert sorted(str(r.query_id) for r in clean.collect()) == ["q1", "q1", "q1", "q2", "q6", "q7"]


def test_dedupe_counts_copies_with_nulls_equal(spark, workdir):
    rows = _rows() + [_rows()[5]]  # a second copy of an all-NULL-time row
    expected = Counter(rows)
    out = write_distinct_history(history(spark, rows), f"{workdir}/distinct")
    got = {tuple(r[c] for c in schemas.HISTORY_COLUMNS): r.copies for r in out.collect()}
    assert len(got) == len(expected)
    assert sorted(got.values()) == sorted(expected.values())
    assert dedupe_task_history(history(spark, rows)).count() == len(expected)


def test_dedupe_shuffles_before_it_groups(spark):
    plan = history(spark, _rows()).transform(dedupe_task_history)._jdf.queryExecution().executedPlan().toString()
    # Plans list the last step first: nothing is grouped on the input's side of the only shuffle.
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
