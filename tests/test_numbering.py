"""Distributed 1..N numbering against a brute-force sort."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runalerts.operators.failures import number_failures
from runalerts.operators.numbering import number_rows


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, u int").repartition(13)
    out = number_rows(df, [F.asc_nulls_last("k"), F.asc("v"), F.asc("u")], start=5).collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert [(r.k, r.v, r.u) for r in sorted(out, key=lambda r: r.id)] == expected
    assert sorted(r.id for r in out) == list(range(5, 5 + len(rows)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["q1", "q2", "q3", None]), st.sampled_from(["A", "B"])), max_size=40))
def test_number_failures_is_dense_and_ordered(spark, pairs):
    df = spark.createDataFrame(pairs, "query_id string, team string")
    out = sorted(number_failures(df).collect(), key=lambda r: r.id)
    assert [r.id for r in out] == list(range(1, len(pairs) + 1))
    keys = [(r.query_id is None, r.query_id or "", r.team) for r in out]
    assert keys == sorted(keys)


def test_empty_input(spark):
    df = spark.createDataFrame([], "query_id string, team string")
    assert number_failures(df).count() == 0
