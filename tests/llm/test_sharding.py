"""Shards by a map of virtual slots: whole, near equal, gapless, and stable when the map is edited.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from runalerts.llm import sharding

SCHEMA = "doc_id long, text string, shard string, part long, row long, position long"


def _documents(spark, n=3000):
    rng = random.Random(3)
    texts = ["é" * rng.randrange(200) for _ in range(n)] + [None, "", "long " * 4000]
    rows = [(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)]
    rows += [rows[5]] * 40 + [(None, f"no id {i}", None, None, None, None) for i in range(50)]
    return spark.createDataFrame(rows, SCHEMA)


def _loads(sizes, mapped):
    return {r["shard"]: r["n"] for r in mapped.join(sizes, "virtual_slot").groupBy("shard").agg(F.sum("bytes").alias("n")).collect()}


def test_every_record_has_one_place_in_shards_of_near_equal_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANK_ROWS", 7)  # even small slots are numbered in parts
    documents = _documents(spark)
    measured = sharding.measure(documents, 512)
    mapped = sharding.slot_map(sharding.slot_sizes(measured, 512), 8)
    rows = sharding.place(measured, mapped).collect()
    given = sorted((r["doc_id"] or -1, len((r["text"] or "").encode()) + 16, zlib.crc32((r["text"] or "").encode())) for r in documents.collect())
    assert sorted((r["doc_id"] if r["doc_id"] else -1, r["size"], r["text_crc32"]) for r in rows) == [
        (a if a else -1, b, c) for a, b, c in given
    ]
    for shard in range(8):
        places = sorted(r["position"] for r in rows if r["shard"] == shard)
        assert places == list(range(len(places))) and places
    loads = [sum(r["size"] for r in rows if r["shard"] == shard) for shard in range(8)]
    assert max(loads) - min(loads) < 0.02 * max(loads)


def test_added_shards_take_slots_only_into_themselves(spark, tmp_path):
    sizes = sharding.slot_sizes(sharding.measure(_documents(spark), 512), 512)
    folder = str(tmp_path / "maps")
    sharding.save_map(sharding.slot_map(sizes, 8), folder, 1)
    sharding.save_map(sharding.slot_map(sizes, 9, sharding.read_map(spark, folder)), folder, 2)
    old = {r["virtual_slot"]: r["shard"] for r in sharding.read_map(spark, folder, 1).collect()}
    new = {r["virtual_slot"]: r["shard"] for r in sharding.read_map(spark, folder).collect()}
    assert set(old) == set(new) == set(range(512))
    assert {new[slot] for slot in old if new[slot] != old[slot]} == {8}
    loads = _loads(sizes, sharding.read_map(spark, folder))
    assert max(loads.values()) < 1.35 * min(loads.values())
    fewer = sharding.slot_map(sizes, 5, sharding.read_map(spark, folder))
    assert set(_loads(sizes, fewer)) == set(range(5)) and fewer.count() == 512
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        sharding.save_map(fewer, folder, 2)


def test_growth_of_one_slot_moves_few_others(spark):
    sizes = sharding.slot_sizes(sharding.measure(_documents(spark), 512), 512)
    first = sharding.slot_map(sizes, 8)
    grown = sizes.withColumn("bytes", F.when(F.col("virtual_slot") == 3, F.col("bytes") + 20_000).otherwise(F.col("bytes")))
    second = sharding.slot_map(grown, 8, first)
    moved = first.withColumnRenamed("shard", "old").join(second, "virtual_slot").where("old != shard").count()
    loads = _loads(grown, second)
    assert 0 < moved < 100 and max(loads.values()) < 1.1 * min(loads.values())


def test_empty_table_and_written_shards(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    measured = sharding.measure(empty, 64)
    mapped = sharding.slot_map(sharding.slot_sizes(measured, 64), 4)
    assert mapped.count() == 64 and sharding.place(measured, mapped).count() == 0
    documents = _documents(spark, 200)
    sharding.write_shards(documents, mapped, str(tmp_path / "out"), 64)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(map(str, written.select(*documents.columns).collect())) == sorted(map(str, documents.collect()))
    assert written.select("_shard").distinct().count() == 4
