"""Shards of near equal size that stay put as a corpus grows.

Records are hashed into a fixed number of virtual slots, many for each shard. What is balanced and
stored is the map from slots to shards, a table of one row per slot: the bytes of each slot are added
up, and the heaviest slots go first, each to the shard that holds least. The map has versions. To
rebalance, a new version is made from the last one and moves few slots; added shards take slots only
into themselves. A record's slot never changes, so its shard is found by one lookup.

Everything is DataFrame expressions. Slots are dealt by a fold over an array of all slots, whose
length is the same at any size of the corpus.

Defined results: a NULL text counts as empty. A record without an id gets its slot from its text.
Rows that repeat an id share a slot, and each gets its own place. An empty corpus gives a whole map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runalerts.session import fresh_dir

SLOTS = 4096
RECORD_BYTES = 16
RANK_ROWS = 100_000


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a record: from its id, or from its text if it has none."""
    hashed = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text))
    return F.pmod(hashed, F.lit(slots)).cast("int")


def measure(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every record, written to the shared folder with a row number."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = documents.select(
        "doc_id",
        (F.octet_length(text) + F.lit(RECORD_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        slot_of(F.col("doc_id"), text, slots).alias("virtual_slot"),
        F.monotonically_increasing_id().alias("row"),
    )
    path = fresh_dir(documents.sparkSession, "record-sizes")
    measured.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def slot_sizes(measured: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes and records of every slot, empty ones included."""
    found = measured.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))
    every = measured.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    return every.join(found, "virtual_slot", "left").fillna(0, ["bytes", "records"])


def _deal(loads: DataFrame, free: DataFrame) -> DataFrame:
    """Free slots over the shards of ``loads``, heaviest first, each to the shard that holds least."""
    open_shard = F.struct("load", "shard", F.array().cast("array<int>").alias("taken"))
    # An empty slot weighs one byte, so that empty ones are spread too.
    slot = F.struct(F.greatest("bytes", F.lit(1)).cast("long").alias("bytes"), "virtual_slot")
    both = loads.select(open_shard.alias("s"), F.lit(None).cast("struct<bytes:bigint,virtual_slot:int>").alias("f")).union(
        free.select(F.lit(None).cast("struct<load:bigint,shard:int,taken:array<int>>"), slot)
    ).agg(F.collect_list("s").alias("shards"), F.sort_array(F.collect_list("f"), asc=False).alias("free"))

    def give(shards: Column, slot: Column) -> Column:
        def taken(shard: Column, place: Column) -> Column:
            more = F.struct(
                (shard["load"] + slot["bytes"]).alias("load"),
                shard["shard"].alias("shard"),
                F.concat(shard["taken"], F.array(slot["virtual_slot"])).alias("taken"),
            )
            return F.when(place == 0, more).otherwise(shard)

        return F.transform(F.array_sort(shards), taken)

    dealt = both.select(F.explode(F.aggregate("free", F.col("shards"), give)).alias("s"))
    return dealt.select(F.explode("s.taken").alias("virtual_slot"), F.col("s.shard").alias("shard"))


def slot_map(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """virtual_slot and shard for every slot: a first map, or the next version of ``current``.

    A shard keeps its slots, in slot order, up to its fair part of all bytes; the rest is dealt anew.
    If there are more shards than before, only the new ones take slots. If there are fewer, the slots
    of the shards that end go to the others.
    """
    spark = sizes.sparkSession
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    if current is None:
        return _deal(every.select(F.lit(0).cast("long").alias("load"), "shard"), sizes)
    before = current.agg(F.max("shard")).first()[0] + 1
    fair = sizes.agg(F.sum("bytes")).first()[0] / shards
    so_far = F.sum("bytes").over(Window.partitionBy("shard").orderBy("virtual_slot"))
    held = current.join(sizes, "virtual_slot").withColumn(
        "stays", (F.col("shard") < shards) & (so_far - F.col("bytes") / 2 <= F.lit(fair))
    )
    loads = held.where("stays").groupBy("shard").agg(F.sum("bytes").alias("load"))
    takers = every.where(F.col("shard") >= before) if shards > before else every
    takers = takers.join(loads, "shard", "left").select(F.coalesce("load", F.lit(0)).cast("long").alias("load"), "shard")
    return held.where("stays").select("virtual_slot", "shard").union(_deal(takers, held.where("not stays")))


def save_map(mapped: DataFrame, folder: str, version: int) -> None:
    """Store a version of the map; a version that exists is never overwritten."""
    mapped.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, by default the latest."""
    stored = spark.read.parquet(folder)
    chosen = stored.agg(F.max("version")).first()[0] if version is None else version
    return stored.where(F.col("version") == chosen).drop("version")


def place(measured: DataFrame, mapped: DataFrame) -> DataFrame:
    """The measured records with their shard, and their position there, without gaps from 0.

    Positions are counted within parts of a slot that hold a bounded number of rows, after the rows of
    the parts before; no task sees a whole shard.
    """
    largest = measured.groupBy("virtual_slot").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64("row"), F.lit(largest // RANK_ROWS + 1)).cast("int")
    parted = measured.withColumn("part", part)
    counts = parted.groupBy("virtual_slot", "part").count().join(F.broadcast(mapped), "virtual_slot")
    earlier = F.sum("count").over(Window.partitionBy("shard").orderBy("virtual_slot", "part")) - F.col("count")
    counts = counts.select("virtual_slot", "part", "shard", earlier.alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot", "part").orderBy("row")) - 1
    placed = parted.withColumn("inside", inside).join(counts, ["virtual_slot", "part"])
    return placed.withColumn("position", F.col("earlier") + F.col("inside")).drop("part", "row", "inside", "earlier")


def write_shards(documents: DataFrame, mapped: DataFrame, path: str, slots: int = SLOTS) -> None:
    """Write the documents, all columns kept, to one folder per shard: ``path/_shard=0`` and so on."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lookup = mapped.select(F.col("virtual_slot").alias("_slot"), F.col("shard").alias("_shard"))
    routed = documents.withColumn("_slot", slot_of(F.col("doc_id"), text, slots)).join(F.broadcast(lookup), "_slot")
    routed.repartition("_slot").drop("_slot").write.partitionBy("_shard").parquet(path)
