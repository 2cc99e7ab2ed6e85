"""Approximate nearest neighbours by inner product, with a permutation index.

A bounded sample of the vectors serves as pivots. A vector is represented by its nearest pivots
in order, and posted in the inverted files of the first few. A query opens the files of its own
nearest pivots, ranks what they hold by footrule distance between the two orders, and compares
the best of each file exactly. Vectors get one more component that makes all lengths equal, so
that the nearest pivots of a vector say something about large inner products.

Files of many vectors are split into parts that different tasks read, so a vector that is
repeated very often loads no single task.

Defined results: vectors that are NULL, zero, of another length than the pivots, or hold NULL or
non-finite components take no part. A row that repeats an id and vector counts once. An id with
several vectors is found once, at its best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from runalerts.session import frozen

PIVOT_ROWS = 200  # vectors per pivot
LEAST_PIVOTS, MOST_PIVOTS = 32, 2048
ORDER = 48  # pivots in an order
POSTED = 8  # files that hold a vector
OPENED = 40  # files that a query opens
RANKED = 800  # vectors of a file part that are compared exactly
PART_ROWS = 5000


def _usable(vectors: DataFrame) -> DataFrame:
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    vector = F.col("embedding")
    return vectors.where(F.forall(vector, ok) & F.exists(vector, lambda x: x != 0) & F.col("vec_id").isNotNull())


def _closest(file: pd.DataFrame, queries: pd.DataFrame, pivots: int, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one file part for each query that opens it."""
    if not len(file) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    file = file.sort_values("vec_id", ignore_index=True)
    vectors, ids = np.stack(file.embedding.to_numpy()).astype(float), file.vec_id.to_numpy()
    orders = np.stack(file["order"].to_numpy())
    # A row per pivot: its place in each vector's order.
    places = np.full((pivots, len(file)), orders.shape[1], np.int8)
    places[orders, np.arange(len(file))[:, None]] = np.arange(orders.shape[1], dtype=np.int8)
    rows, found = np.arange(len(file)), []
    for own, order, vector in zip(queries.query_id, queries["order"], queries.vector):
        own_places = np.arange(len(order), dtype=np.int8)[:, None]
        footrule = np.abs(places[order] - own_places).sum(axis=0, dtype=np.int64) * len(file) + rows
        best = np.argpartition(footrule, RANKED)[: RANKED + 1] if len(file) > RANKED + 1 else rows
        best = best[ids[best] != own]
        # Summed row by row: a matrix product rounds equal vectors differently, depending on their row.
        scores = (vectors[best] * np.asarray(vector, float)).sum(axis=1)
        top = np.lexsort((ids[best], -scores))
        top = top[np.sort(np.unique(ids[best][top], return_index=True)[1])[:k]]
        found.append((np.full(len(top), own), ids[best][top], scores[top]))
    query, vector, score = (np.concatenate(part) for part in zip(*found))
    return pd.DataFrame({"query_id": query, "vec_id": vector, "score": score})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for each query, nearest first.

    Both tables have vec_id and embedding; a query never finds its own id.
    """
    vectors = frozen(_usable(vectors.select("vec_id", "embedding")).distinct())
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = vectors.agg(F.count("*"), F.max(norm)).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not count:
        return vectors.sparkSession.createDataFrame([], result)
    wanted = min(MOST_PIVOTS, max(LEAST_PIVOTS, count // PIVOT_ROWS))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(2 * wanted).collect()
    size = pd.Series([len(r.embedding) for r in sample]).mode()[0]
    pivots = np.unique(np.array([r.embedding for r in sample if len(r.embedding) == size]), axis=0)
    pivots = pivots[np.random.default_rng(0).permutation(len(pivots))[:wanted]]
    raised = np.sqrt(np.maximum(longest - (pivots**2).sum(axis=1), 0))

    def ordered(column: pa.Array, raise_own: bool) -> pa.Array:
        own = np.stack(column.to_numpy(zero_copy_only=False)).astype(float)
        near = own @ pivots.T
        if raise_own:
            near += np.sqrt(np.maximum(longest - (own**2).sum(axis=1), 0))[:, None] * raised
        order = np.argsort(-near, axis=1, kind="stable")[:, :ORDER].astype(np.int32)
        return pa.array(list(order), pa.list_(pa.int32()))

    def of_vector(column: pa.Array) -> pa.Array:
        return ordered(column, True)

    def of_query(column: pa.Array) -> pa.Array:
        return ordered(column, False)

    fits = F.size("embedding") == int(size)
    posted = vectors.where(fits).withColumn("order", F.arrow_udf(of_vector, "array<int>")("embedding"))
    posted = frozen(posted.withColumn("pivot", F.explode(F.slice("order", 1, POSTED))))
    parts = posted.groupBy("pivot").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    parts = F.broadcast(parts)  # one row per pivot
    files = posted.join(parts, "pivot").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    asked = _usable(queries.select("vec_id", "embedding")).distinct().where(fits)
    # New names: both sides of the grouping below may come from one table.
    asked = asked.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    asked = asked.withColumn("order", F.arrow_udf(of_query, "array<int>")("vector")).withColumn("pivot", F.explode(F.slice("order", 1, OPENED)))
    asked = asked.join(parts.toDF("pivot", "parts"), "pivot").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    met = files.drop("parts").groupBy("pivot", "part").cogroup(asked.drop("parts").groupBy("pivot", "part"))
    found = met.applyInPandas(
        lambda file, own: _closest(file, own, len(pivots), k), "query_id long, vec_id long, score double"
    ).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
