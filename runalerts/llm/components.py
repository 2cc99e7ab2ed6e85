"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runalerts.session import frozen


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours of each node onto its smallest neighbour: the larger ones, or else the smaller ones."""
    if large:
        edges = edges.union(edges.select("v", "u"))
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    met = edges.join(smallest, "u")
    moved = met.where("v > u") if large else met.where("v != m")
    out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        out = out.union(smallest.select("u", F.col("m").alias("v")))
    return out.where("u != v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Columns u and v: each node that has an edge, other than the smallest of its component, with that smallest node.

    ``edges`` has the same two columns, in any order and with repeats. Each step keeps at most
    as many edges as the last, and every step ends in a reliable checkpoint.
    """
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    mark = None
    while True:
        edges = frozen(_star(_star(edges, True), False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges
        mark = now
