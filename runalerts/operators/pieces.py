"""Comparing neighbouring rows of a task without putting all of its rows into one window.

One task can hold a tenth of the history. Rows are range-partitioned by task and time, so such a task
spans many partitions. What a row needs from its neighbours comes from its own piece, the rows of its
task in its partition, or from the pieces next to it, of which each is summed up in one small row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from runalerts.session import frozen

PIECE = "_piece"


def in_pieces(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``rows`` with the number of their range partition, materialised; equal keys and order share one."""
    return frozen(rows.repartitionByRange(*keys, order).withColumn(PIECE, F.spark_partition_id()))


def piece(keys: list[str], order: Column | str) -> WindowSpec:
    """The window of a row's own piece."""
    return Window.partitionBy(PIECE, *keys).orderBy(order)


def pieces_of(keys: list[str], order: Column | str = PIECE) -> WindowSpec:
    """The window over the summed-up pieces of a task."""
    return Window.partitionBy(*keys).orderBy(order)
