"""Dense 1..N numbering in a global order, without funnelling rows into one task.

``row_number()`` over an unpartitioned window moves every row into a single partition.
Here the rows are range-partitioned and sorted by the order (``orderBy``), each row
takes its position inside its partition, and the partition sizes, one small row per
partition, give each partition its starting offset. The tagged rows are checkpointed
first, so the sizes and the positions come from the same materialised rows even if an
executor is lost or the plan is evaluated twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runalerts.session import frozen

_PART = "_number_part"
_POS = "_number_pos"
_BEFORE = "_number_before"
_SALT = "_number_salt"


def number_rows(df: DataFrame, order: list[Column], id_col: str = "id", start: int = 1) -> DataFrame:
    """``df`` plus ``id_col`` = start, start+1, ... following ``order``.

    Rows tied on the whole order take the tied ids in any order; give enough order
    columns to make the result deterministic where that matters. A seeded random last
    key spreads a large group of identical rows (re-delivered copies) over several
    range partitions instead of one; the checkpoint then fixes which row got which id.
    """
    part = F.spark_partition_id()
    salted = df.withColumn(_SALT, F.rand(seed=17))
    tagged = salted.orderBy(*order, F.col(_SALT)).drop(_SALT).select(
        "*",
        part.alias(_PART),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_POS),
    )
    tagged = frozen(tagged)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias(_BEFORE))
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        id_col, (F.col(_BEFORE) + F.col(_POS) + F.lit(start)).cast("long")
    )
    return numbered.select(id_col, *df.columns)
