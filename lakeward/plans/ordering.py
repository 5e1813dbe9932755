"""Global sequence numbers without a single-partition window.

``row_number() OVER (ORDER BY ...)`` moves every row into one task.  Instead
the rows are range-partitioned and sorted, each row records its partition and
position, and each partition's offset comes from a table with one row per
partition — a size bounded by the partition count, not by the data.  The
sorted rows are checkpointed first, so both passes see the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def with_seq(df: DataFrame, order_cols: list, seq_col: str = "seq") -> DataFrame:
    """``df`` with ``seq_col`` numbering rows from 1 in ``order_cols`` order."""
    ordered = materialize(df.orderBy(*order_cols).withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_rid"), _POSITION_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(seq_col, (F.col("_off") + position + 1).cast("bigint")).drop(
        "_rid", "_part", "_off"
    )
