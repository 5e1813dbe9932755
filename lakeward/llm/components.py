"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.storage import kept


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (``a`` and ``b``, long) but the smallest of its component: ``node`` and that ``root``.

    Each round ties the neighbours of every node to the smallest of them, first
    the larger ones and then the smaller ones, until only such ties are left.
    Rounds grow with the logarithm of the components' width.  No links give no rows.
    """

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("root"))

    ties = kept(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    mark = None
    while True:
        both = ties.unionByName(ties.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("root").alias("v"))
        own = smallest(larger)
        lower = larger.join(own, "u").where("v <> root").select(F.col("v").alias("u"), F.col("root").alias("v"))
        ties = kept(lower.unionByName(own.withColumnRenamed("root", "v")).where("u <> v").distinct(), "links")
        last, mark = mark, ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark == last:
            return ties.select(F.col("u").alias("node"), F.col("v").alias("root"))
