"""Random order for a table too large for memory, dealt into shards of equal length.

The two passes of an external shuffle: a seeded hash of each row's identity
scatters the rows uniformly into buckets that fit in memory; each bucket is then
put in random order (Spark's ``shuffle`` is a Fisher-Yates shuffle of an array)
and written.  The buckets one after the other are a random order of the whole
table, of which every shard takes an equal stretch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a bucket's rows.  A task holds a few copies of one bucket at a time.
BUCKET_BYTES = 16 << 20


def write_shuffled_shards(rows: DataFrame, identity: list[Column], size: Column, shards: int, folder: str, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Writes ``rows`` in random order to ``folder``, one subfolder ``shard=N`` for each shard.

    The files hold ``slot``, the row's place in its shard counted from 0, and
    ``row``, the whole input row as a struct, so no column name can clash.
    Shards differ by one row at most.

    ``identity`` must tell all rows apart, also equal ones, and be the same on
    every read (a file's name and the row's number in it, for example): then no
    key, however frequent, fills a bucket.  ``size`` is a row's length in bytes.
    An empty table gives a folder without shards.
    """
    count, total = rows.agg(F.count(F.lit(1)), F.sum(size)).first()
    buckets = max(1, math.ceil((total or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(buckets)).cast("int").alias("bucket")

    # one row for each bucket: some 20 MB for 100 TB in buckets of 128 MB
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("n")).select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))

    order = F.xxhash64(F.lit(seed + 1), *identity)
    mixed = (
        rows.select(bucket, F.struct(order.alias("order"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")).alias("entry"))
        .repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.shuffle(F.sort_array(F.collect_list("entry")), F.lit(seed)).alias("entries"))
        .join(F.broadcast(starts), "bucket")
        .select("start", F.posexplode("entries").alias("place", "entry"))
        .select((F.col("start") + F.col("place")).alias("position"), "entry.row")
    )
    # shard s holds the positions from floor(s * count / shards) on
    shard = F.expr(f"((position + 1) * {shards} - 1) div {max(count, 1)}").cast("int")
    slot = F.col("position") - F.expr(f"(shard * {count}L) div {shards}")
    dealt = mixed.withColumn("shard", shard).select("shard", slot.cast("long").alias("slot"), "row")
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
