"""Where operators keep intermediate tables: fresh folders below the session's checkpoint folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import ensure_checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder name of this call alone, on the storage that driver and executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so later steps neither recompute it nor depend on executors."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def identified(rows: DataFrame, name: str) -> DataFrame:
    """A written copy of ``rows`` as ``row_id`` (long, unique) and ``row`` (the whole row as a struct).

    The numbers are stored, so they stay the same however often a later step
    reads the table again, and equal rows stay apart.
    """
    return kept(rows.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), name)
