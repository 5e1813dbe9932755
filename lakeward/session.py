"""Session helpers: the shared checkpoint folder and lineage cuts.

Intermediate results that several outputs read are materialised with a
reliable ``checkpoint()`` into the folder the session names in
``spark.checkpoint.dir``.  That cuts lineage, so a lost executor costs a
re-read instead of a recomputation from the raw pages, and keeps each
downstream plan small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` if needed.

    On a cluster this must be a folder every executor can reach; the library
    never picks one itself.  None when the session names none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        return None
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Like :func:`checkpoint_dir`, but a missing setting is an error."""
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError("no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    return found


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job outputs when the caller names none.

    The checkpoint folder when set, else the session's warehouse folder.
    """
    return (checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept.

    With a checkpoint folder the result is checkpointed there (lineage cut,
    survives executor loss); without one it is cached, and a lost block is
    recomputed from lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist()
    kept.count()
    return kept


# Largest dimension table (rows) the library hints for broadcast.  Scope-sized
# tables have one row per managed cluster; beyond this the planner's own join
# choice (a shuffle join) is used.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_within(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its measured row count is within ``limit``."""
    from pyspark.sql import functions as F

    return F.broadcast(df) if rows <= limit else df
