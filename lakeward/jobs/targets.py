"""Registrations for catalogs that take other formats than Delta alone.

What a catalog has cached of an Iceberg table goes stale when the stream writes on,
so every run refreshes every such table, changed or not.  Refreshes run last: one
that fails is reported among the run's outcomes and holds up nothing else.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.jobs.history import location_stretches, run_history, whole_topic_listings
from lakeward.jobs.reconcile import cluster_ids, run_outputs
from lakeward.jobs.state import StateStore
from lakeward.plans.snapshot import SnapshotPlan
from lakeward.session import materialize
from lakeward.sources.landed import Landed

ICEBERG_TOO = "iceberg"


@dataclass(frozen=True)
class Target:
    """A catalog that gets all topics of one format; without a name, each scope's own catalog."""

    table_format: str
    catalog_name: str | None = None


DEFAULT_TARGETS = (Target("DELTA"), Target("ICEBERG", "lake_open"))


def reconcile_iceberg(landed: Landed, state_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Reconcile registrations of Delta and Iceberg tables; one row for each table that gets statements.

    A topic that lists both formats is registered as Delta.  On the state that a run
    leaves, the next one has refreshes alone.  A snapshot already committed for the
    same clusters is not planned again.
    """
    store, clusters = StateStore(landed.spark, state_dir), cluster_ids(landed)
    p = SnapshotPlan(landed, snapshot_id, sync_tags=False, allowed_formats=("DELTA", "ICEBERG"))
    version = store.committed(p.snapshot_id, ICEBERG_TOO, clusters, landed.version)
    if version is None:
        outputs = run_outputs(p) | {"by_table": p.statements_by_table()}
        version = store.write(p.snapshot_id, ICEBERG_TOO, outputs, clusters, landed, p.state_changes())
    return store.read(version, "by_table")


def reconcile_targets(landed: Landed, state_dir: str, targets: tuple[Target, ...] = DEFAULT_TARGETS) -> DataFrame:
    """Register the same topics in several catalogs, each with the format it takes.

    Every target replays all whole listings on a state of its own, below
    ``state_dir``, so none affects another.  One row for each table registered at the
    end, with the run that last added it; null if the catalog had it from the start.
    """
    whole = materialize(whole_topic_listings(landed))

    def registered(target: Target) -> DataFrame:
        scopes = landed.scopes if target.catalog_name is None else landed.scopes.withColumn("catalog_name", F.lit(target.catalog_name))
        own, folder = landed.replace(scopes=scopes), f"{state_dir}/{target.catalog_name or 'own'}-{target.table_format}"
        versions = run_history(own, folder, whole, sync_tags=False, allowed_formats=(target.table_format,))
        order = Window.partitionBy("namespace", "name").orderBy(F.asc_nulls_first("from_snapshot"))  # a row for each move
        moved_here = F.lag("next_value").over(order).isNotNull()
        places = location_stretches(own, folder, versions).withColumn("added", F.when(~moved_here, F.col("from_snapshot")))
        tables = places.groupBy("namespace", "name").agg(
            F.max(F.when(F.col("to_snapshot").isNull(), F.col("location"))).alias("location"), F.max("added").alias("registered_at")
        ).filter(F.col("location").isNotNull())
        return tables.join(scopes.select("catalog_name", "namespace"), "namespace").select("catalog_name", "namespace", "name", "location", "registered_at")

    with ThreadPoolExecutor(max_workers=len(targets)) as pool:  # most of a run is planning, so targets run side by side
        return reduce(DataFrame.unionByName, pool.map(registered, targets))
