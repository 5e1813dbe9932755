"""Registers new tables as soon as a landed page shows their topic ready.

Topic pages are read as a stream, each for itself, whether or not its listing is
whole.  The streaming state keeps, for each table, the first item that made it
eligible, by the time its page was fetched.  Pages may arrive in any order and more
than once: an earlier item replaces the one kept, and every other changes nothing.
Each batch commits the tables it has found as a version of the catalog's state.
Moves and drops are left to the periodic reconcile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import LOCATION_SCHEMES
from lakeward.jobs.state import StateStore
from lakeward.operators import screening as S
from lakeward.plans import apply as A
from lakeward.sources import pages as G
from lakeward.sources.landed import TABLE_SCHEMAS, Landed

ARRIVALS = "arrivals"

REGISTRATION_SCHEMA = "namespace string, name string, location string, snapshot_id bigint, seen_at timestamp"


def first_seen(pages: DataFrame, scopes: DataFrame, schemes=LOCATION_SCHEMES, allowed=S.DEFAULT_ALLOWED_FORMATS) -> DataFrame:
    """The first eligible item of each table on any readable page: (namespace, name, first).

    Ties on the fetch time go to the least snapshot, page, position and location.
    """
    read = G.parsed_pages(pages, "topics").filter("p is not null")
    listed = read.select("snapshot_id", "cluster_id", "page_no", "fetched_at", F.posexplode("p.items").alias("pos", "t"))
    topics = G.topic_fields(listed, "fetched_at")
    ready = S.screen_topics(topics, scopes, schemes, allowed, "fetched_at").filter("skip_reason is null")
    return ready.groupBy("namespace", "name").agg(
        F.min(F.struct(F.col("fetched_at").alias("seen_at"), "snapshot_id", "page_no", "pos", "location", "table_format")).alias("first")
    )


class ArrivalRegistrar:
    """Commits the tables that each batch of the stream finds."""

    def __init__(self, landed: Landed, state_dir: str):
        self.landed = landed
        self.store = StateStore(landed.spark, state_dir)

    def process(self, found: DataFrame, epoch_id: int) -> None:
        """Add new tables to the state; a batch that is delivered again finds its version and changes nothing."""
        if self.store.committed(epoch_id, ARRIVALS):
            return
        last = self.store.latest()
        state = self.store.state_of(last[1], self.landed) if last else self.landed
        sc = self.landed.scopes.select("catalog_name", "namespace")
        taken = self.landed.catalog_tables.select(F.col("table_catalog").alias("catalog_name"), F.col("table_schema").alias("namespace"), F.col("table_name").alias("name"))
        new = found.join(sc, "namespace").join(taken, ["catalog_name", "namespace", "name"], "left_anti").select(
            "catalog_name", "namespace", "name", F.lit("add").alias("action"), "first.location", "first.table_format", "first.snapshot_id", "first.seen_at",
        ).persist()
        self.store.write(epoch_id, ARRIVALS, {"registrations": new.select("namespace", "name", "location", "snapshot_id", "seen_at", F.lit(epoch_id).cast("bigint").alias("epoch"))},
                         None, state, {"catalog_tables": A.catalog_changes(state.catalog_tables, new)})
        new.unpersist()

    def registrations(self) -> DataFrame:
        """Every table registered so far, as its latest version has it."""
        done = self.store.commits().filter(F.col("label") == ARRIVALS).select("attempt", "snapshot_id").collect()
        if not done:
            return self.landed.spark.createDataFrame([], REGISTRATION_SCHEMA)
        rows = self.landed.spark.read.schema(f"{REGISTRATION_SCHEMA}, epoch bigint").parquet(*[f"{r.attempt}/registrations" for r in done])
        last = rows.groupBy("namespace", "name").agg(F.max_by(F.struct("location", "snapshot_id", "seen_at"), "epoch").alias("last"))
        return last.select("namespace", "name", "last.*")


def run_arrivals(landed: Landed, pages_path: str, state_dir: str, *, processing_time: str | None = None,
                 base_path: str | None = None, files_per_batch: int | None = None):
    """Start registering tables from the pages that arrive under ``pages_path``; returns the StreamingQuery.

    Without ``processing_time`` it stops once caught up.  The checkpoint lies in
    the state folder, so a restart goes on where the last run stopped.
    """
    reader = landed.spark.readStream.schema(TABLE_SCHEMAS["topic_pages"])
    options = {"basePath": base_path, "maxFilesPerTrigger": files_per_batch}
    for name, value in options.items():
        reader = reader if value is None else reader.option(name, value)
    found = first_seen(reader.parquet(pages_path), landed.scopes)
    writer = found.writeStream.outputMode("update").foreachBatch(ArrivalRegistrar(landed, state_dir).process)
    writer = writer.option("checkpointLocation", f"{state_dir.rstrip('/')}/_arrivals_checkpoint")
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def register_on_arrival(landed: Landed, pages_path: str, state_dir: str, **options) -> DataFrame:
    """Register all new tables on the pages that are there now, and return every table registered so far."""
    run_arrivals(landed, pages_path, state_dir, **options).awaitTermination()
    return ArrivalRegistrar(landed, state_dir).registrations()
