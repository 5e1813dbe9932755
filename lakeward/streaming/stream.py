"""Continuous reconcile driven by landing marks.

``landing_marks`` is read as a stream.  A scope's snapshot is *ready* once
both its topic listing (cluster) and its governance listing (registry) have a
mark for that snapshot; ``ready_at`` is the later of the two first marks.
Each micro-batch takes the pairs that became ready, in (ready_at,
snapshot_id) order, and applies a pair when its topic listing is whole and
its snapshot is newer than every snapshot already applied for that scope;
older or incomplete snapshots are ignored.  Applying runs the full reconcile
for that scope on the state the previous apply left.

Restart safety: Structured Streaming's checkpoint records which marks were
delivered; every epoch's decisions and state versions are committed in a
:class:`StateStore` under a label naming the epoch, so an epoch that is
delivered again after a failure finds its versions committed and changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeward.jobs.reconcile import SUMMARY_COLUMNS, run_outputs, scope_counts
from lakeward.jobs.state import StateStore
from lakeward.plans.snapshot import SnapshotPlan
from lakeward.sources import pages as G
from lakeward.sources.landed import TABLE_SCHEMAS, Landed

EPOCH = "epoch"

DECISION_SCHEMA = (
    "cluster_id string, snapshot_id bigint, ready_at timestamp, applied boolean, "
    "added bigint, updated bigint, removed bigint, tags_synced bigint"
)


def ready_pairs(marks: DataFrame, scopes: DataFrame) -> DataFrame:
    """(cluster_id, snapshot_id, ready_at) of scopes whose two listings both have a mark."""
    first = marks.groupBy("source_kind", "source_id", "snapshot_id").agg(F.min("landed_at").alias("at"))
    sc = scopes.select("cluster_id", "registry_id")
    t = first.filter(F.col("source_kind") == "topics").join(sc, F.col("source_id") == F.col("cluster_id")).select(
        "cluster_id", "snapshot_id", F.col("at").alias("topics_at")
    )
    e = first.filter(F.col("source_kind") == "entities").join(sc, F.col("source_id") == F.col("registry_id")).select(
        "cluster_id", "snapshot_id", F.col("at").alias("entities_at")
    )
    return t.join(e, ["cluster_id", "snapshot_id"]).select(
        "cluster_id", "snapshot_id", F.greatest("topics_at", "entities_at").alias("ready_at")
    )


def decide(pairs: DataFrame, whole: DataFrame, applied_before: DataFrame) -> DataFrame:
    """Which new ready pairs apply.

    A pair applies when its topic listing is whole and its snapshot exceeds
    every snapshot already applied for the scope, earlier in this batch or
    before it.  Earlier pairs that were whole bound the later ones, so one
    running maximum per scope decides all of them.  The pairs are per-scope
    metadata (one row per snapshot), so the window per scope is small.
    """
    p = pairs.join(whole.withColumn("whole", F.lit(True)), ["cluster_id", "snapshot_id"], "left").join(
        applied_before, "cluster_id", "left"
    )
    w = Window.partitionBy("cluster_id").orderBy("ready_at", "snapshot_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = F.max(F.when(F.col("whole"), F.col("snapshot_id"))).over(w)
    bound = F.greatest(earlier, F.col("max_applied"))
    applied = F.coalesce(F.col("whole"), F.lit(False)) & (bound.isNull() | (F.col("snapshot_id") > bound))
    return p.select("cluster_id", "snapshot_id", "ready_at", applied.alias("applied"))


class StreamReconciler:
    """The per-micro-batch work of the continuous reconcile.

    A DataFrame keeps the list of files it was made with, so ``reload`` opens the
    landed tables anew for each batch; without it, only what had landed when
    ``landed`` was opened is seen.
    """

    def __init__(self, landed: Landed, state_dir: str, reload: Callable[[], Landed] | None = None):
        self.landed = landed
        self.reload = reload
        self.spark: SparkSession = landed.spark
        self.store = StateStore(self.spark, state_dir)

    # ------------------------------------------------------------ state
    def _epoch_outputs(self, name: str, schema: str) -> DataFrame:
        c = self.store.commits().filter(F.col("label") == EPOCH).select("attempt").collect()
        paths = [f"{r[0]}/{name}" for r in c]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def decisions(self) -> DataFrame:
        return self._epoch_outputs("decisions", DECISION_SCHEMA)

    def seen_marks(self) -> DataFrame:
        return self._epoch_outputs("marks", TABLE_SCHEMAS["landing_marks"])

    def state_before(self) -> Landed:
        """The state the last committed epoch ended with (the landed state before any)."""
        last = (
            self.store.commits().filter(F.col("label") == EPOCH)
            .orderBy(F.col("snapshot_id").desc()).select("attempt").first()
        )
        if last is None:
            return self.landed
        pointer = self.spark.read.parquet(f"{last[0]}/state").first()
        if pointer is None or pointer["attempt"] is None:
            return self.landed
        return self.store.state_of(pointer["attempt"], self.landed)

    # ---------------------------------------------------------- batches
    def process(self, batch: DataFrame, epoch_id: int) -> None:
        if self.store.committed(epoch_id, EPOCH):
            return
        if self.reload:
            self.landed = self.reload()
        batch = batch.select(*[c.split()[0] for c in TABLE_SCHEMAS["landing_marks"].split(", ")])
        marks = self.seen_marks().unionByName(batch)
        before = self.decisions()
        new_pairs = ready_pairs(marks, self.landed.scopes).join(
            before.select("cluster_id", "snapshot_id"), ["cluster_id", "snapshot_id"], "left_anti"
        )
        snaps = new_pairs.select("snapshot_id").distinct()
        topic_pages = self.landed.topic_pages.join(snaps, "snapshot_id", "left_semi")
        whole = G.listing_status(G.counted_pages(topic_pages, "topics"), "topics").filter("whole").select(
            F.col("source_id").alias("cluster_id"), "snapshot_id"
        )
        applied_before = before.filter("applied").groupBy("cluster_id").agg(F.max("snapshot_id").alias("max_applied"))
        decided = decide(new_pairs, whole, applied_before).collect()

        state = self.state_before()
        label = f"stream{epoch_id}"
        last_attempt = None
        counts: dict[tuple[str, int], tuple] = {}
        for s in sorted({r["snapshot_id"] for r in decided if r["applied"]}):
            clusters = sorted(r["cluster_id"] for r in decided if r["applied"] and r["snapshot_id"] == s)
            scoped = state.replace(scopes=self.landed.scopes.filter(F.col("cluster_id").isin(clusters)))
            attempt = self.store.committed(s, label)
            if attempt is None:
                p = SnapshotPlan(scoped, s)
                attempt = self.store.write(s, label, run_outputs(p), clusters, scoped, p.state_changes())
            summary = self.store.read(attempt, "summary").select(*SUMMARY_COLUMNS)
            for r in scope_counts(summary, self.landed.scopes, s).collect():
                counts[(r["cluster_id"], s)] = (r["added"], r["updated"], r["removed"], r["tags_synced"])
            state = self.store.state_of(attempt, self.landed)
            last_attempt = attempt
        rows = []
        for r in decided:
            c = counts.get((r["cluster_id"], r["snapshot_id"])) if r["applied"] else None
            rows.append((r["cluster_id"], r["snapshot_id"], r["ready_at"], r["applied"], *(c or (None,) * 4)))
        if last_attempt is None:
            prev = self.store.commits().filter(F.col("label") == EPOCH).orderBy(F.col("snapshot_id").desc()).first()
            if prev is not None:
                p = self.spark.read.parquet(f"{prev['attempt']}/state").first()
                last_attempt = p["attempt"] if p else None
        self.store.write(epoch_id, EPOCH, {
            "marks": batch,
            "decisions": self.spark.createDataFrame(rows, DECISION_SCHEMA),
            "state": self.spark.createDataFrame([(last_attempt,)], "attempt string"),
        })


def run_stream(landed: Landed, marks_path: str, state_dir: str, *, available_now: bool = True,
               processing_time: str | None = None, base_path: str | None = None,
               reload: Callable[[], Landed] | None = None):
    """Start the continuous reconcile; with ``available_now`` it stops once caught up.

    ``marks_path`` is the folder (or file pattern) new landing marks arrive
    in; ``reload`` opens the landed tables again for each batch, which a stream
    that keeps running needs to see new pages; ``base_path`` names the folder above it when the pattern is a file.
    Returns the StreamingQuery.
    """
    spark = landed.spark
    reconciler = StreamReconciler(landed, state_dir, reload)
    reader = spark.readStream.schema(TABLE_SCHEMAS["landing_marks"])
    if base_path:
        reader = reader.option("basePath", base_path)
    marks = reader.parquet(marks_path)
    writer = marks.writeStream.foreachBatch(reconciler.process).option(
        "checkpointLocation", f"{state_dir.rstrip('/')}/_stream_checkpoint"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def reconcile_stream(landed: Landed, marks_path: str, state_dir: str, base_path: str | None = None) -> DataFrame:
    """Run the stream over every mark available now and return all decisions so far."""
    q = run_stream(landed, marks_path, state_dir, available_now=True, base_path=base_path)
    q.awaitTermination()
    return StreamReconciler(landed, state_dir).decisions()
