"""End-to-end reconcile jobs: one snapshot, tables only, tags only, and the
idempotence check.

Every job writes its plans, the ordered statements, their outcomes and what it
changes in the catalog's state as one committed version in a
:class:`StateStore`, and returns a small report read back from what it wrote.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.operators import diff as D
from lakeward.plans import apply as A
from lakeward.plans import ddl as K
from lakeward.plans import tagplan as P
from lakeward.jobs.state import ANY, StateStore
from lakeward.plans.snapshot import SnapshotPlan, latest_snapshot
from lakeward.sources import catalog as C
from lakeward.sources.landed import Landed

FULL = "full"
TABLES_ONLY = "tables"
TAGS_ONLY = "tags"
HISTORY = "history"
TAGS_HISTORY = "tags-history"

SUMMARY_COLUMNS = ["namespace", "added", "updated", "removed", "tags_synced", "total_changes"]


def run_outputs(p: SnapshotPlan) -> dict[str, DataFrame]:
    out = {
        "table_plan": D.diff_tables(p.plan, "drift"),
        "statements": p.run_ddl(),
        "outcomes": p.outcomes(),
        "summary": p.run_summary(),
        "quarantine": p.quarantine(),
    }
    if p.sync_tags:
        out["tag_plan"] = P.tag_plan(p.facts)
        out["manifest"] = p.manifest_rows()
    return out


def cluster_ids(landed: Landed) -> list[str]:
    """The clusters a run covers: one id for each row of the scopes table."""
    return [r[0] for r in landed.scopes.select("cluster_id").distinct().collect()]


def reconcile(landed: Landed, state_dir: str, snapshot_id: int | None = None, *, sync_tags: bool = True,
              honour_failures: bool = True, label: str | None = None, **plan_options) -> DataFrame:
    """Reconcile every scope at one snapshot and commit the result; returns the run summary.

    Scopes whose topic listing at the snapshot is not whole change nothing;
    scopes whose governance listing is not whole change registrations but no
    tags or owned keys.  A snapshot already committed in ``state_dir`` for the
    same clusters and under the same ``label`` is not planned again; its
    committed summary is returned.
    """
    version = commit_run(landed, state_dir, snapshot_id, sync_tags=sync_tags, honour_failures=honour_failures, label=label, **plan_options)
    return StateStore(landed.spark, state_dir).read(version, "summary").select(*SUMMARY_COLUMNS)


def commit_run(landed: Landed, state_dir: str, snapshot_id: int | None = None, *, sync_tags: bool = True,
               label: str | None = None, **plan_options) -> str:
    """Like :func:`reconcile`, but returns the folder of the committed version.

    A run of the history continues one version; it is found again only if it was
    planned on the same one.
    """
    store = StateStore(landed.spark, state_dir)
    label = label or (FULL if sync_tags else TABLES_ONLY)
    clusters = cluster_ids(landed)
    p = SnapshotPlan(landed, snapshot_id, sync_tags=sync_tags, **plan_options)
    done = store.committed(p.snapshot_id, label, clusters, landed.version if label == HISTORY else ANY)
    return done or store.write(p.snapshot_id, label, run_outputs(p), clusters, landed, p.state_changes())


def reconcile_full(landed: Landed, state_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Registrations and tags for every scope; returns the run summary."""
    return reconcile(landed, state_dir, snapshot_id, sync_tags=True)


def reconcile_tables_only(landed: Landed, state_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Registrations only: tags and owned keys change only with the tables removed."""
    return reconcile(landed, state_dir, snapshot_id, sync_tags=False)


class TagsOnlyPlan(SnapshotPlan):
    """Tags for tables that are already registered; registrations never change.

    The snapshot defaults to the latest governance snapshot, and the owned
    keys live in per-namespace documents.  Every registered table of a scope
    whose governance listing is whole is reconciled.
    """

    def __init__(self, landed: Landed, snapshot_id: int | None = None, **kw):
        kw.setdefault("manifest_form", "document")
        super().__init__(landed, snapshot_id, **kw)

    @cached_property
    def snapshot_id(self) -> int:
        s = self._snapshot_id if self._snapshot_id is not None else latest_snapshot(self.landed.entity_pages)
        if s is None:
            raise ValueError("no governance pages to reconcile")
        return int(s)

    @cached_property
    def topic_pages(self) -> DataFrame:
        """None: what is registered and what governance lists is all a tag run needs."""
        return self.landed.topic_pages.limit(0)

    @cached_property
    def plan(self) -> DataFrame:
        reg = C.scan_registered(self.landed.catalog_tables, self.tags_whole)
        return self._keep(reg.select(
            "cluster_id", "namespace", "name", F.lit("unchanged").alias("action"),
            F.lit(None).cast("string").alias("drift"), F.col("location").alias("old_location"),
            "location", F.lit(None).cast("string").alias("table_format"),
            F.lit(None).cast("array<struct<name: string, type: string, nullable: boolean>>").alias("columns"),
        ))

    def failed_scopes(self) -> DataFrame:
        return self.scope_status.filter(~F.col("tags_whole")).select("cluster_id", "namespace")

    def tag_ddl(self) -> DataFrame:
        """Tag statements alone: the owned keys go into documents, not into table properties."""
        return K.render_tag_ddl(self.summary.withColumn("owned_changed", F.lit(False)), self.scopes)

    def manifest_docs(self) -> DataFrame:
        """The documents this run rewrites."""
        return A.write_manifest_json(self.landed.manifest_docs, self.scopes, self.summary)

    def state_changes(self, cleared: tuple[str, ...] = ()) -> dict[str, DataFrame]:
        tags = A.tag_changes(self.landed.table_tags, self.facts, self.changes, self.scopes, cleared)
        written = self._keep(self.manifest_docs())
        return {"table_tags": tags, "manifest_docs": A.document_changes(self.landed.manifest_docs, written, self.scopes)}


def commit_tags(landed: Landed, state_dir: str, snapshot_id: int | None = None, label: str = TAGS_ONLY) -> str:
    """Sync governance tags onto registered tables; returns the folder of the committed version.

    Scopes whose governance listing is not whole are listed in its
    ``failed_scopes`` and change nothing; a scope without registered tables
    succeeds with no rows in its ``report``.
    """
    store = StateStore(landed.spark, state_dir)
    p = TagsOnlyPlan(landed, snapshot_id)
    clusters = cluster_ids(landed)
    done = store.committed(p.snapshot_id, label, clusters, landed.version if label == TAGS_HISTORY else ANY)
    if done:
        return done
    changes = {name: p._keep(log) for name, log in p.state_changes().items()}
    docs = A.merge_changes(landed.manifest_docs, changes["manifest_docs"], A.STATE_KEYS["manifest_docs"])
    return store.write(p.snapshot_id, label, {
        "tag_plan": P.tag_plan(p.facts),
        "statements": p.tag_ddl(),
        "failed_scopes": p.failed_scopes(),
        "report": p.tag_report(),
        "owned_counts": C.read_manifest_json(docs, landed.scopes).groupBy("namespace").agg(F.count(F.lit(1)).alias("owned_keys")),
    }, clusters, landed, changes)


def reconcile_tags_only(landed: Landed, state_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Sync governance tags onto registered tables; returns the per-table tag report."""
    return StateStore(landed.spark, state_dir).read(commit_tags(landed, state_dir, snapshot_id), "report")


def verify_converged(landed: Landed, snapshot_id: int | None = None) -> DataFrame:
    """Residual changes when a snapshot is planned again on the state its own plans produce.

    The first pass takes every statement to succeed.  Both residuals are 0
    for every whole scope when the reconcile is idempotent.
    """
    first = SnapshotPlan(landed, snapshot_id, honour_failures=False)
    again = first.on_state(**{name: first._keep(table) for name, table in first.next_state().items()})
    tables = again.plan.filter(F.col("action").isin("add", "update", "remove")).groupBy("namespace").agg(
        F.count(F.lit(1)).alias("t")
    )
    tags = again.facts.filter(F.col("action").isin(*P.CHANGE_ACTIONS)).groupBy("namespace").agg(
        F.count(F.lit(1)).alias("g")
    )
    whole = again.topics_whole.select("cluster_id", "namespace")
    return whole.join(tables, "namespace", "left").join(tags, "namespace", "left").select(
        "cluster_id", "namespace",
        F.coalesce(F.col("t"), F.lit(0)).cast("bigint").alias("residual_table_changes"),
        F.coalesce(F.col("g"), F.lit(0)).cast("bigint").alias("residual_tag_changes"),
    )


def scope_counts(summary: DataFrame, scopes: DataFrame, snapshot_id: int) -> DataFrame:
    """Per-scope rows of a run summary keyed by (cluster_id, snapshot_id)."""
    return summary.filter(F.col("namespace").isNotNull()).join(
        scopes.select("cluster_id", "namespace"), "namespace"
    ).select(
        "cluster_id", F.lit(snapshot_id).cast("bigint").alias("snapshot_id"),
        "added", "updated", "removed", "tags_synced",
    )
