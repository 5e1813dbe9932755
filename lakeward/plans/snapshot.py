"""One snapshot's reconcile, assembled from the operators.

:class:`SnapshotPlan` builds every intermediate of a run lazily and at most
once: listings at the snapshot, the table plan, the tag facts and everything
derived from them.  The snapshot filter is a literal on ``snapshot_id``, so it
reaches the Parquet scan of the page tables (and their partition folders when
pages are laid out by snapshot).

Scale notes.  The large inputs are the page bodies and the catalog's tag and
property tables.  Bodies are parsed once on the map side.  The table plan is
one aggregation keyed by ``(namespace, name)``; the tag facts are one union
partitioned on the same key.  ``scopes`` (one row per managed cluster) is the
only table joined to everything; the planner broadcasts it when its measured
size is small and shuffles otherwise.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import LOCATION_SCHEMES
from lakeward.operators import diff as D
from lakeward.operators import screening as S
from lakeward.operators import tags as T
from lakeward.plans import apply as A
from lakeward.plans import ddl as K
from lakeward.plans import outcomes as O
from lakeward.plans import reports as R
from lakeward.plans import tagplan as P
from lakeward.sources import catalog as C
from lakeward.sources import pages as G
from lakeward.session import broadcast_if_within, materialize
from lakeward.sources.landed import Landed

MANIFEST_FORMS = ("property", "document")


def latest_snapshot(pages: DataFrame) -> int | None:
    """The largest snapshot_id of a page table (one scalar)."""
    return pages.agg(F.max("snapshot_id")).first()[0]


class SnapshotPlan:
    """The reconcile of every scope at one snapshot.

    ``manifest_form`` says where the owned keys live: ``property`` (the
    ``managed_tag_keys`` table property) or ``document`` (per-namespace JSON
    documents).  With ``honour_failures=False`` every statement is taken to
    succeed, as when checking that a plan converges.  ``source_columns`` and
    ``registered_columns`` (namespace, name, columns) are the column lists that
    either side declares; without them no table has columns.  With ``checkpoint=True``
    (the default) the intermediates that several outputs read — counted
    pages, listing status, the table plan, the tag facts and their per-table
    summary — are computed once and checkpointed.
    """

    def __init__(self, landed: Landed, snapshot_id: int | None = None, *, manifest_form: str = "property",
                 sync_tags: bool = True, schemes=LOCATION_SCHEMES, allowed_formats=S.DEFAULT_ALLOWED_FORMATS,
                 honour_failures: bool = True, checkpoint: bool = True,
                 source_columns: DataFrame | None = None, registered_columns: DataFrame | None = None):
        if manifest_form not in MANIFEST_FORMS:
            raise ValueError(f"manifest_form must be one of {MANIFEST_FORMS}")
        self.landed = landed
        self.manifest_form = manifest_form
        self.sync_tags = sync_tags
        self.schemes = tuple(schemes)
        self.allowed_formats = tuple(allowed_formats)
        self.honour_failures = honour_failures
        self.checkpoint = checkpoint
        self.source_columns = source_columns
        self.registered_columns = registered_columns
        self._snapshot_id = snapshot_id

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self.checkpoint else df

    def _together(self, *names: str) -> None:
        """Compute independent intermediates concurrently.

        Spark schedules jobs submitted from several threads side by side, so
        the topic side and the governance side of a run overlap instead of
        queueing behind each other.
        """
        todo = [n for n in names if n not in self.__dict__]
        if len(todo) < 2 or not self.checkpoint:
            for n in todo:
                getattr(self, n)
            return
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            for f in [pool.submit(getattr, self, n) for n in todo]:
                f.result()

    # Results that depend only on the landed listings, not on the catalog state.
    _LISTING_RESULTS = (
        "snapshot_id", "scope_rows", "counted_topics", "counted_entities", "topics_whole", "tags_whole",
        "topics", "screened", "latest", "scoped_entities", "desired",
    )

    def on_state(self, **state: DataFrame) -> "SnapshotPlan":
        """The same snapshot planned against other catalog state tables.

        Listing-derived results already computed here are shared, so the
        pages are not parsed again.
        """
        other = type(self)(
            self.landed.replace(**state), self._snapshot_id, manifest_form=self.manifest_form,
            sync_tags=self.sync_tags, schemes=self.schemes, allowed_formats=self.allowed_formats,
            honour_failures=self.honour_failures, checkpoint=self.checkpoint,
            source_columns=self.source_columns, registered_columns=self.registered_columns,
        )
        for name in self._LISTING_RESULTS:
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    # ----------------------------------------------------------- inputs
    @cached_property
    def snapshot_id(self) -> int:
        s = self._snapshot_id if self._snapshot_id is not None else latest_snapshot(self.landed.topic_pages)
        if s is None:
            raise ValueError("no topic pages to reconcile")
        return int(s)

    @cached_property
    def scope_rows(self) -> int:
        """Rows of the scopes table, measured once; it bounds every scope-sized table."""
        return self.landed.scopes.count()

    def _dim(self, df: DataFrame) -> DataFrame:
        """A scope-sized table, broadcast when the measured scope count allows."""
        return broadcast_if_within(df, self.scope_rows)

    @cached_property
    def scopes(self) -> DataFrame:
        return self._dim(self.landed.scopes)

    def _at(self, pages: DataFrame) -> DataFrame:
        return pages.filter(F.col("snapshot_id") == F.lit(self.snapshot_id))

    @cached_property
    def topic_pages(self) -> DataFrame:
        return self._at(self.landed.topic_pages)

    @cached_property
    def entity_pages(self) -> DataFrame:
        """Governance pages at the snapshot; none are read when tag sync is off."""
        pages = self._at(self.landed.entity_pages)
        return pages if self.sync_tags else pages.limit(0)

    @cached_property
    def counted_topics(self) -> DataFrame:
        return self._keep(G.counted_pages(self.topic_pages, "topics"))

    @cached_property
    def counted_entities(self) -> DataFrame:
        return self._keep(G.counted_pages(self.entity_pages, "entities"))

    @cached_property
    def fetch_status(self) -> DataFrame:
        return G.status_from_counted(self.scopes, self.counted_topics, self.counted_entities)

    def _whole(self, counted: DataFrame, kind: str, scope_key: str) -> DataFrame:
        """(cluster_id, snapshot_id, namespace, catalog_name) of scopes whose listing of ``kind`` is whole."""
        listings = G.listing_status(counted, kind).filter("whole").select(
            F.col("source_id").alias(scope_key), "snapshot_id"
        )
        w = self.landed.scopes.join(listings, scope_key).select("cluster_id", "snapshot_id", "namespace", "catalog_name")
        return self._dim(self._keep(w))

    @cached_property
    def topics_whole(self) -> DataFrame:
        """Scopes whose topic listing at the snapshot is whole (one row per scope at most)."""
        return self._whole(self.counted_topics, "topics", "cluster_id")

    @cached_property
    def tags_whole(self) -> DataFrame:
        """Scopes whose governance listing at the snapshot is whole."""
        return self._whole(self.counted_entities, "entities", "registry_id")

    @cached_property
    def scope_status(self) -> DataFrame:
        """Every scope with whether its listings at the snapshot are whole (one row per scope)."""
        t = self.topics_whole.select("cluster_id", F.lit(True).alias("topics_whole"))
        g = self.tags_whole.select("cluster_id", F.lit(True).alias("tags_whole"))
        s = self.landed.scopes.join(t, "cluster_id", "left").join(g, "cluster_id", "left").select(
            *self.landed.scopes.columns,
            F.coalesce(F.col("topics_whole"), F.lit(False)).alias("topics_whole"),
            F.coalesce(F.col("tags_whole"), F.lit(False)).alias("tags_whole"),
            F.lit(self.snapshot_id).cast("bigint").alias("snapshot_id"),
        )
        return self._dim(s)

    @cached_property
    def whole_scopes(self) -> DataFrame:
        """Scope rows (the scopes table's columns) whose topic listing is whole."""
        return self._dim(self.landed.scopes.join(self.topics_whole.select("cluster_id"), "cluster_id", "left_semi"))

    # ------------------------------------------------------ table side
    @cached_property
    def topics(self) -> DataFrame:
        return G.topics_from_counted(self.counted_topics)

    @cached_property
    def screened(self) -> DataFrame:
        return S.screen_topics(self.topics, self.scopes, self.schemes, self.allowed_formats)

    @cached_property
    def latest(self) -> DataFrame:
        return S.latest_tables(self.screened, self.topics_whole)

    @cached_property
    def registered(self) -> DataFrame:
        return C.scan_registered(self.landed.catalog_tables, self.scopes)

    @cached_property
    def plan(self) -> DataFrame:
        """The table plan: one row per table on either side of every whole scope."""
        _ = (self.snapshot_id, self.scope_rows)
        whole = self.whole_scopes
        eligible = S.whole_eligible(self.screened, self.topics_whole)
        registered = C.scan_registered(self.landed.catalog_tables, whole)
        held = S.non_external_names(self.landed.catalog_tables, whole)
        return self._keep(D.diff_plan(
            eligible, registered, held, self.schemes, self.allowed_formats, self.source_columns, self.registered_columns
        ))

    @cached_property
    def tag_scope(self) -> DataFrame:
        return D.tag_scope(self.plan, self.tags_whole)

    @cached_property
    def failures(self) -> DataFrame:
        f = P.snapshot_failures(self.landed.statement_failures, self.scopes, self.snapshot_id)
        return f if self.honour_failures else f.limit(0)

    # -------------------------------------------------------- tag side
    @cached_property
    def scoped_entities(self) -> DataFrame:
        return T.scope_entities(G.entities_from_counted(self.counted_entities), self.scopes)

    @cached_property
    def desired(self) -> DataFrame:
        return T.desired_tags(self.scoped_entities)

    @cached_property
    def attached(self) -> DataFrame:
        return T.attach_tags(self.latest, self.desired)

    @cached_property
    def current(self) -> DataFrame:
        return P.current_tags(self.landed.table_tags, self.scopes)

    @cached_property
    def owned(self) -> DataFrame:
        if self.manifest_form == "document":
            return C.read_manifest_json(self.landed.manifest_docs, self.scopes)
        return P.owned_from_properties(self.landed.table_properties, self.scopes)

    @cached_property
    def facts(self) -> DataFrame:
        return self._keep(self._facts_plan())

    def _no_facts(self) -> DataFrame:
        """The tag facts' shape with no rows, for runs with tag sync off (nothing is computed)."""
        return self._facts_plan().limit(0)

    @cached_property
    def desired_by_table(self) -> DataFrame:
        """Desired tags keyed by the table they would land on."""
        return self._keep(T.desired_by_table(self.desired, self.scopes))

    def _facts_plan(self) -> DataFrame:
        # Shared inputs first, so the parallel branches never compute one twice.
        _ = (self.snapshot_id, self.scope_rows)
        self._together("counted_topics", "counted_entities")
        self._together("plan", "desired_by_table", "tags_whole")
        tags_whole = self.tags_whole.select("cluster_id").withColumn("whole", F.lit(True))
        tables = self.plan.join(tags_whole, "cluster_id", "left").select(
            "namespace", "name", "action",
            (F.col("action").isin(*D.TAGGED_ACTIONS) & F.coalesce(F.col("whole"), F.lit(False))).alias("in_scope"),
        )
        return P.build_tag_facts(
            tables=tables,
            registered=self.registered.select("namespace", "name"),
            desired=self.desired_by_table,
            current=self.current,
            owned=self.owned,
            failures=self.failures,
        )

    @cached_property
    def summary(self) -> DataFrame:
        return self._keep(K.table_tag_summary(self.facts))

    # ---------------------------------------------------------- outputs
    @cached_property
    def changes(self) -> DataFrame:
        return A.applied_table_changes(self.plan, self.failures, self.scopes)

    def state_changes(self, cleared: tuple[str, ...] = ("add", "remove")) -> dict[str, DataFrame]:
        """The change log of each catalog table that this run changes.

        A table that is registered anew starts without tags and properties that
        an earlier table of its name left behind, unless ``cleared`` leaves out ``add``.
        """
        state = self.landed
        facts = self.facts if self.sync_tags else self._no_facts()
        summary = self.summary if self.sync_tags else K.table_tag_summary(facts)
        return {
            "catalog_tables": A.catalog_changes(state.catalog_tables, self.changes),
            "table_tags": A.tag_changes(state.table_tags, facts, self.changes, self.scopes, cleared),
            "table_properties": A.property_changes(
                state.table_properties, A.write_manifest(summary, self.scopes), summary, self.changes, cleared
            ),
        }

    def next_state(self, cleared: tuple[str, ...] = ("add", "remove")) -> dict[str, DataFrame]:
        """The whole catalog tables after this run."""
        return {
            name: A.merge_changes(getattr(self.landed, name), self._keep(log), A.STATE_KEYS[name])
            for name, log in self.state_changes(cleared).items()
        }

    def next_catalog_tables(self) -> DataFrame:
        return self._next("catalog_tables")

    def next_table_tags(self) -> DataFrame:
        return self._next("table_tags")

    def next_table_properties(self) -> DataFrame:
        return self._next("table_properties")

    def _next(self, name: str) -> DataFrame:
        log = self._keep(self.state_changes(cleared=("remove",))[name])
        return A.merge_changes(getattr(self.landed, name), log, A.STATE_KEYS[name])

    def manifest_rows(self) -> DataFrame:
        return A.write_manifest(self.summary, self.scopes)

    def outcomes(self) -> DataFrame:
        return O.run_outcomes(self.plan, self.summary if self.sync_tags else None, self.landed.statement_failures if self.honour_failures
                              else self.landed.statement_failures.limit(0), self.scopes, self.snapshot_id, self.refreshes)

    @property
    def refreshes(self) -> bool:
        """Whether the run can meet tables that need a refresh."""
        return not set(K.REFRESHED_FORMATS).isdisjoint(self.allowed_formats)

    def statements_by_table(self) -> DataFrame:
        return K.statements_by_table(self.plan, self.scopes)

    def table_ddl(self) -> DataFrame:
        return K.render_table_ddl(self.plan, self.scopes, self.refreshes)

    def drifted_tables(self) -> DataFrame:
        """Tables in tag scope whose location or column list differs, with the statements that mend it."""
        kept = self.plan.join(self.tag_scope.select("namespace", "name"), ["namespace", "name"], "left_semi")
        return K.drift_statements(kept, self.scopes)

    def tag_ddl(self) -> DataFrame:
        return K.render_tag_ddl(self.summary, self.scopes)

    def run_ddl(self) -> DataFrame:
        if not self.sync_tags:
            return self.table_ddl()
        return K.render_run_ddl(self.table_ddl(), self.tag_ddl())

    def quarantine(self) -> DataFrame:
        """Counted pages at the snapshot that cannot be used, with the reason."""
        return G.quarantine_from_counted(self.counted_topics, self.counted_entities)

    def run_summary(self) -> DataFrame:
        return R.run_summary(self.plan, self.facts if self.sync_tags else None, self.scopes)

    def tag_report(self) -> DataFrame:
        return R.tag_report(self.tag_scope, self.summary)
