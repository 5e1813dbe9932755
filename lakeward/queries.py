"""Ready-made queries over a folder of landed tables.

Each function takes a SparkSession and the folder holding the landed Parquet
tables (``<root>/<table>.parquet``) and returns a DataFrame.  Queries "at a
snapshot" use the latest snapshot of the topic pages unless one is given.
The end-to-end jobs write their plans and next state under ``out_dir``; when
it is not given they use a fresh folder under the session's checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.operators import diff as D
from lakeward.operators import screening as S
from lakeward.operators import tags as T
from lakeward.plans import apply as A
from lakeward.plans import reports as R
from lakeward.plans import tagplan as P
from lakeward.session import scratch_root
from lakeward.plans.snapshot import SnapshotPlan
from lakeward.sources import catalog as C
from lakeward.sources import pages as G
from lakeward.sources.landed import load_landed


def _plan(spark: SparkSession, root: str, snapshot_id: int | None = None, **kw) -> SnapshotPlan:
    return SnapshotPlan(load_landed(spark, root), snapshot_id, **kw)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the session's shared scratch folder for one job's output."""
    return f"{scratch_root(spark)}/lakeward-{label}-{uuid.uuid4().hex}"


# ----------------------------------------------------------------- sources
def scan_topics(spark, root):
    return G.scan_topics(load_landed(spark, root).topic_pages)


def scan_entities(spark, root):
    return G.scan_entities(load_landed(spark, root).entity_pages)


def fetch_status(spark, root):
    L = load_landed(spark, root)
    return G.fetch_status(L.scopes, L.topic_pages, L.entity_pages)


def landing_audit(spark, root):
    L = load_landed(spark, root)
    return G.landing_audit(L.topic_pages, L.entity_pages, L.landing_marks)


def page_quarantine(spark, root):
    L = load_landed(spark, root)
    return G.page_quarantine(L.topic_pages, L.entity_pages)


def scan_registered(spark, root):
    L = load_landed(spark, root)
    return C.scan_registered(L.catalog_tables, L.scopes)


def scan_table_tags(spark, root):
    L = load_landed(spark, root)
    return C.scan_table_tags(L.table_tags, L.catalog_tables, L.scopes)


def read_manifest_property(spark, root):
    L = load_landed(spark, root)
    return C.read_manifest_property(L.table_properties, L.catalog_tables, L.scopes)


def read_manifest_json(spark, root):
    L = load_landed(spark, root)
    return C.read_manifest_json(L.manifest_docs, L.scopes)


def convert_manifest(spark, root):
    L = load_landed(spark, root)
    return A.convert_manifest(C.read_manifest_property(L.table_properties, L.catalog_tables, L.scopes))


# --------------------------------------------------------------- screening
def resolve_formats(spark, root, allowed=S.DEFAULT_ALLOWED_FORMATS):
    return S.resolve_formats(scan_topics(spark, root), allowed)


def screen_topics(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).screened


def skip_summary(spark, root, snapshot_id=None):
    return S.skip_summary(_plan(spark, root, snapshot_id).screened)


def latest_tables(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).latest.select(
        "cluster_id", "namespace", "name", "location", "table_format"
    )


def validate_tables(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    return S.validate_tables(p.latest, p.schemes, p.allowed_formats)


def name_conflicts(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    return S.name_conflicts(p.latest, p.landed.catalog_tables, p.scopes)


def catalog_name_collisions(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    return S.catalog_name_collisions(p.latest, p.registered)


# -------------------------------------------------------------------- tags
def scope_entities(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).scoped_entities.drop("snapshot_id")


def normalize_tag_keys(spark, root):
    return T.normalize_tag_keys(G.scan_entities(load_landed(spark, root).entity_pages))


def classification_tags(spark, root, snapshot_id=None):
    return T.classification_tags(_plan(spark, root, snapshot_id).scoped_entities).drop("snapshot_id", "raw_key")


def metadata_tags(spark, root, snapshot_id=None):
    return T.metadata_tags(_plan(spark, root, snapshot_id).scoped_entities).drop("snapshot_id", "raw_key")


def desired_tags(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).desired.drop("snapshot_id")


def tag_key_collisions(spark, root, snapshot_id=None):
    return T.tag_key_collisions(_plan(spark, root, snapshot_id).scoped_entities).drop("snapshot_id")


def attach_tags(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).attached.drop("snapshot_id")


def untagged_tables(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    return T.untagged_tables(p.attached, p.tags_whole).drop("snapshot_id")


# -------------------------------------------------------------------- diff
def diff_tables(spark, root, snapshot_id=None):
    return D.diff_tables(_plan(spark, root, snapshot_id).plan)


def detect_drift(spark, root, snapshot_id=None):
    return D.detect_drift(_plan(spark, root, snapshot_id).plan)


def table_action_counts(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    return D.table_action_counts(p.plan, p.topics_whole)


def tag_scope(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).tag_scope


def topic_changes(spark, root):
    L = load_landed(spark, root)
    listings = G.listing_status(G.counted_pages(L.topic_pages, "topics"), "topics").filter("whole")
    whole = listings.select(F.col("source_id").alias("cluster_id"), "snapshot_id").join(L.scopes.select("cluster_id"), "cluster_id", "left_semi")
    screened = S.screen_topics(G.scan_topics(L.topic_pages), L.scopes)
    return D.topic_changes(S.latest_tables(screened, whole), whole)


def tag_changes(spark, root):
    L = load_landed(spark, root)
    listings = G.listing_status(G.counted_pages(L.entity_pages, "entities"), "entities").filter("whole")
    whole = L.scopes.select("cluster_id", F.col("registry_id").alias("source_id")).join(listings, "source_id").select("cluster_id", "snapshot_id")
    desired = T.desired_tags(T.scope_entities(G.scan_entities(L.entity_pages), L.scopes))
    return D.tag_changes(desired, whole)


# ---------------------------------------------------------------- tag plan
def tag_plan(spark, root, snapshot_id=None, manifest_form="property"):
    return P.tag_plan(_plan(spark, root, snapshot_id, manifest_form=manifest_form).facts)


def tags_to_set(spark, root, snapshot_id=None):
    return P.tags_to_set(_plan(spark, root, snapshot_id).facts)


def tags_to_unset(spark, root, snapshot_id=None):
    return P.tags_to_unset(_plan(spark, root, snapshot_id).facts)


def next_manifest(spark, root, snapshot_id=None):
    return P.next_manifest(_plan(spark, root, snapshot_id).facts)


def tag_action_counts(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    return P.tag_action_counts(p.facts, p.tag_scope)


def foreign_tag_takeover(spark, root, snapshot_id=None):
    return P.foreign_tag_takeover(_plan(spark, root, snapshot_id).facts)


def stale_manifest_keys(spark, root, snapshot_id=None):
    return P.stale_manifest_keys(_plan(spark, root, snapshot_id).facts)


# ------------------------------------------------------- statements, state
def render_table_ddl(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).table_ddl()


def render_tag_ddl(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).tag_ddl()


def render_run_ddl(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).run_ddl()


def apply_table_plan(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).next_catalog_tables()


def apply_tag_plan(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).next_table_tags()


def write_manifest(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).manifest_rows()


# ----------------------------------------------------------------- reports
def run_summary(spark, root, snapshot_id=None, sync_tags=True):
    return _plan(spark, root, snapshot_id, sync_tags=sync_tags).run_summary()


def tag_report(spark, root, snapshot_id=None):
    return _plan(spark, root, snapshot_id).tag_report()


def plan_review(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    return R.plan_review(p.plan, p.summary, p.run_ddl())


def effective_failures(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    return R.effective_failures(p.landed.statement_failures, p.scopes, p.snapshot_id, p.plan, p.summary)


def orphaned_state(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    L = p.landed
    return R.orphaned_state(L.table_tags, L.table_properties, L.catalog_tables, p.scopes, p.plan)


def tag_key_usage(spark, root, snapshot_id=None):
    p = _plan(spark, root, snapshot_id)
    L = p.landed
    current = C.scan_table_tags(L.table_tags, L.catalog_tables, p.scopes)
    owned = C.read_manifest_property(L.table_properties, L.catalog_tables, p.scopes)
    return R.tag_key_usage(current, owned, p.attached)


# -------------------------------------------------------------------- jobs
def reconcile_full(spark, root, snapshot_id=None, state_dir=None):
    from lakeward.jobs.reconcile import reconcile_full as run

    return run(load_landed(spark, root), state_dir or scratch_dir(spark, "full"), snapshot_id)


def reconcile_tables_only(spark, root, snapshot_id=None, state_dir=None):
    from lakeward.jobs.reconcile import reconcile_tables_only as run

    return run(load_landed(spark, root), state_dir or scratch_dir(spark, "tables"), snapshot_id)


def reconcile_iceberg(spark, root, snapshot_id=None, state_dir=None):
    from lakeward.jobs.targets import reconcile_iceberg as run

    return run(load_landed(spark, root), state_dir or scratch_dir(spark, "iceberg"), snapshot_id)


def reconcile_targets(spark, root, state_dir=None):
    from lakeward.jobs.targets import reconcile_targets as run

    return run(load_landed(spark, root), state_dir or scratch_dir(spark, "targets"))


def reconcile_tags_only(spark, root, snapshot_id=None, state_dir=None):
    from lakeward.jobs.reconcile import reconcile_tags_only as run

    return run(load_landed(spark, root), state_dir or scratch_dir(spark, "tags"), snapshot_id)


def write_manifest_json(spark, root, snapshot_id=None):
    from lakeward.jobs.reconcile import TagsOnlyPlan

    return TagsOnlyPlan(load_landed(spark, root), snapshot_id).manifest_docs()


def verify_converged(spark, root, snapshot_id=None):
    from lakeward.jobs.reconcile import verify_converged as run

    return run(load_landed(spark, root), snapshot_id)


def reconcile_history(spark, root, state_dir=None):
    from lakeward.jobs import history

    return history.reconcile_history(load_landed(spark, root), state_dir or scratch_dir(spark, "history"))


def statement_outcomes(spark, root, state_dir=None):
    from lakeward.jobs import history

    return history.statement_outcomes(load_landed(spark, root), state_dir or scratch_dir(spark, "history"))


def relocation_history(spark, root, state_dir=None):
    from lakeward.jobs import history

    return history.relocation_history(load_landed(spark, root), state_dir or scratch_dir(spark, "history"))


def tag_history(spark, root, state_dir=None):
    from lakeward.jobs import history

    return history.tag_history(load_landed(spark, root), state_dir or scratch_dir(spark, "history"))


def tag_gaps(spark, root, state_dir=None):
    from lakeward.jobs import history

    return history.tag_gaps(load_landed(spark, root), state_dir or scratch_dir(spark, "history"))


def recover_owned_keys(spark, root, manifest_form="property", state_dir=None):
    from lakeward.jobs.recover_keys import recover_owned_keys as run

    return run(load_landed(spark, root), state_dir or scratch_dir(spark, "recovered-keys"), manifest_form)


def reconcile_tags_history(spark, root, state_dir=None):
    from lakeward.jobs import history

    return history.reconcile_tags_history(load_landed(spark, root), state_dir or scratch_dir(spark, "tags-history"))


def reconcile_stream(spark, root, state_dir=None):
    from lakeward.streaming.stream import reconcile_stream as run

    # A one-character class makes the file name a pattern, which the file
    # stream source needs to read a single landed file below ``root``.
    return run(load_landed(spark, root), f"{root}/landing_marks.parque[t]", state_dir or scratch_dir(spark, "stream"),
               base_path=root)


def register_on_arrival(spark, root, state_dir=None):
    from lakeward.streaming.arrivals import register_on_arrival as run

    return run(load_landed(spark, root), f"{root}/topic_pages.parque[t]", state_dir or scratch_dir(spark, "arrivals"), base_path=root)


def hand_over_registrations(spark, root, state_dir=None):
    from lakeward.jobs.hand_over import hand_over_registrations as run

    return run(load_landed(spark, root), state_dir or scratch_dir(spark, "hand-over"))


def roll_back_runs(spark, root, snapshot_id=None, state_dir=None):
    from lakeward.jobs.roll_back import roll_back_runs as run

    return run(load_landed(spark, root), state_dir or scratch_dir(spark, "roll-back"), snapshot_id)
