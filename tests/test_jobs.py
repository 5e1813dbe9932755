"""End-to-end jobs: what a committed run writes, tables-only runs, replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeward.__main__ import main
from lakeward.jobs.reconcile import reconcile_full, reconcile_tables_only
from lakeward.jobs.state import StateStore
from lakeward.plans.snapshot import SnapshotPlan
from lakeward.sources.catalog import read_manifest_json
from lakeward.sources.landed import load_landed


def test_full_run_commits_plans_statements_and_state(spark, sf0001, scratch):
    landed = load_landed(spark, sf0001)
    summary = {r.namespace: tuple(r)[1:] for r in reconcile_full(landed, scratch).collect()}
    store = StateStore(spark, scratch)
    snapshot, attempt = store.latest()
    p = SnapshotPlan(landed)
    assert snapshot == p.snapshot_id
    for name in ("table_plan", "tag_plan", "statements", "catalog_tables", "table_tags", "table_properties",
                 "summary", "quarantine", "manifest", "outcomes"):
        assert store.read(attempt, name).schema is not None
    expected = {r.namespace: tuple(r)[1:] for r in p.run_summary().collect()}
    assert summary == expected
    statements = spark.read.parquet(f"{attempt}/statements")
    assert sorted(r.seq for r in statements.collect()) == list(range(1, statements.count() + 1))
    # A replay of the committed snapshot plans nothing new and writes nothing new.
    again = {r.namespace: tuple(r)[1:] for r in reconcile_full(landed, scratch).collect()}
    assert again == summary
    assert store.commits().count() == 1


def test_tables_only_run_leaves_tags_alone_except_for_removed_tables(spark, sf0001, scratch):
    landed = load_landed(spark, sf0001)
    rows = reconcile_tables_only(landed, scratch).collect()
    assert all(r.tags_synced == 0 for r in rows)
    _, attempt = StateStore(spark, scratch).latest()
    p = SnapshotPlan(landed, sync_tags=False)
    removed = {(r.namespace, r.name) for r in p.plan.filter(F.col("action") == "remove").collect()}
    before = {tuple(r) for r in landed.table_tags.collect()}
    after = {tuple(r) for r in StateStore(spark, scratch).read(attempt, "table_tags").collect()}
    assert after <= before
    assert {(r[1], r[2]) for r in before - after} <= removed


def test_runs_for_different_clusters_at_one_snapshot_both_apply(spark, sf0001, scratch):
    landed = load_landed(spark, sf0001)
    store = StateStore(spark, scratch)
    status = SnapshotPlan(landed).topics_whole.select("cluster_id", "namespace").orderBy("cluster_id").limit(2).collect()
    assert len(status) == 2
    found = []
    for scope in [*status, status[0]]:
        state = store.latest()
        one = store.state_of(state[1], landed) if state else landed
        one = one.replace(scopes=landed.scopes.where(F.col("cluster_id") == scope.cluster_id))
        found.append(sorted(map(str, reconcile_full(one, scratch).collect())))
    assert found[0] != found[1]
    assert found[2] == found[0]
    assert store.commits().count() == 2


def test_owned_key_documents_outlive_other_runs(spark, sf0001, scratch):
    """Scheduled runs on one state folder: tags, everything, tags again at a later snapshot."""
    landed = load_landed(spark, sf0001)
    store = StateStore(spark, scratch)
    snapshots = [str(r[0]) for r in landed.entity_pages.select("snapshot_id").distinct().orderBy("snapshot_id").collect()]
    owned = []
    for command, snapshot in (("tags", snapshots[0]), ("reconcile", snapshots[0]), ("tags", snapshots[-1])):
        try:
            main([command, "--landed", sf0001, "--state", scratch, "--snapshot", snapshot])
            ended_well = True
        except SystemExit as end:
            assert "not whole" in str(end.code)
            ended_well = False
        _, version = store.latest()
        docs = store.read(version, "manifest_docs")
        owned.append({tuple(r) for r in read_manifest_json(docs, landed.scopes).collect()})
        if command == "tags":
            assert ended_well == store.read(version, "failed_scopes").isEmpty()
            assert store.read(version, "statements").where("kind = 'manifest'").isEmpty()
            # an owned tag that is not wanted any more is unset, so it is owned no longer
            unset = store.read(version, "tag_plan").where("action = 'unset'").select("namespace", "name", "tag_key")
            assert not owned[-1] & {tuple(r) for r in unset.collect()}
    assert owned[0] and owned[1] == owned[0]
    untouched = {r.namespace for r in landed.manifest_docs.collect()} - {r.namespace for r in docs.collect()}
    assert not untouched
