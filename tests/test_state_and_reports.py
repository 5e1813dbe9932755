"""Next state under failed statements, reports, audits and the manifest document forms.

Inputs are tiny landed tables built in each test; every name is made up.
"""

from __future__ import annotations

import json

from lakeward import queries as q
from lakeward.jobs.reconcile import TagsOnlyPlan
from lakeward.operators import screening as S
from lakeward.plans import apply as A
from lakeward.plans import reports as R
from lakeward.plans import tagplan as P
from lakeward.plans.snapshot import SnapshotPlan
from lakeward.sources import catalog as C
from lakeward.sources import pages as G
from lakeward.sources.landed import TABLE_SCHEMAS, load_landed
from tests.builders import S as SNAP
from tests.builders import T0, LandedBuilder, entity, topic, topic_body


def _three_way(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("new_t", "s3://l/new"), topic("moved", "s3://l/m2")])
    b.entities("reg-1", [entity("reg-1:lkc-a:new_t", ["PII"]), entity("reg-1:lkc-a:moved", ["PII"])])
    b.table("cat", "ns_a", "moved", "s3://l/m1")
    b.table("cat", "ns_a", "old", "s3://l/old")
    b.tag("cat", "ns_a", "old", "PII", "true")
    b.owned("cat", "ns_a", "old", "PII")
    return b


def test_failed_table_statements_are_not_applied(spark):
    b = _three_way(spark)
    b.failure("cat", "ns_a", "new_t", "create_table")
    b.failure("cat", "ns_a", "moved", "create_table")
    b.failure("cat", "ns_a", "old", "drop_table")
    b.failure("cat", "ns_a", "old", "drop_table")  # repeated row
    p = SnapshotPlan(b.build(), SNAP)
    nxt = {r.table_name: r.comment for r in p.next_catalog_tables().collect()}
    assert nxt == {"moved": "s3://l/m1", "old": "s3://l/old"}
    tags = {(r.table_name, r.tag_name) for r in p.next_table_tags().collect()}
    assert ("new_t", "PII") not in tags  # an add whose create failed gets no tags
    assert ("old", "PII") in tags  # the drop failed, so the table keeps its tags
    eff = {(r.name, r.step): r.failures for r in R.effective_failures(
        b.build().statement_failures, p.scopes, SNAP, p.plan, p.summary).collect()}
    assert eff == {("new_t", "create_table"): 1, ("moved", "create_table"): 1, ("old", "drop_table"): 1}


def test_applied_plan_and_orphans(spark):
    b = _three_way(spark)
    b.tag("cat", "ns_a", "dropped_long_ago", "team", "x")
    p = SnapshotPlan(b.build(), SNAP)
    nxt = {r.table_name: (r.table_type, r.comment) for r in p.next_catalog_tables().collect()}
    assert nxt == {"new_t": ("EXTERNAL", "s3://l/new"), "moved": ("EXTERNAL", "s3://l/m2")}
    landed = b.build()
    orphans = {(r.kind, r.table_name, r.key, r.reason) for r in R.orphaned_state(
        landed.table_tags, landed.table_properties, landed.catalog_tables, p.scopes, p.plan).collect()}
    assert orphans == {
        ("tag", "dropped_long_ago", "team", "missing"),
        ("tag", "old", "PII", "removed"),
        ("manifest", "old", None, "removed"),
    }


def test_tag_report_text(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("a", "s3://l/a"), topic("b", "s3://l/b"), topic("c", "s3://l/c")])
    b.entities("reg-1", [entity("reg-1:lkc-a:a", ["Z", "M"], [("k", 1)]), entity("reg-1:lkc-a:b", ["PII"])])
    for t in ("a", "b", "c"):
        b.table("cat", "ns_a", t, f"s3://l/{t}")
    b.tag("cat", "ns_a", "b", "PII", "true")
    b.tag("cat", "ns_a", "c", "Old", "x")
    b.owned("cat", "ns_a", "b", "PII")
    b.owned("cat", "ns_a", "c", "Old")
    got = {r.name: (r.tags_text, r.tags_set, r.tags_removed, r.up_to_date, r.status)
           for r in SnapshotPlan(b.build(), SNAP).tag_report().collect()}
    assert got == {
        "a": ("M=true, Z=true, k=1", 3, 0, False, "3 added/updated"),
        "b": ("PII=true", 0, 0, True, "tags up to date"),
        "c": ("(no tags)", 0, 1, False, "1 removed"),
    }


def test_name_collisions_after_lower_casing(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("Orders_EU", "s3://l/o")])
    b.entities("reg-1", [])
    b.table("cat", "ns_a", "orders_eu", "s3://l/o2")
    b.table("cat", "ns_a", "orders-eu", "s3://l/o3")
    p = SnapshotPlan(b.build(), SNAP)
    rows = S.catalog_name_collisions(p.latest, p.registered).collect()
    assert [(r.mapped_name, r.originals, r["count"]) for r in rows] == [
        ("orders_eu", ["ns_a.Orders_EU", "ns_a.orders-eu", "ns_a.orders_eu"], 3)
    ]


def test_landing_audit_counts(spark):
    b = LandedBuilder(spark)
    late = T0.replace(minute=20)
    b.topic_page("lkc-a", 0, '{"errors": [{"status": "503"}]}', status=503)
    b.topic_page("lkc-a", 0, topic_body([topic("a")], next_link="https://topics.invalid/p1"), at=T0.replace(second=9))
    b.topic_page("lkc-a", 0, topic_body([topic("a")], next_link="https://topics.invalid/p1"), at=T0.replace(second=9))
    b.topic_page("lkc-a", 2, topic_body([topic("c")])[:-3], at=late)  # truncated on purpose for the test
    b.rows["landing_marks"] += [(SNAP, "topics", "lkc-a", 3, late), (SNAP, "entities", "reg-9", 1, late)]
    landed = b.build()
    got = {(r.source_kind, r.source_id): tuple(r)[3:] for r in G.landing_audit(
        landed.topic_pages, landed.entity_pages, landed.landing_marks).collect()}
    assert got[("topics", "lkc-a")] == (4, 2, 1, 1, 1, 1, True, 1, 3, False)
    assert got[("entities", "reg-9")] == (0, 0, 0, 0, 0, 0, False, 1, 1, False)


def test_manifest_documents_round_trip(spark, sf0001):
    """Reading back the converted documents gives exactly the property-form owned keys."""
    docs = q.convert_manifest(spark, sf0001)
    rows = [(r.namespace, f"/docs/{r.namespace}.json", T0, r.content) for r in docs.collect()]
    real = load_landed(spark, sf0001)
    doc_df = spark.createDataFrame(rows, "namespace string, doc_path string, modified_at timestamp, content string")
    back = {tuple(r) for r in C.read_manifest_json(doc_df, real.scopes).collect()}
    want = {tuple(r) for r in C.read_manifest_property(real.table_properties, real.catalog_tables, real.scopes).collect()}
    assert back == want


def test_tags_only_run_rewrites_changed_documents(spark):
    b = LandedBuilder(spark)
    b.entities("reg-1", [entity("reg-1:lkc-a:t", ["PII"])])
    b.table("cat", "ns_a", "t", "s3://l/t")
    b.table("cat", "ns_a", "u", "s3://l/u")
    b.tag("cat", "ns_a", "u", "Old", "x")
    doc = {"t": [], "u": ["Old"], "gone": ["X"], "odd": "not-a-list"}
    b.rows["manifest_docs"].append(("ns_a", "/docs/ns_a.json", T0, json.dumps(doc)))
    b.rows["manifest_docs"].append(("ns_a", "/docs/ns_a.json", T0.replace(year=2025), json.dumps({"t": ["Y"]})))
    p = TagsOnlyPlan(b.build(), SNAP)
    assert {(r.name, r.status) for r in p.tag_report().collect()} == {("t", "1 added/updated"), ("u", "1 removed")}
    (row,) = p.manifest_docs().collect()
    assert json.loads(row.content) == {"t": ["PII"], "u": [], "gone": ["X"], "odd": "not-a-list"}
    assert {(r.table_name, r.tag_name) for r in p.next_table_tags().collect()} == {("t", "PII")}


def test_write_manifest_skips_equal_sets(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("t", "s3://l/t"), topic("v", "s3://l/v")])
    b.entities("reg-1", [entity("reg-1:lkc-a:t", ["A", "B"]), entity("reg-1:lkc-a:v", ["A"])])
    b.table("cat", "ns_a", "t", "s3://l/t")
    b.table("cat", "ns_a", "v", "s3://l/v")
    b.owned("cat", "ns_a", "t", "B,,A,B")  # malformed but equal as a set
    b.owned("cat", "ns_a", "v", " A")  # ' A' is a key of its own
    p = SnapshotPlan(b.build(), SNAP)
    assert {(r.name, r.property_value) for r in A.write_manifest(p.summary, p.scopes).collect()} == {("v", "A")}
    assert {r.tag_key for r in P.stale_manifest_keys(p.facts).collect()} == {" A"}


def test_state_tables_never_pass_through_the_driver(spark, scratch, capsys):
    built = _three_way(spark).build()
    for name in TABLE_SCHEMAS:  # the planner knows the size of files
        getattr(built, name).write.parquet(f"{scratch}/{name}.parquet")
    landed = load_landed(spark, scratch)
    gone = spark.sql(
        "SELECT 'cat' catalog_name, 'ns' namespace, string(id) name, if(id = 1, 'update', 'remove') action, 's3://l/new' location, 'DELTA' table_format FROM range(3)"
    )
    for name, log in A.removal_changes(landed, gone).items():
        A.merge_changes(getattr(landed, name), log, A.STATE_KEYS[name]).explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
