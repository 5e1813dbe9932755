"""Small cases for listing completeness, screening, tags, the diff and the tag plan.

Inputs are tiny landed tables built in each test; every name is made up.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lakeward.operators import diff as D
from lakeward.plans import tagplan as P
from lakeward.plans.snapshot import SnapshotPlan
from tests.builders import S, T0, LandedBuilder, entity, entity_body, topic, topic_body


def plan_of(b: LandedBuilder, **kw) -> SnapshotPlan:
    return SnapshotPlan(b.build(), S, **kw)


def whole(p: SnapshotPlan):
    r = p.scope_status.filter(F.col("cluster_id") == "lkc-a").first()
    return r.topics_whole, r.tags_whole


# ------------------------------------------------------------ listings
def test_two_page_topic_listing_is_whole(spark):
    b = LandedBuilder(spark)
    b.topic_page("lkc-a", 0, topic_body([topic("a")], next_link="https://topics.invalid/p1"))
    b.topic_page("lkc-a", 1, topic_body([topic("b")]))
    b.entities("reg-1", [])
    assert whole(plan_of(b)) == (True, True)


def test_missing_last_page_or_truncated_body_is_not_whole(spark):
    b = LandedBuilder(spark)
    b.topic_page("lkc-a", 0, topic_body([topic("a")], next_link="https://topics.invalid/p1"))
    b.entities("reg-1", [])
    assert whole(plan_of(b))[0] is False
    b2 = LandedBuilder(spark)
    b2.topic_page("lkc-a", 0, topic_body([topic("a")])[:-5])  # truncated on purpose for the test
    b2.entities("reg-1", [])
    assert whole(plan_of(b2))[0] is False


def test_retried_page_counts_latest_attempt(spark):
    b = LandedBuilder(spark)
    b.topic_page("lkc-a", 0, '{"errors": [{"status": "429"}]}', status=429)
    b.topic_page("lkc-a", 0, topic_body([topic("a")]), at=T0.replace(second=9))
    b.entities("reg-1", [])
    assert whole(plan_of(b))[0] is True


def test_differing_attempts_tied_on_time_make_the_page_bad(spark):
    b = LandedBuilder(spark)
    b.topic_page("lkc-a", 0, topic_body([topic("a")]))
    b.topic_page("lkc-a", 0, topic_body([topic("b")]))
    b.entities("reg-1", [])
    assert whole(plan_of(b))[0] is False


def test_governance_listing_of_500_then_1_is_whole_and_full_last_page_is_not(spark):
    full = [entity(f"reg-1:lkc-a:t{i}", ["PII"]) for i in range(500)]
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("t0")])
    b.entity_page("reg-1", 0, entity_body(full))
    b.entity_page("reg-1", 1, entity_body([entity("reg-1:lkc-a:t500")]))
    p = plan_of(b)
    assert whole(p) == (True, True)
    assert p.desired.filter(F.col("topic") == "t500").count() == 0  # labelled with nothing
    b2 = LandedBuilder(spark)
    b2.topics("lkc-a", [topic("t0")])
    b2.entity_page("reg-1", 0, entity_body(full))
    assert whole(plan_of(b2))[1] is False


def test_a_field_of_another_type_leaves_the_rest_of_its_page(spark):
    items = [
        {**topic("odd"), "status": "RUNNING"}, {**topic("flat"), "spec": 7}, 5, None,
        {**topic("text"), "spec": {"display_name": "text", "table_formats": "DELTA", "storage": {"table_path": "s3://lake/x"}}}, topic("good"),
    ]
    b = LandedBuilder(spark)
    b.topic_page("lkc-a", 0, topic_body(items))
    p = plan_of(b)
    found = {r.pos: (r.name, r.location, r.phase, r.table_formats) for r in p.topics.collect()}
    assert found == {
        0: ("odd", "s3://lake/t", "", ["DELTA"]), 1: ("", None, "RUNNING", None), 2: ("", None, "", None), 3: ("", None, "", None),
        4: ("text", "s3://lake/x", "RUNNING", None), 5: ("good", "s3://lake/t", "RUNNING", ["DELTA"]),
    }
    assert whole(p) == (True, False)


@pytest.mark.parametrize("change", [lambda b: b + " xx", lambda b: b + b, lambda b: b + "}", lambda b: b[:-1], lambda b: f"[{b}]", lambda b: "null"])
def test_a_body_that_is_not_one_object_voids_its_listing(spark, change):
    b = LandedBuilder(spark)
    b.topic_page("lkc-a", 0, change(topic_body([topic("a")])))
    p = plan_of(b)
    assert whole(p) == (False, False)
    assert [r.reason for r in p.quarantine().collect()] == ["unparseable"]


def test_graphql_errors_void_the_governance_listing(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("t")])
    b.entity_page("reg-1", 0, json.dumps({"data": None, "errors": [{"message": "too complex"}]}))
    assert whole(plan_of(b))[1] is False


# ----------------------------------------------------------- screening
@pytest.mark.parametrize("item,reason,fmt", [
    (topic("t", formats=("ICEBERG",)), "unsupported_format", "ICEBERG"),
    (topic("t", formats=("ICEBERG", "DELTA")), None, "DELTA"),
    (topic("t", formats=()), None, "DELTA"),
    (topic("t", formats=None), None, "DELTA"),
    (topic("t", formats=("delta",)), None, "DELTA"),
    (topic("t", formats=("ICEBERG", "delta")), "unsupported_format", "ICEBERG"),
    (topic("t", formats=("Iceberg",)), "unsupported_format", "ICEBERG"),
    (topic("t", path=None), "no_location", "DELTA"),
    (topic("t", path=""), "no_location", "DELTA"),
    (topic("t", path="S3://b/p"), "bad_scheme", "DELTA"),
    (topic("t", path="hdfs://n/p"), "bad_scheme", "DELTA"),
    (topic("orders.v3"), "unsafe_name", "DELTA"),
    (topic("", phase="RUNNING"), "unsafe_name", "DELTA"),
    (topic("t", phase="PROVISIONING"), "not_running", "DELTA"),
    (topic("t", phase="running"), "not_running", "DELTA"),
    (topic("t", path=None, phase="FAILED"), "no_location", "DELTA"),
])
def test_screening_first_failing_rule(spark, item, reason, fmt):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [item])
    b.entities("reg-1", [])
    r = plan_of(b).screened.first()
    assert (r.skip_reason, r.table_format) == (reason, fmt)


def test_last_occurrence_wins_and_repeats_stay_in_screening(spark):
    b = LandedBuilder(spark)
    b.topic_page("lkc-a", 0, topic_body([topic("t", path="s3://old/t")], next_link="https://topics.invalid/p1"))
    b.topic_page("lkc-a", 1, topic_body([topic("t", path="s3://new/t")]))
    b.entities("reg-1", [])
    p = plan_of(b)
    assert p.screened.count() == 2
    assert [r.location for r in p.latest.collect()] == ["s3://new/t"]


# ---------------------------------------------------------------- diff
def test_add_update_remove_and_unchanged(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("orders", "s3://l/orders"), topic("customers", "s3://l/customers"),
                       topic("products", "s3://l/products/")])
    b.entities("reg-1", [])
    b.table("cat", "ns_a", "orders", "s3://l/orders")
    b.table("cat", "ns_a", "products", "s3://l/products")
    b.table("cat", "ns_a", "legacy", "s3://l/legacy")
    b.table("cat", "ns_a", "report", None, table_type="VIEW")
    b.table("other", "ns_a", "elsewhere", "s3://l/x")
    got = {r.name: r.action for r in D.diff_tables(plan_of(b).plan).collect()}
    assert got == {"orders": "unchanged", "customers": "add", "products": "update", "legacy": "remove"}


def test_empty_source_removes_registered_tables_but_an_incomplete_listing_removes_nothing(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [])
    b.entities("reg-1", [])
    b.table("cat", "ns_a", "orders", "s3://l/orders")
    assert [(r.name, r.action) for r in plan_of(b).plan.collect()] == [("orders", "remove")]
    b2 = LandedBuilder(spark)
    b2.topic_page("lkc-a", 0, topic_body([], next_link="https://topics.invalid/p1"))
    b2.entities("reg-1", [])
    b2.table("cat", "ns_a", "orders", "s3://l/orders")
    assert plan_of(b2).plan.count() == 0


def test_name_held_by_managed_table_is_a_conflict(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("orders")])
    b.entities("reg-1", [])
    b.table("cat", "ns_a", "orders", None, table_type="MANAGED")
    assert [r.action for r in plan_of(b).plan.collect()] == ["conflict"]


def test_names_compare_case_sensitively(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("Orders", "s3://l/o")])
    b.entities("reg-1", [])
    b.table("cat", "ns_a", "orders", "s3://l/o")
    got = {r.name: r.action for r in plan_of(b).plan.collect()}
    assert got == {"Orders": "add", "orders": "remove"}


# ---------------------------------------------------------------- tags
def test_label_and_attribute_precedence(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("t")])
    b.entities("reg-1", [
        entity("reg-1:lkc-a:t", ["a.b", "PII"], [("a-b", "x"), ("score", 98.5), ("ok", True), ("gone", None)]),
        entity("reg-1:lkc-b:t", ["Other"]),  # another cluster, same topic name
        entity("reg-1:lkc-a"),  # too few parts
    ])
    d = {(r.tag_key): (r.tag_value, r.sources) for r in plan_of(b).desired.collect()}
    assert d == {"a_b": ("x", 2), "PII": ("true", 1), "score": ("98.5", 1), "ok": ("True", 1)}


def test_last_entity_with_tags_replaces_the_whole_set(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("t")])
    b.entities("reg-1", [
        entity("reg-1:lkc-a:t", ["A"]), entity("reg-1:lkc-a:t", ["B"]), entity("reg-1:lkc-a:t", []),
        entity("reg-1:lkc-a:x:y", ["C"]),
    ])
    d = {(r.topic, r.tag_key) for r in plan_of(b).desired.collect()}
    assert d == {("t", "B"), ("x:y", "C")}


# (desired, current, owned) -> action, from the tag-plan truth table
@pytest.mark.parametrize("desired,current,owned,action", [
    ("v", None, False, "set_new"),
    ("v", None, True, "set_new"),
    ("v", "w", False, "set_changed"),
    ("v", "w", True, "set_changed"),
    ("v", "v", True, "in_sync"),
    (None, "w", False, "preserve"),
    (None, "w", True, "unset"),
    (None, None, True, None),
])
def test_tag_plan_truth_table(spark, desired, current, owned, action):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("t", "s3://l/t")])
    b.entities("reg-1", [entity("reg-1:lkc-a:t", [], [("k", desired)] if desired else [])])
    b.table("cat", "ns_a", "t", "s3://l/t")
    if current is not None:
        b.tag("cat", "ns_a", "t", "k", current)
    if owned:
        b.owned("cat", "ns_a", "t", "k")
    p = plan_of(b)
    got = [r.action for r in P.tag_plan(p.facts).collect()]
    assert got == ([action] if action else [])
    assert ("k" in {r.tag_key for r in P.next_manifest(p.facts).collect()}) == (desired is not None)


@pytest.mark.parametrize("set_fails,unset_fails,manifest,tags", [
    (False, False, {"A"}, {"A": "a"}),
    (False, True, {"A", "B"}, {"A": "a", "B": "b"}),
    (True, False, {"B", "C"}, {}),
    (True, True, {"B", "C"}, {"B": "b"}),
])
def test_manifest_transition_with_failures(spark, set_fails, unset_fails, manifest, tags):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("t", "s3://l/t")])
    b.entities("reg-1", [entity("reg-1:lkc-a:t", [], [("A", "a")])])
    b.table("cat", "ns_a", "t", "s3://l/t")
    b.tag("cat", "ns_a", "t", "B", "b")
    b.owned("cat", "ns_a", "t", "B,C")
    if set_fails:
        b.failure("cat", "ns_a", "t", "set_tags")
    if unset_fails:
        b.failure("cat", "ns_a", "t", "unset_tags")
    p = plan_of(b)
    assert {r.tag_key for r in P.next_manifest(p.facts).collect()} == manifest
    assert {r.tag_name: r.tag_value for r in p.next_table_tags().collect()} == tags
    summary = {r.namespace: r.tags_synced for r in p.run_summary().collect()}
    assert summary["ns_a"] == 2 and summary[None] == 2


def test_unreadable_governance_listing_changes_no_tags(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("t", "s3://l/t")])
    b.entity_page("reg-1", 0, '{"data": {"kafka_topic": [', status=200)  # a made-up truncated body
    b.table("cat", "ns_a", "t", "s3://l/t")
    b.tag("cat", "ns_a", "t", "B", "b")
    b.owned("cat", "ns_a", "t", "B")
    p = plan_of(b)
    assert P.tag_plan(p.facts).count() == 0
    assert {r.tag_key for r in P.next_manifest(p.facts).collect()} == {"B"}


# ----------------------------------------------------------- statements
def test_statement_text_and_order(spark):
    b = LandedBuilder(spark)
    b.topics("lkc-a", [topic("new_t", "s3://l/it's"), topic("moved", "s3://l/m2")])
    b.entities("reg-1", [entity("reg-1:lkc-a:moved", ["PII"], [("owner", "o'neil")])])
    b.table("cat", "ns_a", "moved", "s3://l/m1")
    b.table("cat", "ns_a", "old", "s3://l/old")
    b.tag("cat", "ns_a", "moved", "Legacy", "true")
    b.owned("cat", "ns_a", "moved", "Legacy")
    p = plan_of(b)
    got = [(r.seq, r.kind, r.statement) for r in p.run_ddl().orderBy("seq").collect()]
    assert got == [
        (1, "schema", "CREATE SCHEMA IF NOT EXISTS `cat`.`ns_a`"),
        (2, "add", "CREATE TABLE IF NOT EXISTS `cat`.`ns_a`.`new_t` USING DELTA LOCATION 's3://l/it''s' COMMENT 's3://l/it''s'"),
        (3, "update", "ALTER TABLE `cat`.`ns_a`.`moved` SET LOCATION 's3://l/m2'"),
        (4, "update", "COMMENT ON TABLE `cat`.`ns_a`.`moved` IS 's3://l/m2'"),
        (5, "remove", "DROP TABLE IF EXISTS `cat`.`ns_a`.`old`"),
        (6, "set", "ALTER TABLE `cat`.`ns_a`.`moved` SET TBLPROPERTIES ('tag.PII' = 'true', 'tag.owner' = 'o''neil')"),
        (7, "unset", "ALTER TABLE `cat`.`ns_a`.`moved` UNSET TBLPROPERTIES IF EXISTS ('tag.Legacy')"),
        (8, "manifest", "ALTER TABLE `cat`.`ns_a`.`moved` SET TBLPROPERTIES ('managed_tag_keys' = 'PII,owner')"),
    ]
