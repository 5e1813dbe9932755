"""Gaps between the tags that governance demanded and those carried, and owned keys rebuilt from what it demanded."""

from __future__ import annotations

import pytest

from lakeward.jobs.history import tag_gaps
from lakeward.jobs.recover_keys import recover_owned_keys, recoverable_keys
from lakeward.jobs.state import StateStore
from lakeward.sources import catalog as C
from tests.builders import S, T0, LandedBuilder, entity, entity_body, topic

S2, S3, S4, S5 = (S + 900 * i for i in range(1, 5))
LAKE = "s3://lake/t"


def test_gaps_last_as_long_as_checks_find_them(spark, scratch):
    b = LandedBuilder(spark).table("cat", "ns_a", "late", LAKE).table("cat", "ns_a", "wrong", LAKE).tag("cat", "ns_a", "wrong", "owner", "x")
    for snapshot in (S, S2, S3, S5):  # the topic listing of the fourth snapshot never landed
        b.topics("lkc-a", [topic("late", LAKE), topic("wrong", LAKE)] + [topic("fresh", LAKE)] * (snapshot > S), snapshot)
        if snapshot < S3:
            b.failure("cat", "ns_a", "late", "set_tags", snapshot)
    b.failure("cat", "ns_a", "wrong", "set_tags", S).failure("cat", "ns_a", "wrong", "set_tags", S5)
    for snapshot, owner in ((S, "y"), (S3, "y"), (S4, "z"), (S5, "w")):
        named = [entity(f"reg-1:lkc-a:{name}", ["PII"]) for name in ("late", "fresh", "unregistered")]
        b.entities("reg-1", [*named, entity("reg-1:lkc-a:wrong", None, [("owner", owner)])], snapshot)
    b.entity_page("reg-1", 0, None, status=503, snapshot=S2)  # no check
    found = {tuple(r)[1:] for r in tag_gaps(b.build(), scratch).select("namespace", "name", "tag_key", "from_snapshot", "to_snapshot", "checks", "tag_value", "current_value").collect()}
    assert found == {
        ("late", "PII", S, S3, 1, "true", None),
        ("wrong", "owner", S, S3, 1, "y", "x"),
        ("wrong", "owner", S4, None, 2, "w", "y"),
    }


@pytest.fixture(scope="module")
def lost(spark):
    b = LandedBuilder(spark).scope("lkc-b", "reg-1", "cat", "ns_b")
    records = {"absent": None, "unread": "Table x does not have property: managed_tag_keys", "good": "", "other": "PII"}
    for name, record in records.items():
        b.table("cat", "ns_a", name, LAKE)
        for key, value in (("PII", "true"), ("owner", "ann"), ("team", "x")):
            b.tag("cat", "ns_a", name, key, value)
        if record is not None:
            b.owned("cat", "ns_a", name, record)
    b.table("cat", "ns_b", "kept", LAKE).tag("cat", "ns_b", "kept", "PII", "true").owned("cat", "ns_b", "kept", "")
    names = [f"reg-1:lkc-a:{name}" for name in records] + ["reg-1:lkc-b:kept"]
    b.entities("reg-1", [entity(n, ["PII"], [("owner", "ann"), ("team", "X")]) for n in names], S)
    b.entities("reg-1", [entity(n, ["PII"], [("owner", "bob")]) for n in names], S2)
    b.entity_page("reg-1", 0, entity_body([entity(n, None, [("team", "x")]) for n in names]) + "?", snapshot=S3)  # not readable
    b.rows["manifest_docs"].append(("ns_b", "cat/ns_b.json", T0, '{"kept": []}'))
    return b.build()


def test_lost_properties_are_rebuilt_and_good_ones_kept(spark, lost, scratch):
    found = {tuple(r) for r in recover_owned_keys(lost, scratch).select("name", "tag_key", "last_desired", "still_desired").collect()}
    assert found == {(name, key, when, last) for name in ("absent", "unread") for key, when, last in (("PII", S2, True), ("owner", S, False))}
    store = StateStore(spark, scratch)
    after = store.state_of(store.latest()[1], lost)
    owned = {(r.name, r.tag_key) for r in C.read_manifest_property(after.table_properties, after.catalog_tables, after.scopes).collect()}
    assert owned == {("absent", "PII"), ("absent", "owner"), ("unread", "PII"), ("unread", "owner"), ("other", "PII")}
    assert recoverable_keys(after).count() == 0


def test_lost_documents_are_rebuilt_for_all_tables(spark, lost, scratch):
    found = {(r.namespace, r.name, r.tag_key) for r in recover_owned_keys(lost, scratch, "document").collect()}
    assert found == {("ns_a", name, key) for name in ("absent", "unread", "good", "other") for key in ("PII", "owner")}
    store = StateStore(spark, scratch)
    after = store.state_of(store.latest()[1], lost)
    assert {(r.namespace, r.name, r.tag_key) for r in C.read_manifest_json(after.manifest_docs, after.scopes).collect()} == found
    assert recoverable_keys(after, "document").count() == 0
