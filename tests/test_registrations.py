"""Declared columns that drift, and registrations handed over to the platform; all names are made up."""

from __future__ import annotations

from lakeward.jobs.hand_over import hand_over_registrations
from lakeward.jobs.state import StateStore
from lakeward.plans.snapshot import SnapshotPlan
from lakeward.sources.catalog import read_manifest_json
from tests.builders import S, LandedBuilder, topic


def test_changed_column_lists_re_create_the_table(spark):
    b = LandedBuilder(spark)
    for name in ("same", "wider", "moved", "both"):
        b.table("cat", "ns_a", name, "s3://lake/t" if name in ("same", "wider") else "s3://lake/old")
    b.topics("lkc-a", [topic(name) for name in ("same", "wider", "moved", "both")])
    b.entities("reg-1", [])
    schema = "namespace string, name string, columns array<struct<name: string, type: string, nullable: boolean>>"
    one, two = [("id", "BIGINT", True)], [("id", "BIGINT", True), ("at", "TIMESTAMP", False)]
    source = spark.createDataFrame([("ns_a", "same", one), ("ns_a", "wider", two), ("ns_a", "both", two[::-1])], schema)
    registered = spark.createDataFrame([("ns_a", "same", one), ("ns_a", "wider", one), ("ns_a", "both", two)], schema)
    p = SnapshotPlan(b.build(), S, source_columns=source, registered_columns=registered)
    found = {r.name: (r.drift, len(r.old_columns), r.statements) for r in p.drifted_tables().collect()}
    create = "CREATE TABLE IF NOT EXISTS `cat`.`ns_a`.`{}` ({}) USING DELTA LOCATION 's3://lake/t' COMMENT 's3://lake/t'"
    assert found == {
        "wider": ("columns", 1, ["DROP TABLE IF EXISTS `cat`.`ns_a`.`wider`", create.format("wider", "`id` BIGINT, `at` TIMESTAMP")]),
        "moved": ("location", 0, ["ALTER TABLE `cat`.`ns_a`.`moved` SET LOCATION 's3://lake/t'", "COMMENT ON TABLE `cat`.`ns_a`.`moved` IS 's3://lake/t'"]),
        "both": ("both", 2, ["DROP TABLE IF EXISTS `cat`.`ns_a`.`both`", create.format("both", "`at` TIMESTAMP, `id` BIGINT")]),
    }
    assert {r.name for r in p.plan.filter("action = 'update'").collect()} == {"wider", "moved", "both"}


def test_handed_over_tables_can_be_restored(spark, scratch):
    b = LandedBuilder(spark)
    b.table("cat", "ns_a", "t", "s3://lake/t").table("cat", "ns_a", "bare", "s3://lake/b").table("cat", "ns_a", "v", None, "VIEW")
    b.tag("cat", "ns_a", "t", "PII", "true").tag("cat", "ns_a", "t", "team", "it's")
    b.owned("cat", "ns_a", "t", "PII,gone")
    landed = b.build()
    found = {r.name: tuple(r)[2:] for r in hand_over_registrations(landed, scratch).collect()}
    assert found == {
        "t": ("DROP TABLE IF EXISTS `cat`.`ns_a`.`t`", "ALTER TABLE `cat`.`ns_a`.`t` SET TBLPROPERTIES ('tag.PII' = 'true', 'tag.team' = 'it''s')", ["PII", "gone"]),
        "bare": ("DROP TABLE IF EXISTS `cat`.`ns_a`.`bare`", None, []),
    }
    store = StateStore(spark, scratch)
    saved, dropped = sorted(store.commits().collect(), key=lambda c: c.committed_at)
    assert dropped.parent == saved.attempt
    assert {r.table_name for r in store.read(saved.attempt, "catalog_tables").collect()} == {"t", "bare", "v"}
    after = store.state_of(dropped.attempt, landed)
    assert [r.table_name for r in after.catalog_tables.collect()] == ["v"]
    assert after.table_tags.isEmpty()
    assert {(r.name, r.tag_key) for r in read_manifest_json(after.manifest_docs, landed.scopes).collect()} == {("t", "PII"), ("t", "gone")}
