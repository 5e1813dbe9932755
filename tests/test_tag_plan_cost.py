"""What the tag plans cost: entities are read once, and tag facts are sorted once."""

from __future__ import annotations

from lakeward.operators.tags import desired_tags
from lakeward.plans.tagplan import build_tag_facts

ENTITY = ("snapshot_id bigint, cluster_id string, topic string, page_no int, pos int, labels array<string>, "
          "metadata array<struct<name: string, value_json: string>>")


def _plan(df, stage: str) -> str:
    return getattr(df._jdf.queryExecution(), stage)().toString()


def test_desired_tags_read_each_entity_once(spark):
    rows = [
        (1, "lkc-a", "t", 0, 0, ["old"], None),
        (1, "lkc-a", "t", 0, 1, ["a b", "PII"], [("a.b", '"x\\"y"'), ("gone", None)]),
        (1, "lkc-a", "t", 1, 0, ["?"], []),  # no valid key, so the entity before it counts
        (1, "lkc-a", "none", 0, 2, None, None),
    ]
    scoped = spark.sparkContext.parallelize(rows, 1).toDF(ENTITY)
    found = desired_tags(scoped)
    assert {tuple(r) for r in found.collect()} == {(1, "lkc-a", "t", "a_b", 'x"y', 2), (1, "lkc-a", "t", "PII", "true", 1)}
    assert _plan(found, "optimizedPlan").count("LogicalRDD") == 1


def test_tag_facts_are_sorted_once(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    key, value = "namespace string, name string", "tag_key string, tag_value string"
    facts = build_tag_facts(
        tables=table([("n", "t", "unchanged", True), ("n", "new", "add", True)], f"{key}, action string, in_scope boolean"),
        registered=table([("n", "t")], key),
        desired=table([("n", "t", "a", "1"), ("n", "new", "a", "1")], f"{key}, {value}"),
        current=table([("n", "t", "a", "0"), ("n", "t", "b", "2"), ("n", "new", "b", "2")], f"{key}, {value}"),
        owned=table([("n", "t", "b")], f"{key}, tag_key string"),
        failures=table([("n", "t", "unset_tags")], f"{key}, step string"),
    )
    found = {(r.name, r.tag_key, r.action, r.old_value, r.next_owned) for r in facts.collect()}
    assert found == {("t", "a", "set_changed", "0", True), ("t", "b", "unset", "2", True), ("new", "a", "set_new", None, True)}
    assert _plan(facts, "executedPlan").split("Initial Plan")[-1].count("Sort [") == 1
