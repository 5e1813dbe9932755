"""Run the rendered statements against a scratch Spark catalog and read the result back.

The lake tables are small Parquet folders written by the test, registered by
location in the session catalog; every name and value is made up.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lakeward.plans.snapshot import SnapshotPlan
from tests.builders import S, LandedBuilder, entity, topic

CATALOG = "spark_catalog"


def _lake_table(spark, root, name, rows):
    path = os.path.join(root, name)
    spark.createDataFrame(rows, "id long, v string").write.parquet(path)
    return "file:" + path


def _props(spark, table):
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def test_statements_round_trip_through_a_catalog(spark, scratch):
    a = _lake_table(spark, scratch, "alpha", [(1, "x")])
    b = _lake_table(spark, scratch, "beta", [(2, "y")])
    b2 = _lake_table(spark, scratch, "beta_moved", [(3, "z")])
    g = _lake_table(spark, scratch, "gamma", [(4, "w")])
    ns = "rt_ns"

    # First run: register alpha and beta, tag alpha.
    first = LandedBuilder(spark)
    first.rows["scopes"] = []
    first.scope("lkc-rt", "reg-rt", CATALOG, ns)
    first.topics("lkc-rt", [topic("alpha", a, formats=("PARQUET",)), topic("beta", b, formats=("PARQUET",)),
                            topic("gamma", g, formats=("PARQUET",))])
    first.entities("reg-rt", [entity("reg-rt:lkc-rt:alpha", ["PII"], [("owner", "team-a")])])
    p1 = SnapshotPlan(first.build(), S, schemes=("file:",), allowed_formats=("PARQUET",))
    for r in p1.run_ddl().orderBy("seq").collect():
        spark.sql(r.statement)

    assert spark.table(f"{CATALOG}.{ns}.alpha").count() == 1
    props = _props(spark, f"{CATALOG}.{ns}.alpha")
    assert props["tag.PII"] == "true" and props["tag.owner"] == "team-a"
    assert props["managed_tag_keys"] == "PII,owner"

    # Second run on the next state: beta moves, gamma goes, alpha loses a label.
    nxt = first.build().replace(
        catalog_tables=p1.next_catalog_tables(), table_tags=p1.next_table_tags(),
        table_properties=p1.next_table_properties(),
    )
    second = LandedBuilder(spark)
    second.rows["scopes"] = []
    second.scope("lkc-rt", "reg-rt", CATALOG, ns)
    second.topics("lkc-rt", [topic("alpha", a, formats=("PARQUET",)), topic("beta", b2, formats=("PARQUET",))])
    second.entities("reg-rt", [entity("reg-rt:lkc-rt:alpha", [], [("owner", "team-a")])])
    landed2 = second.build().replace(
        catalog_tables=nxt.catalog_tables, table_tags=nxt.table_tags, table_properties=nxt.table_properties
    )
    p2 = SnapshotPlan(landed2, S, schemes=("file:",), allowed_formats=("PARQUET",))
    kinds = [r.kind for r in p2.run_ddl().orderBy("seq").collect()]
    assert kinds == ["schema", "update", "update", "remove", "unset", "manifest"]
    for r in p2.run_ddl().orderBy("seq").collect():
        spark.sql(r.statement)

    assert [r.id for r in spark.table(f"{CATALOG}.{ns}.beta").collect()] == [3]
    assert not spark.catalog.tableExists(f"{CATALOG}.{ns}.gamma")
    assert spark.read.parquet(g).count() == 1  # the drop keeps the data files
    props = _props(spark, f"{CATALOG}.{ns}.alpha")
    assert "tag.PII" not in props and props["tag.owner"] == "team-a"
    assert props["managed_tag_keys"] == "owner"

    # A third plan on the state after the second run changes nothing.
    landed3 = landed2.replace(
        catalog_tables=p2.next_catalog_tables(), table_tags=p2.next_table_tags(),
        table_properties=p2.next_table_properties(),
    )
    p3 = SnapshotPlan(landed3, S, schemes=("file:",), allowed_formats=("PARQUET",))
    assert [r.kind for r in p3.run_ddl().collect()] == ["schema"]
    assert p3.plan.filter(F.col("action") != "unchanged").count() == 0
