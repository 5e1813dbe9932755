"""Registrations in catalogs that take Iceberg tables."""

from __future__ import annotations

from lakeward.jobs.state import StateStore
from lakeward.jobs.targets import reconcile_iceberg, reconcile_targets
from tests.builders import S, LandedBuilder, topic

OLD, NEW = "s3://lake/old", "s3://lake/new"
BOTH, ICE = ("ICEBERG", "DELTA"), ("ICEBERG",)


def test_iceberg_tables_are_refreshed_on_every_run(spark, scratch):
    b = LandedBuilder(spark)
    for name in ("moved", "same", "gone", "delta"):
        b.table("cat", "ns_a", name, OLD)
    b.table("cat", "ns_a", "held", OLD, "MANAGED")
    b.topics("lkc-a", [topic("fresh", NEW, formats=ICE), topic("both", NEW, formats=BOTH), topic("moved", NEW, formats=ICE), topic("same", OLD, formats=ICE),
                       topic("delta", OLD), topic("held", OLD, formats=ICE), topic("broken", OLD, formats=ICE), topic("hudi", OLD, formats=("HUDI",))])
    b.failure("cat", "ns_a", "broken", "create_table").failure("cat", "ns_a", "same", "refresh_table")
    landed, t = b.build(), "`cat`.`ns_a`."

    def create(name, kind, where):
        return f"CREATE TABLE IF NOT EXISTS {t}`{name}` USING {kind} LOCATION '{where}' COMMENT '{where}'"

    def refresh(name):
        return f"REFRESH TABLE {t}`{name}`"

    found = {r.name: (r.action, r.table_format, r.statements) for r in reconcile_iceberg(landed, scratch).collect()}
    assert found == {
        "fresh": ("add", "ICEBERG", [create("fresh", "ICEBERG", NEW), refresh("fresh")]),
        "broken": ("add", "ICEBERG", [create("broken", "ICEBERG", OLD), refresh("broken")]),
        "both": ("add", "DELTA", [create("both", "DELTA", NEW)]),
        "moved": ("update", "ICEBERG", [f"ALTER TABLE {t}`moved` SET LOCATION '{NEW}'", f"COMMENT ON TABLE {t}`moved` IS '{NEW}'", refresh("moved")]),
        "same": ("unchanged", "ICEBERG", [refresh("same")]),
        "gone": ("remove", None, [f"DROP TABLE IF EXISTS {t}`gone`"]),
    }
    store = StateStore(spark, scratch)
    version = store.latest()[1]
    outcomes = {r.name: (r.ran, r.succeeded) for r in store.read(version, "outcomes").filter("step = 'refresh_table'").collect()}
    assert outcomes == {"fresh": (True, True), "moved": (True, True), "same": (True, False), "broken": (False, False)}
    again = landed.replace(statement_failures=landed.statement_failures.limit(0))
    state = store.state_of(version, again)
    assert {r.name: r.statements for r in reconcile_iceberg(state, scratch).collect()} == {
        "broken": [create("broken", "ICEBERG", OLD), refresh("broken")], **{name: [refresh(name)] for name in ("fresh", "moved", "same")},
    }


def test_each_catalog_takes_its_own_format(spark, scratch):
    b = LandedBuilder(spark).table("cat", "ns_a", "both", OLD).table("lake_open", "ns_a", "stale", OLD)
    ice, both = topic("ice", OLD, formats=ICE), topic("both", NEW, formats=BOTH)
    b.topics("lkc-a", [ice, both, topic("returns", OLD)], S).topics("lkc-a", [topic("ice", NEW, formats=ICE), both], S + 900)
    b.topics("lkc-a", [topic("ice", NEW, formats=ICE), both, topic("returns", NEW), topic("any", OLD, formats=None)], S + 1800)
    b.failure("lake_open", "ns_a", "both", "create_table", S)
    assert {tuple(r) for r in reconcile_targets(b.build(), scratch).collect()} == {
        ("cat", "ns_a", "both", NEW, None), ("cat", "ns_a", "returns", NEW, S + 1800), ("cat", "ns_a", "any", OLD, S + 1800),
        ("lake_open", "ns_a", "ice", NEW, S), ("lake_open", "ns_a", "both", NEW, S + 900),
    }
