"""Taking back the last run of a short made-up history."""

from __future__ import annotations

from lakeward.jobs.history import run_history
from lakeward.jobs.roll_back import differences, roll_back_runs
from lakeward.jobs.state import StateStore
from tests.builders import S, LandedBuilder, entity, topic

OLD, NEW = "s3://lake/old", "s3://lake/new"


def test_the_last_run_is_taken_back(spark, scratch):
    b = LandedBuilder(spark)
    for name, where in (("moves", OLD), ("dropped", OLD), ("nowhere", "hdfs://lake/x"), ("retagged", OLD)):
        b.table("cat", "ns_a", name, where).tag("cat", "ns_a", name, "team", "it's")
    b.tag("cat", "ns_a", "retagged", "PII", "true").owned("cat", "ns_a", "retagged", "PII")
    b.topics("lkc-a", [topic("moves", NEW), topic("fresh", NEW), topic("retagged", OLD)], S + 900)
    b.entities("reg-1", [entity("reg-1:lkc-a:retagged", ["GDPR"]), entity("reg-1:lkc-a:fresh", ["GDPR"])], S + 900)
    landed = b.build()
    found = {r.name: tuple(r)[2:] for r in roll_back_runs(landed, scratch, S).collect()}
    t = "`cat`.`ns_a`."
    assert found == {
        "moves": ("relocate", NEW, OLD, [f"ALTER TABLE {t}`moves` SET LOCATION '{OLD}'", f"COMMENT ON TABLE {t}`moves` IS '{OLD}'"]),
        "fresh": ("drop", NEW, None, [f"DROP TABLE IF EXISTS {t}`fresh`"]),
        "dropped": ("restore", None, OLD, [
            f"CREATE TABLE IF NOT EXISTS {t}`dropped` USING DELTA LOCATION '{OLD}' COMMENT '{OLD}'", f"ALTER TABLE {t}`dropped` SET TBLPROPERTIES ('tag.team' = 'it''s')",
        ]),
        "nowhere": ("lost", None, "hdfs://lake/x", []),
        "retagged": ("retag", OLD, OLD, [
            f"ALTER TABLE {t}`retagged` SET TBLPROPERTIES ('tag.PII' = 'true')", f"ALTER TABLE {t}`retagged` UNSET TBLPROPERTIES IF EXISTS ('tag.GDPR')",
            f"ALTER TABLE {t}`retagged` SET TBLPROPERTIES ('managed_tag_keys' = 'PII')",
        ]),
    }
    store = StateStore(spark, scratch)
    after = store.state_of(store.latest()[1], landed)
    assert [(r.name, r.action) for r in differences(after, landed).collect()] == [("nowhere", "lost")]
    (version,) = run_history(landed, scratch)  # the version taken back can still be read
    assert {r.table_name for r in store.read(version, "catalog_tables").collect()} == {"moves", "fresh", "retagged"}
