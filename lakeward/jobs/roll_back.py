"""Takes back the latest runs: registrations, tags and owned keys return to what an earlier run left.

Nothing is deleted.  The state to return to is read from its own version, and what
differs from the present one is committed as a new version on top of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import has_allowed_scheme
from lakeward.jobs.history import run_history
from lakeward.jobs.state import StateStore
from lakeward.plans import apply as A
from lakeward.plans import ddl as K
from lakeward.session import materialize
from lakeward.sources import catalog as C
from lakeward.sources.landed import Landed

ROLLED_BACK = "roll-back"
TABLE = ["catalog_name", "namespace", "name"]


def _tables(state: Landed, side: str) -> DataFrame:
    """Each registered table with all that a roll-back restores, as a struct named ``side``."""
    formats = state.catalog_tables.select(
        F.col("table_catalog").alias("catalog_name"), F.col("table_schema").alias("namespace"), F.col("table_name").alias("name"),
        F.coalesce("data_source_format", F.lit("DELTA")).alias("table_format"),
    )
    tags = C.scan_table_tags(state.table_tags, state.catalog_tables, state.scopes).groupBy("namespace", "name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("tag_key").alias("key"), F.col("tag_value").alias("value")))).alias("tags")
    )
    owned = C.read_manifest_property(state.table_properties, state.catalog_tables, state.scopes).groupBy("namespace", "name").agg(
        F.array_sort(F.collect_list("tag_key")).alias("owned")
    )
    rows = C.scan_registered(state.catalog_tables, state.scopes).join(formats, TABLE)
    rows = rows.join(tags, ["namespace", "name"], "left").join(owned, ["namespace", "name"], "left")
    none = F.array().cast("array<struct<key: string, value: string>>"), F.array().cast("array<string>")
    facts = F.struct("location", "table_format", F.coalesce("tags", none[0]).alias("tags"), F.coalesce("owned", none[1]).alias("owned"))
    return rows.select(*TABLE, facts.alias(side))


def differences(now: Landed, goal: Landed) -> DataFrame:
    """Tables whose registration, tags or owned keys differ, with the action that returns them to ``goal``."""
    both = _tables(now, "now").join(_tables(goal, "goal"), TABLE, "full")
    moved = F.col("now.location") != F.col("goal.location")
    changed = (F.col("now.tags") != F.col("goal.tags")) | (F.col("now.owned") != F.col("goal.owned"))
    action = (
        F.when(F.col("goal").isNull(), F.lit("drop"))
        .when((F.col("now").isNull() | moved) & ~has_allowed_scheme("goal.location"), F.lit("lost"))
        .when(F.col("now").isNull(), F.lit("restore"))
        .when(moved, F.lit("relocate"))
        .when(changed, F.lit("retag"))
    )
    return both.withColumn("action", action).filter(F.col("action").isNotNull())


def statements(found: DataFrame, scopes: DataFrame) -> DataFrame:
    """Each table's own statements and then its tags', in order: namespace, name, statements."""
    kept = found.filter(F.col("action") != "lost")
    action = F.col("action")
    plan = kept.filter(action != "retag").select(
        "namespace", "name", F.when(action == "restore", F.lit("add")).when(action == "relocate", F.lit("update")).otherwise(F.lit("remove")).alias("action"),
        F.lit("location").alias("drift"), F.col("goal.location").alias("location"), F.col("goal.table_format").alias("table_format"),
        F.lit(None).cast("array<struct<name: string, type: string, nullable: boolean>>").alias("columns"),
    )
    own = K.table_statements(plan, scopes).filter("kind <> 'schema'").select("namespace", "name", F.col("step").alias("place"), "statement")
    before = F.coalesce("now.tags", F.array().cast("array<struct<key: string, value: string>>"))
    owned_before = F.coalesce("now.owned", F.array().cast("array<string>"))
    summary = kept.filter(action != "drop").select(
        "namespace", "name", F.lit(True).alias("in_scope"), F.array_except("goal.tags", before).alias("sets"),
        F.array_except(F.transform(before, lambda t: t["key"]), F.transform("goal.tags", lambda t: t["key"])).alias("unsets"),
        F.col("goal.owned").alias("owned_after"), (owned_before != F.col("goal.owned")).alias("owned_changed"),
    )
    tags = K.tag_statements(summary, scopes).select("namespace", "name", (F.col("kind_order") + 10).alias("place"), "statement")
    return own.unionByName(tags).groupBy("namespace", "name").agg(F.array_sort(F.collect_list(F.struct("place", "statement")))["statement"].alias("statements"))


def _log(now: DataFrame, goal: DataFrame, tables: DataFrame, key: list[str]) -> DataFrame:
    """Change log that gives the rows of ``tables`` in ``now`` the values they have in ``goal``."""
    own = tables.toDF(*key[:3])
    new, old = (table.join(own, key[:3], "left_semi").select(*table.columns) for table in (goal, now))
    gone = old.join(new.select(*key), key, "left_anti").select(*now.columns).withColumn("deleted", F.lit(True))
    return new.exceptAll(old).withColumn("deleted", F.lit(False)).unionByName(gone)


def roll_back_runs(landed: Landed, state_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Return every table to what the last run up to ``snapshot_id`` left, by default the last but one snapshot's.

    One row for each table that differs, with the statements that return it.
    Tables that would have to go back to a location that is not allowed are
    reported as ``lost`` and stay as they are.
    """
    store, versions = StateStore(landed.spark, state_dir), run_history(landed, state_dir)
    if snapshot_id is None:
        latest = landed.topic_pages.select("snapshot_id").distinct().orderBy(F.desc("snapshot_id")).limit(2).collect()
        snapshot_id = latest[-1][0] if latest else 0
    earlier = [version for version, snapshot in versions.items() if snapshot <= snapshot_id]
    now, goal = (store.state_of(chain[-1], landed) if chain else landed for chain in (list(versions), earlier))
    found = materialize(differences(now, goal))
    report = found.join(statements(found, landed.scopes), ["namespace", "name"], "left").select(
        "namespace", "name", "action", F.col("now.location").alias("old_location"), F.col("goal.location").alias("location"),
        F.coalesce("statements", F.array().cast("array<string>")).alias("statements"),
    )
    tables = found.filter("action <> 'lost'").select(*TABLE)
    changes = {name: _log(getattr(now, name), getattr(goal, name), tables, A.STATE_KEYS[name]) for name in ("catalog_tables", "table_tags", "table_properties")}
    return store.read(store.write(snapshot_id, ROLLED_BACK, {"report": report}, None, now, changes), "report")
