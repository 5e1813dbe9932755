"""Runs in a row, and what their change logs tell about the past.

:func:`run_history` replays every whole snapshot on the state that the one before
left.  The reports read what those runs have committed: which statements ran, where
each table has been registered, which tags it has carried since when, and which it
lacked.  None of them plans a run again or loads a version in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.expressions import is_safe_name
from lakeward.jobs.reconcile import HISTORY, TAGS_HISTORY, commit_run, commit_tags, scope_counts
from lakeward.jobs.state import StateStore
from lakeward.operators import tags as T
from lakeward.plans.outcomes import all_outcomes
from lakeward.session import materialize
from lakeward.sources import catalog as C
from lakeward.sources import pages as G
from lakeward.sources.landed import Landed

COUNTS_SCHEMA = "cluster_id string, snapshot_id bigint, added bigint, updated bigint, removed bigint, tags_synced bigint"
OUTCOMES_SCHEMA = (
    "snapshot_id bigint, catalog_name string, namespace string, name string, step string, "
    "planned boolean, ran boolean, succeeded boolean, failures bigint"
)


def whole_topic_listings(landed: Landed) -> DataFrame:
    """(cluster_id, snapshot_id) of every whole topic listing of a scope."""
    listings = G.listing_status(G.counted_pages(landed.topic_pages, "topics"), "topics").filter("whole")
    return listings.select(F.col("source_id").alias("cluster_id"), "snapshot_id").join(landed.scopes.select("cluster_id"), "cluster_id", "left_semi")


def whole_tag_listings(landed: Landed) -> DataFrame:
    """(cluster_id, snapshot_id) of every whole governance listing, for each scope it covers."""
    listings = G.listing_status(G.counted_pages(landed.entity_pages, "entities"), "entities").filter("whole")
    return landed.scopes.select("cluster_id", F.col("registry_id").alias("source_id")).join(listings, "source_id").select("cluster_id", "snapshot_id")


def desired_history(landed: Landed) -> DataFrame:
    """The desired tags of every topic at every snapshot, whether its governance listing is whole or not."""
    return T.desired_tags(T.scope_entities(G.scan_entities(landed.entity_pages), landed.scopes))


def run_history(landed: Landed, state_dir: str, whole: DataFrame | None = None, **plan_options) -> dict[str, int]:
    """Replay every whole snapshot in ascending order; returns the committed versions with their snapshots.

    Scopes are independent, so each snapshot is reconciled for all scopes at
    once; a scope whose listing is not whole at that snapshot is left
    untouched, which is the same as skipping it.  Runs that an earlier call has
    committed in ``state_dir`` are not planned again.  ``plan_options`` are those of
    a :class:`~lakeward.plans.snapshot.SnapshotPlan`.
    """
    store = StateStore(landed.spark, state_dir)
    whole = whole_topic_listings(landed) if whole is None else whole
    state, versions = landed, {}
    for (snapshot,) in whole.select("snapshot_id").distinct().orderBy("snapshot_id").collect():
        version = commit_run(state, state_dir, snapshot, label=HISTORY, **plan_options)
        state = store.state_of(version, landed)
        versions[version] = snapshot
    return versions


def reconcile_history(landed: Landed, state_dir: str) -> DataFrame:
    """One row for each scope and snapshot applied by :func:`run_history`, with that run's counts for the scope."""
    store = StateStore(landed.spark, state_dir)
    whole = materialize(whole_topic_listings(landed))
    parts = [scope_counts(store.read(version, "summary"), landed.scopes, snapshot) for version, snapshot in run_history(landed, state_dir, whole).items()]
    if not parts:
        return landed.spark.createDataFrame([], COUNTS_SCHEMA)
    return reduce(DataFrame.unionByName, parts).join(whole, ["cluster_id", "snapshot_id"], "left_semi")


def statement_outcomes(landed: Landed, state_dir: str) -> DataFrame:
    """For every snapshot, table and step: whether it had work to do, ran and succeeded, and its known failures.

    Work left undone is planned but has not succeeded; a failure of a step that
    had nothing to do is not planned.
    """
    folders = [f"{version}/outcomes" for version in run_history(landed, state_dir)]
    committed = landed.spark.read.schema(OUTCOMES_SCHEMA).parquet(*folders) if folders else landed.spark.createDataFrame([], OUTCOMES_SCHEMA)
    return all_outcomes(committed, landed.statement_failures)


def stretches(first: DataFrame, later: DataFrame, key: list[str], value: str) -> DataFrame:
    """Since when and until when each ``key`` had each ``value``.

    ``first`` has the values before any run, ``later`` those that runs have left
    (``snapshot_id``; null if the key is gone).  Rows that repeat the value before
    them change nothing.  ``next_value`` is null if the key was gone afterwards or
    the stretch is still open, which a null ``to_snapshot`` tells.
    """
    events = first.select(*key, F.lit(None).cast("bigint").alias("snapshot_id"), value).unionByName(later.select(*key, "snapshot_id", value))
    order = Window.partitionBy(*key).orderBy(F.asc_nulls_first("snapshot_id"))  # a row for each run that touched the key
    changed = events.withColumn("before", F.lag(value).over(order)).filter(~F.col(value).eqNullSafe(F.col("before"))).drop("before")
    return changed.select(
        *key, F.col("snapshot_id").alias("from_snapshot"), value,
        F.lead("snapshot_id").over(order).alias("to_snapshot"), F.lead(value).over(order).alias("next_value"),
    ).filter(F.col(value).isNotNull())


def _in_scope(log: DataFrame, landed: Landed, catalog: str, schema: str) -> DataFrame:
    own = landed.scopes.select(F.col("catalog_name").alias(catalog), F.col("namespace").alias(schema))
    return log.join(own, [catalog, schema], "left_semi")


def _unless_gone(there: Column, value: str) -> Column:
    return F.when(~F.col("deleted") & there, F.coalesce(value, F.lit("")))


def location_stretches(landed: Landed, state_dir: str, versions: dict[str, int]) -> DataFrame:
    """The :func:`stretches` of each registered table's location."""
    first = C.scan_registered(landed.catalog_tables, landed.scopes).select("namespace", "name", "location")
    later = first.limit(0).withColumn("snapshot_id", F.lit(0).cast("bigint"))
    if versions:
        log = _in_scope(StateStore(landed.spark, state_dir).change_log(versions, "catalog_tables"), landed, "table_catalog", "table_schema")
        later = log.filter(is_safe_name("table_name")).select(
            F.col("table_schema").alias("namespace"), F.col("table_name").alias("name"), "snapshot_id",
            _unless_gone(F.col("table_type") == "EXTERNAL", "comment").alias("location"),
        )
    return stretches(first, later, ["namespace", "name"], "location")


def relocation_history(landed: Landed, state_dir: str) -> DataFrame:
    """Every location that each table was registered at, since and until which run, and whether it then moved or was dropped."""
    ended = F.when(F.col("to_snapshot").isNull(), F.lit(None)).when(F.col("next_value").isNull(), F.lit("dropped")).otherwise(F.lit("moved"))
    found = location_stretches(landed, state_dir, run_history(landed, state_dir))
    return found.select("namespace", "name", "from_snapshot", "location", "to_snapshot", ended.alias("ended_by"))


def _tags(landed: Landed, state_dir: str, versions: dict[str, int]) -> DataFrame:
    """The :func:`stretches` of each value of each registered table's tags."""
    first = C.scan_table_tags(landed.table_tags, landed.catalog_tables, landed.scopes)
    later = first.limit(0).withColumn("snapshot_id", F.lit(0).cast("bigint"))
    if versions:
        log = _in_scope(StateStore(landed.spark, state_dir).change_log(versions, "table_tags"), landed, "catalog_name", "schema_name")
        later = log.select(
            F.col("schema_name").alias("namespace"), F.col("table_name").alias("name"), F.col("tag_name").alias("tag_key"), "snapshot_id",
            _unless_gone(F.lit(True), "tag_value").alias("tag_value"),
        )
    return stretches(first, later, ["namespace", "name", "tag_key"], "tag_value")


def tag_history(landed: Landed, state_dir: str) -> DataFrame:
    """Every value that each tag of each registered table has had, since and until which run."""
    return _tags(landed, state_dir, run_history(landed, state_dir)).drop("next_value")


def tag_gaps(landed: Landed, state_dir: str) -> DataFrame:
    """When registered tables lacked a tag that governance demanded, or had it with another value.

    Every whole governance listing is a check of what the last run up to it had
    left.  One row for each table, key and stretch of checks in a row that found the
    gap, with the values demanded and carried at the last of them.  ``to_snapshot``
    is the first check without the gap, null if the latest one still has it.
    """
    versions = run_history(landed, state_dir)
    checks = whole_tag_listings(landed)
    order = Window.partitionBy("cluster_id").orderBy("snapshot_id")  # a row for each snapshot
    checks = checks.withColumn("number", F.row_number().over(order)).withColumn("next_check", F.lead("snapshot_id").over(order))
    demanded = desired_history(landed).join(checks, ["cluster_id", "snapshot_id"]).join(landed.scopes.select("cluster_id", "namespace"), "cluster_id")
    demanded = demanded.select("namespace", F.col("topic").alias("name"), "tag_key", "tag_value", "snapshot_id", "number", "next_check")

    def at_check(history: DataFrame, key: list[str], how: str) -> DataFrame:
        same = [F.col(f"d.{c}").eqNullSafe(F.col(f"h.{c}")) for c in key]
        since = F.col("h.from_snapshot").isNull() | (F.col("h.from_snapshot") <= F.col("d.snapshot_id"))
        until = F.col("h.to_snapshot").isNull() | (F.col("h.to_snapshot") > F.col("d.snapshot_id"))
        return demanded.alias("d").join(history.alias("h"), reduce(Column.__and__, [*same, since, until]), how)

    demanded = at_check(location_stretches(landed, state_dir, versions), ["namespace", "name"], "left_semi")
    carried = at_check(_tags(landed, state_dir, versions), ["namespace", "name", "tag_key"], "left").select("d.*", F.col("h.tag_value").alias("current_value"))
    key = ["namespace", "name", "tag_key"]
    gaps = carried.filter(~F.col("tag_value").eqNullSafe(F.col("current_value")))
    # checks in a row have numbers in a row, so their distance from the row's own number stays the same
    run = F.col("number") - F.row_number().over(Window.partitionBy(*key).orderBy("number"))
    return gaps.withColumn("run", run).groupBy(*key, "run").agg(
        F.min("snapshot_id").alias("from_snapshot"), F.max_by("next_check", "number").alias("to_snapshot"), F.count(F.lit(1)).alias("checks"),
        F.max_by("tag_value", "number").alias("tag_value"), F.max_by("current_value", "number").alias("current_value"),
    ).drop("run")


def reconcile_tags_history(landed: Landed, state_dir: str) -> DataFrame:
    """Run the tags-only sync at every governance snapshot in turn, each on what the one before left.

    One row for each scope and snapshot: whether governance was fetched whole, the
    tables reconciled, the tags set and removed, and the keys owned afterwards.
    Where the fetch failed, tags and owned keys stay as they were.
    """
    store = StateStore(landed.spark, state_dir)
    state, parts = landed, []
    for (snapshot,) in landed.entity_pages.select("snapshot_id").distinct().orderBy("snapshot_id").collect():
        version = commit_tags(state, state_dir, snapshot, label=TAGS_HISTORY)
        state = store.state_of(version, landed)
        per_scope = store.read(version, "report").groupBy("namespace").agg(
            F.count(F.lit(1)).alias("tables"), F.sum("tags_set").alias("tags_set"), F.sum("tags_removed").alias("tags_removed")
        )
        owned = store.read(version, "owned_counts")
        failed = store.read(version, "failed_scopes").select("namespace", F.lit(False).alias("fetched"))
        rows = landed.scopes.select("cluster_id", "namespace").join(failed, "namespace", "left").join(per_scope, "namespace", "left").join(owned, "namespace", "left")
        parts.append(rows.select(
            "cluster_id", F.lit(snapshot).cast("bigint").alias("snapshot_id"), F.coalesce("fetched", F.lit(True)).alias("fetched"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tables", "tags_set", "tags_removed", "owned_keys")],
        ))
    if not parts:
        return landed.spark.createDataFrame([], "cluster_id string, snapshot_id bigint, fetched boolean, tables bigint, tags_set bigint, tags_removed bigint, owned_keys bigint")
    return reduce(DataFrame.unionByName, parts)
