"""Run reports: summaries per scope, per-table tag reports, review and audit views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.diff import TABLE_DIFF_SQL
from lakeward.operators.screening import SCREENED_TOPICS_SQL
from lakeward.operators.tags import DESIRED_TAGS_CTE_SQL
from lakeward.plans.tagplan import (
    CHANGE_ACTIONS,
    NEXT_MANIFEST_CTE_SQL,
    SET_ACTIONS,
    TAG_PLAN_CTE_SQL,
    WRITTEN_MANIFEST_CTE_SQL,
)
from lakeward.sources.catalog import MANIFEST_PROPERTY
from lakeward.sources.pages import COUNTED_PAGES_SQL

NO_TAGS = "(no tags)"
UP_TO_DATE = "tags up to date"


def run_summary(plan: DataFrame, facts: DataFrame | None, scopes: DataFrame) -> DataFrame:
    """Per scope and overall (namespace null): added, updated, removed, tags_synced, total_changes.

    ``tags_synced`` counts planned tag changes even if a write later fails and
    is left out of ``total_changes``; it is 0 when ``facts`` is None (tag sync
    off).  Every scope gets a row, zeros where nothing was planned.
    """
    t = plan.groupBy("namespace").agg(
        F.count_if(F.col("action") == "add").alias("added"),
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "remove").alias("removed"),
    )
    per_scope = scopes.select("namespace").join(t, "namespace", "left")
    if facts is not None:
        g = facts.filter(F.col("action").isin(*CHANGE_ACTIONS)).groupBy("namespace").agg(
            F.count(F.lit(1)).alias("tags_synced")
        )
        per_scope = per_scope.join(g, "namespace", "left")
    else:
        per_scope = per_scope.withColumn("tags_synced", F.lit(0))
    cols = ["added", "updated", "removed", "tags_synced"]
    per_scope = per_scope.select(
        "namespace", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    overall = per_scope.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols]).select(
        F.lit(None).cast("string").alias("namespace"), *cols
    )
    both = per_scope.unionByName(overall)
    return both.withColumn("total_changes", (F.col("added") + F.col("updated") + F.col("removed")).cast("bigint"))


def tag_report(scoped_tables: DataFrame, summary: DataFrame) -> DataFrame:
    """Per table in tag scope: desired tags as text, tags set and removed, and a status line."""
    s = summary.select(
        "namespace", "name",
        F.array_join(F.transform("desired_tags", lambda e: F.concat(e["key"], F.lit("="), e["value"])), ", ").alias("text"),
        F.size("sets").cast("bigint").alias("tags_set"),
        F.size("unsets").cast("bigint").alias("tags_removed"),
    )
    r = scoped_tables.select("namespace", "name").join(s, ["namespace", "name"], "left")
    tags_set = F.coalesce(F.col("tags_set"), F.lit(0)).cast("bigint")
    tags_removed = F.coalesce(F.col("tags_removed"), F.lit(0)).cast("bigint")
    up = (tags_set == 0) & (tags_removed == 0)
    status = F.when(up, F.lit(UP_TO_DATE)).otherwise(F.concat_ws(
        ", ",
        F.when(tags_set > 0, F.concat(tags_set.cast("string"), F.lit(" added/updated"))),
        F.when(tags_removed > 0, F.concat(tags_removed.cast("string"), F.lit(" removed"))),
    ))
    text = F.when(F.coalesce(F.col("text"), F.lit("")) == "", F.lit(NO_TAGS)).otherwise(F.col("text"))
    return r.select(
        "namespace", "name", text.alias("tags_text"), tags_set.alias("tags_set"),
        tags_removed.alias("tags_removed"), up.alias("up_to_date"), status.alias("status"),
    )


def plan_review(plan: DataFrame, summary: DataFrame, run_ddl: DataFrame) -> DataFrame:
    """One row per table the run changes: its action, tag changes, owned keys and statement count."""
    empty = F.array().cast("array<string>")
    p = plan.select("namespace", "name", "action")
    s = summary.select(
        "namespace", "name",
        F.size("sets").alias("tags_set"), F.size("unsets").alias("tags_unset"),
        "owned_before", "owned_after", "owned_changed",
    )
    n = run_ddl.filter(F.col("name").isNotNull()).groupBy("namespace", "name").agg(
        F.count(F.lit(1)).alias("statements")
    )
    j = p.join(s, ["namespace", "name"], "full").join(n, ["namespace", "name"], "left")
    changed = (
        F.coalesce(F.col("action") != "unchanged", F.lit(False))
        | (F.coalesce(F.col("tags_set"), F.lit(0)) > 0)
        | (F.coalesce(F.col("tags_unset"), F.lit(0)) > 0)
        | F.coalesce(F.col("owned_changed"), F.lit(False))
    )
    return j.filter(changed).select(
        "namespace", "name", "action",
        F.coalesce(F.col("tags_set"), F.lit(0)).cast("bigint").alias("tags_set"),
        F.coalesce(F.col("tags_unset"), F.lit(0)).cast("bigint").alias("tags_unset"),
        F.coalesce(F.col("owned_before"), empty).alias("owned_before"),
        F.coalesce(F.col("owned_after"), empty).alias("owned_after"),
        F.coalesce(F.col("statements"), F.lit(0)).cast("bigint").alias("statements"),
    )


def effective_failures(statement_failures: DataFrame, scopes: DataFrame, snapshot_id: int,
                       plan: DataFrame, summary: DataFrame) -> DataFrame:
    """Failed statements of the snapshot whose step had work to do, one row per table and step."""
    sc = scopes.select("catalog_name", "namespace")
    f = statement_failures.filter(F.col("snapshot_id") == F.lit(snapshot_id)).withColumn(
        "row", F.struct(*statement_failures.columns)
    )
    f = f.join(sc, (f["catalog_name"] == sc["catalog_name"]) & (f["schema_name"] == sc["namespace"]))
    latest_first = F.struct(F.negative(F.unix_micros("failed_at")).alias("t"), F.col("error_class").alias("e"))
    g = f.groupBy("namespace", F.col("table_name").alias("name"), "step").agg(
        F.count_distinct("row").alias("failures"),
        F.min(latest_first)["e"].alias("error_class"),
    )
    work = plan.select("namespace", "name", "action").join(
        summary.select("namespace", "name", "sets", "unsets", "owned_changed", "in_scope"),
        ["namespace", "name"], "full",
    )
    todo = F.explode(F.filter(F.array(
        F.when(F.col("action").isin("add", "update"), F.lit("create_table")),
        F.when(F.col("action") == "remove", F.lit("drop_table")),
        F.when(F.coalesce(F.size("sets"), F.lit(0)) > 0, F.lit("set_tags")),
        F.when(F.coalesce(F.size("unsets"), F.lit(0)) > 0, F.lit("unset_tags")),
        F.when(F.coalesce(F.col("in_scope") & F.col("owned_changed"), F.lit(False)), F.lit("set_manifest")),
    ), lambda x: x.isNotNull()))
    steps = work.select("namespace", "name", todo.alias("step"))
    return g.join(steps, ["namespace", "name", "step"], "left_semi").select(
        "namespace", "name", "step", F.col("failures").cast("bigint").alias("failures"), "error_class"
    )


def orphaned_state(table_tags: DataFrame, table_properties: DataFrame, catalog_tables: DataFrame,
                   scopes: DataFrame, plan: DataFrame) -> DataFrame:
    """Tags and owned-key properties of tables that are gone or that the plan removes."""
    sc = scopes.select("catalog_name", "namespace")
    key = ["catalog_name", "schema_name", "table_name"]

    def in_scope(df, cat, sch):
        return df.join(sc, (df[cat] == sc["catalog_name"]) & (df[sch] == sc["namespace"]), "left_semi")

    tags = in_scope(table_tags, "catalog_name", "schema_name").select(
        *key, F.lit("tag").alias("kind"), F.col("tag_name").alias("key"), F.lit(1).alias("state")
    )
    props = in_scope(table_properties.filter(F.col("property_key") == MANIFEST_PROPERTY), "catalog_name", "schema_name").select(
        *key, F.lit("manifest").alias("kind"), F.lit(None).cast("string").alias("key"), F.lit(1).alias("state")
    )
    exists = in_scope(catalog_tables, "table_catalog", "table_schema").select(
        F.col("table_catalog").alias("catalog_name"), F.col("table_schema").alias("schema_name"), "table_name",
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("key"), F.lit(2).alias("state"),
    )
    removed = plan.filter(F.col("action") == "remove").join(sc, "namespace").select(
        "catalog_name", F.col("namespace").alias("schema_name"), F.col("name").alias("table_name"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("key"), F.lit(3).alias("state"),
    )
    u = tags.unionByName(props).unionByName(exists).unionByName(removed)
    w = Window.partitionBy(*key)
    flagged = u.select(
        "*",
        F.max(F.col("state") == 2).over(w).alias("exists"),
        F.max(F.col("state") == 3).over(w).alias("removed"),
    ).filter(F.col("state") == 1)
    reason = F.when(~F.col("exists"), F.lit("missing")).when(F.col("removed"), F.lit("removed"))
    return flagged.select("kind", *key, "key", reason.alias("reason")).filter(F.col("reason").isNotNull())


def tag_key_usage(current: DataFrame, owned: DataFrame, attached: DataFrame) -> DataFrame:
    """Per namespace and tag key: tables carrying, owning and desiring it, and its distinct current values."""
    c = current.select("namespace", "name", "tag_key", F.col("tag_value").alias("value"), F.lit("C").alias("k"))
    o = owned.select("namespace", "name", "tag_key", F.lit(None).cast("string").alias("value"), F.lit("O").alias("k"))
    d = attached.select("namespace", "name", F.explode("tags").alias("t")).select(
        "namespace", "name", F.col("t.key").alias("tag_key"), F.lit(None).cast("string").alias("value"), F.lit("D").alias("k")
    )
    u = c.unionByName(o).unionByName(d)
    return u.groupBy("namespace", "tag_key").agg(
        F.count_if(F.col("k") == "C").cast("bigint").alias("current_tables"),
        F.count_if(F.col("k") == "O").cast("bigint").alias("owned_tables"),
        F.count_if(F.col("k") == "D").cast("bigint").alias("desired_tables"),
        F.count_distinct(F.when(F.col("k") == "C", F.col("value"))).cast("bigint").alias("current_values"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the tag key profile of the latest topic
# snapshot: current tags of registered tables, owned keys from the table
# property and desired keys of eligible tables.
TAG_KEY_USAGE_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + """,
usage AS (
  SELECT namespace, name, tag_key, tag_value, 'C' AS k FROM current_t
  UNION ALL
  SELECT namespace, name, tag_key, NULL, 'O' FROM owned_t
  UNION ALL
  SELECT l.namespace, l.name, d.tag_key, NULL, 'D'
  FROM desired d JOIN latest_tables l ON l.cluster_id = d.cluster_id AND l.name = d.topic
)
SELECT namespace, tag_key,
       count(DISTINCT name) FILTER (WHERE k = 'C') AS current_tables,
       count(DISTINCT name) FILTER (WHERE k = 'O') AS owned_tables,
       count(DISTINCT name) FILTER (WHERE k = 'D') AS desired_tables,
       count(DISTINCT tag_value) FILTER (WHERE k = 'C') AS current_values
FROM usage GROUP BY ALL
"""
)

# Failed statements of the latest topic snapshot whose step had work to do; the
# error class is that of the latest failure, ties going to the smallest class.
EFFECTIVE_FAILURES_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + NEXT_MANIFEST_CTE_SQL + WRITTEN_MANIFEST_CTE_SQL + """,
steps AS (
  SELECT namespace, name, 'create_table' AS step FROM table_diff WHERE action IN ('add', 'update')
  UNION SELECT namespace, name, 'drop_table' FROM table_diff WHERE action = 'remove'
  UNION SELECT namespace, name, 'set_tags' FROM tag_plan WHERE action IN ('set_new', 'set_changed')
  UNION SELECT namespace, name, 'unset_tags' FROM tag_plan WHERE action = 'unset'
  UNION SELECT namespace, name, 'set_manifest' FROM written_manifest
),
snapshot_failures AS (
  SELECT DISTINCT sc.namespace, f.*
  FROM statement_failures f JOIN scopes sc ON f.catalog_name = sc.catalog_name AND f.schema_name = sc.namespace
  WHERE f.snapshot_id = (SELECT s FROM snapshot)
)
SELECT st.namespace, st.name, st.step, count(*) AS failures,
       first(f.error_class ORDER BY f.failed_at DESC NULLS LAST, f.error_class ASC NULLS FIRST) AS error_class
FROM steps st JOIN snapshot_failures f
  ON f.namespace = st.namespace AND f.table_name = st.name AND f.step = st.step
GROUP BY st.namespace, st.name, st.step
"""
)

# Tags and owned-key properties in a scope's schema whose table is gone from the
# catalog or removed by the latest snapshot's diff.
ORPHANED_STATE_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + """,
state_rows AS (
  SELECT 'tag' AS kind, t.catalog_name, t.schema_name, t.table_name, t.tag_name AS key FROM table_tags t
  WHERE EXISTS (SELECT 1 FROM scopes sc WHERE sc.catalog_name = t.catalog_name AND sc.namespace = t.schema_name)
  UNION ALL
  SELECT 'manifest', p.catalog_name, p.schema_name, p.table_name, NULL FROM table_properties p
  WHERE p.property_key = 'managed_tag_keys'
    AND EXISTS (SELECT 1 FROM scopes sc WHERE sc.catalog_name = p.catalog_name AND sc.namespace = p.schema_name)
),
judged AS (
  SELECT r.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM catalog_tables c WHERE c.table_catalog = r.catalog_name
                       AND c.table_schema = r.schema_name AND c.table_name = r.table_name) THEN 'missing'
    WHEN EXISTS (SELECT 1 FROM table_diff d JOIN scopes sc USING (namespace)
                 WHERE d.action = 'remove' AND sc.catalog_name = r.catalog_name
                   AND d.namespace = r.schema_name AND d.name = r.table_name) THEN 'removed'
  END AS reason
  FROM state_rows r
)
SELECT kind, catalog_name, schema_name, table_name, key, reason FROM judged WHERE reason IS NOT NULL
"""
