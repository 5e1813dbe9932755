"""The tag plan: per table and key, what to set, change, unset, keep or preserve.

All inputs are brought together keyed by ``(namespace, name)``:

* table rows — the table plan's action and whether the table's tags are in scope,
* registrations — which tables the catalog lists as registered,
* desired tags, current tags and owned keys, one row per key,
* statement failures of the snapshot, one row per failed step.

They are unioned and partitioned once on ``(namespace, name)``.  Rows of one key
are first brought together; table-level facts then spread to the keys with window
functions over the same partition and order, so the whole plan costs one shuffle
and one sort, not one join per input.  Everything downstream (next manifest,
statements, reports, next state) reads these *tag facts*.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeward.operators.diff import TABLE_DIFF_SQL
from lakeward.operators.screening import SCREENED_TOPICS_SQL
from lakeward.operators.tags import DESIRED_TAGS_CTE_SQL
from lakeward.sources.catalog import MANIFEST_PROPERTY, manifest_keys
from lakeward.sources.pages import COUNTED_PAGES_SQL

TAG_ACTIONS = ("set_new", "set_changed", "in_sync", "unset", "preserve")
SET_ACTIONS = ("set_new", "set_changed")
CHANGE_ACTIONS = ("set_new", "set_changed", "unset")

STEPS = ("set_tags", "unset_tags", "set_manifest", "create_table", "drop_table")

#: What a row can tell of its table or key, each a bit of ``told``, as many rows are held while they are sorted.
TOLD = ("desired", "current", "owned", "in_scope", "registered", *[f"failed_{step}" for step in STEPS])


def _tells(what: str) -> Column:
    return F.lit(1 << TOLD.index(what))


def _told(what: str, told: str = "told") -> Column:
    return F.col(told).bitwiseAND(_tells(what)) != 0


def _rows(df: DataFrame, told: Column, **cols: str) -> DataFrame:
    """Rows of one kind, with ``told`` and those of the other columns that the kind has."""
    return df.select(
        "namespace", "name", told.alias("told"),
        *[(F.col(cols[c]) if c in cols else F.lit(None).cast("string")).alias(c) for c in ("tag_key", "tag_value", "old_value", "table_action")],
    )


def current_tags(table_tags: DataFrame, scopes: DataFrame) -> DataFrame:
    """Tags in the scopes' catalog schemas keyed by (namespace, name, tag_key); null value → ''."""
    sc = scopes.select("catalog_name", "namespace")
    t = table_tags.join(sc, (table_tags["catalog_name"] == sc["catalog_name"]) & (table_tags["schema_name"] == sc["namespace"]))
    return t.select(
        "namespace", F.col("table_name").alias("name"), F.col("tag_name").alias("tag_key"),
        F.coalesce(F.col("tag_value"), F.lit("")).alias("tag_value"),
    )


def owned_from_properties(table_properties: DataFrame, scopes: DataFrame) -> DataFrame:
    """Owned keys in the scopes' catalog schemas from the comma-joined property."""
    sc = scopes.select("catalog_name", "namespace")
    p = table_properties.filter(F.col("property_key") == MANIFEST_PROPERTY)
    p = p.join(sc, (p["catalog_name"] == sc["catalog_name"]) & (p["schema_name"] == sc["namespace"]))
    return p.select(
        "namespace", F.col("table_name").alias("name"),
        F.explode(manifest_keys("property_value")).alias("tag_key"),
    )


def snapshot_failures(statement_failures: DataFrame, scopes: DataFrame, snapshot_id: int) -> DataFrame:
    """Failed steps of one snapshot keyed by (namespace, name, step), repeats once."""
    sc = scopes.select("catalog_name", "namespace")
    f = statement_failures.filter(F.col("snapshot_id") == F.lit(snapshot_id))
    f = f.join(sc, (f["catalog_name"] == sc["catalog_name"]) & (f["schema_name"] == sc["namespace"]))
    return f.select("namespace", F.col("table_name").alias("name"), "step").distinct()


def build_tag_facts(tables: DataFrame, registered: DataFrame, desired: DataFrame,
                    current: DataFrame, owned: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per (namespace, name, tag_key) that is desired, current or owned.

    ``tables`` carries (namespace, name, action, in_scope) for every table of
    the table plan (``action`` is the table action; tags-only runs use
    ``unchanged``).  ``registered``: (namespace, name).  ``desired`` and
    ``current``: (namespace, name, tag_key, tag_value).  ``owned``:
    (namespace, name, tag_key).  ``failures``: (namespace, name, step).

    Current tags and owned keys count only for registered tables that are not
    being added.  ``action`` is the key's tag action (null outside the tag
    scope); ``next_owned`` whether the job owns the key after the plan runs.
    """
    nothing = F.lit(0)
    step = reduce(lambda told, s: told.when(F.col("step") == s, _tells(f"failed_{s}")), STEPS, F.when(F.lit(False), nothing))
    u = (
        _rows(tables, F.when(F.col("in_scope"), _tells("in_scope")).otherwise(nothing), table_action="action")
        .unionByName(_rows(registered, _tells("registered")))
        .unionByName(_rows(desired, _tells("desired"), tag_key="tag_key", tag_value="tag_value"))
        .unionByName(_rows(current, _tells("current"), tag_key="tag_key", old_value="tag_value"))
        .unionByName(_rows(owned, _tells("owned"), tag_key="tag_key"))
        .unionByName(_rows(failures, step.otherwise(nothing)))
    )
    # names differ more than namespaces, so they come first in what is sorted
    table = ["name", "namespace"]
    keyed = u.repartition(*table).groupBy(*table, "tag_key").agg(
        F.bit_or("told").alias("told"), *[F.max(c).alias(c) for c in ("tag_value", "old_value", "table_action")],
    )
    # rows without a key are about the table
    w = Window.partitionBy(*table)
    spread = keyed.withColumn("of_table", F.bit_or("told").over(w)).withColumn("table_action", F.max("table_action").over(w))
    # Current tags and owned keys of tables that are not registered, or that
    # the plan adds, do not exist as far as the plan is concerned.
    usable = _told("registered", "of_table") & ~F.coalesce(F.col("table_action") == "add", F.lit(False))
    d, c, o = F.col("desired"), F.col("current"), F.col("owned")
    facts = spread.filter(F.col("tag_key").isNotNull()).select(
        "namespace", "name", "tag_key", "tag_value", _told("desired").alias("desired"),
        F.when(usable, F.col("old_value")).alias("old_value"), (_told("current") & usable).alias("current"), (_told("owned") & usable).alias("owned"),
        "table_action", *[_told(what, "of_table").alias(what) for what in TOLD[3:]],
    ).filter(d | c | o)
    action = F.when(
        F.col("in_scope"),
        F.when(d & ~c, F.lit("set_new"))
        .when(d & c & (F.col("old_value") != F.col("tag_value")), F.lit("set_changed"))
        .when(d & c, F.lit("in_sync"))
        .when(c & o, F.lit("unset"))
        .when(c, F.lit("preserve")),
    )
    planned = facts.withColumn("action", action)
    has_set = F.coalesce(F.max(F.col("action").isin(*SET_ACTIONS)).over(w), F.lit(False))
    has_unset = F.coalesce(F.max(F.col("action") == "unset").over(w), F.lit(False))
    planned = planned.withColumn("set_failed", has_set & F.col("failed_set_tags")).withColumn(
        "unset_failed", has_unset & F.col("failed_unset_tags")
    )
    removed = F.coalesce(F.col("table_action") == "remove", F.lit(False))
    next_owned = (
        F.when(F.col("in_scope"),
               F.when(F.col("set_failed"), o)
               .otherwise(d | ((F.col("action") == "unset") & F.col("unset_failed"))))
        .when(F.col("registered") & ~removed, o)
        .otherwise(F.lit(False))
    )
    return planned.withColumn("next_owned", next_owned)


def tag_plan(facts: DataFrame) -> DataFrame:
    """The planned action of every desired or current key of the tables in tag scope."""
    return facts.filter(F.col("action").isNotNull()).select(
        "namespace", "name", "tag_key", "action", "old_value", "tag_value"
    )


def tags_to_set(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("action").isin(*SET_ACTIONS)).select(
        "namespace", "name", "tag_key", "action", "old_value", "tag_value"
    )


def tags_to_unset(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("action") == "unset").select("namespace", "name", "tag_key", "old_value")


def next_manifest(facts: DataFrame) -> DataFrame:
    """Keys the job owns on each table once the plan has run."""
    return facts.filter("next_owned").select("namespace", "name", "tag_key")


def foreign_tag_takeover(facts: DataFrame) -> DataFrame:
    """Desired keys already on the table but not owned, which the job takes over."""
    return facts.filter(
        F.col("action").isin("set_changed", "in_sync") & ~F.col("owned")
    ).select("namespace", "name", "tag_key", "action", "old_value", "tag_value")


def stale_manifest_keys(facts: DataFrame) -> DataFrame:
    """Owned keys of tables in tag scope that are neither desired nor present."""
    return facts.filter(
        F.col("in_scope") & F.col("owned") & ~F.col("desired") & ~F.col("current")
    ).select("namespace", "name", "tag_key")


def tag_action_counts(facts: DataFrame, scoped_tables: DataFrame) -> DataFrame:
    """Per scope with a table in tag scope, the number of keys for each of the five actions."""
    counts = facts.filter(F.col("action").isNotNull()).groupBy("namespace", "action").agg(
        F.count(F.lit(1)).alias("keys")
    )
    grid = scoped_tables.select("namespace").distinct().select(
        "namespace", F.explode(F.array(*[F.lit(a) for a in TAG_ACTIONS])).alias("action")
    )
    return grid.join(counts, ["namespace", "action"], "left").select(
        "namespace", "action", F.coalesce(F.col("keys"), F.lit(0)).cast("bigint").alias("keys")
    )


def manifest_changes(facts: DataFrame) -> DataFrame:
    """Per table in tag scope whose owned key set changes: old and next keys, code-point sorted."""
    per_table = facts.filter("in_scope").groupBy("namespace", "name").agg(
        F.array_sort(F.collect_list(F.when(F.col("owned"), F.col("tag_key")))).alias("owned_before"),
        F.array_sort(F.collect_list(F.when(F.col("next_owned"), F.col("tag_key")))).alias("owned_after"),
        F.max(F.col("owned") != F.col("next_owned")).alias("changed"),
        F.max("failed_set_manifest").alias("manifest_failed"),
        F.max("failed_create_table").alias("create_failed"),
        F.first("table_action").alias("table_action"),
    )
    return per_table.filter("changed").drop("changed")


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the tag plan of the latest topic snapshot
# with owned keys from the table property.  It extends the CTEs of the page,
# screening, diff and desired-tag equivalent SQL.
TAG_PLAN_CTE_SQL = """,
tag_scope AS (
  SELECT d.namespace, d.name, d.action FROM table_diff d
  JOIN scopes s ON s.namespace = d.namespace
  JOIN listing_status l ON l.cluster_id = s.cluster_id AND l.snapshot_id = (SELECT s FROM snapshot)
  WHERE l.tags_whole AND d.action IN ('add', 'update', 'unchanged')
),
registered_all AS (
  SELECT s.catalog_name, s.namespace, c.table_name AS name
  FROM catalog_tables c JOIN scopes s ON c.table_catalog = s.catalog_name AND c.table_schema = s.namespace
  WHERE c.table_type = 'EXTERNAL' AND regexp_full_match(c.table_name, '[A-Za-z0-9_\\-]+')
),
desired_t AS (
  SELECT s.namespace, d.topic AS name, d.tag_key, d.tag_value FROM desired d JOIN scopes s USING (cluster_id)
),
current_t AS (
  SELECT t.schema_name AS namespace, t.table_name AS name, t.tag_name AS tag_key, coalesce(t.tag_value, '') AS tag_value
  FROM table_tags t JOIN registered_all r
    ON t.catalog_name = r.catalog_name AND t.schema_name = r.namespace AND t.table_name = r.name
),
owned_t AS (
  SELECT DISTINCT namespace, name, tag_key FROM (
    SELECT p.schema_name AS namespace, p.table_name AS name, unnest(string_split(p.property_value, ',')) AS tag_key
    FROM table_properties p JOIN registered_all r
      ON p.catalog_name = r.catalog_name AND p.schema_name = r.namespace AND p.table_name = r.name
    WHERE p.property_key = 'managed_tag_keys' AND p.property_value IS NOT NULL
      AND NOT contains(p.property_value, 'does not have property')
  ) WHERE tag_key <> ''
),
plan_keys AS (
  SELECT ts.namespace, ts.name, x.tag_key, d.tag_value AS desired_value, d.tag_key IS NOT NULL AS has_d,
         c.tag_value AS cur_value, ts.action <> 'add' AND c.tag_key IS NOT NULL AS has_c,
         ts.action <> 'add' AND o.tag_key IS NOT NULL AS has_o
  FROM tag_scope ts
  JOIN (SELECT namespace, name, tag_key FROM desired_t UNION SELECT namespace, name, tag_key FROM current_t) x
    USING (namespace, name)
  LEFT JOIN desired_t d USING (namespace, name, tag_key)
  LEFT JOIN current_t c USING (namespace, name, tag_key)
  LEFT JOIN owned_t o USING (namespace, name, tag_key)
),
tag_plan AS (
  SELECT namespace, name, tag_key, action, old_value, tag_value FROM (
    SELECT namespace, name, tag_key,
           CASE WHEN has_d AND NOT has_c THEN 'set_new'
                WHEN has_d AND cur_value <> desired_value THEN 'set_changed'
                WHEN has_d THEN 'in_sync'
                WHEN has_c AND has_o THEN 'unset'
                WHEN has_c THEN 'preserve' END AS action,
           CASE WHEN has_c THEN cur_value END AS old_value, desired_value AS tag_value
    FROM plan_keys
  ) WHERE action IS NOT NULL
)"""

TAG_PLAN_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + "\nSELECT namespace, name, tag_key, action, old_value, tag_value FROM tag_plan\n"
)

TAGS_TO_SET_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + "\nSELECT namespace, name, tag_key, action, old_value, tag_value FROM tag_plan"
    + " WHERE action IN ('set_new', 'set_changed')\n"
)

TAGS_TO_UNSET_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + "\nSELECT namespace, name, tag_key, old_value FROM tag_plan WHERE action = 'unset'\n"
)

TAG_ACTION_COUNTS_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + """
SELECT n.namespace, a.action, count(p.tag_key) AS keys
FROM (SELECT DISTINCT namespace FROM tag_scope) n
CROSS JOIN (VALUES ('set_new'), ('set_changed'), ('in_sync'), ('unset'), ('preserve')) a(action)
LEFT JOIN tag_plan p ON p.namespace = n.namespace AND p.action = a.action
GROUP BY ALL
"""
)

STALE_MANIFEST_KEYS_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + """
SELECT ts.namespace, ts.name, o.tag_key
FROM tag_scope ts JOIN owned_t o USING (namespace, name)
WHERE ts.action <> 'add'
  AND NOT EXISTS (SELECT 1 FROM desired_t d
                  WHERE d.namespace = ts.namespace AND d.name = ts.name AND d.tag_key = o.tag_key)
  AND NOT EXISTS (SELECT 1 FROM current_t c
                  WHERE c.namespace = ts.namespace AND c.name = ts.name AND c.tag_key = o.tag_key)
"""
)

FOREIGN_TAG_TAKEOVER_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + """
SELECT p.namespace, p.name, p.tag_key, p.action, p.old_value, p.tag_value
FROM tag_plan p JOIN plan_keys k USING (namespace, name, tag_key)
WHERE k.has_d AND k.has_c AND NOT k.has_o
"""
)

# Owned keys after the tag plan is applied, with the failed statements of the
# snapshot: a failed set keeps the old keys, a failed unset keeps its keys.
NEXT_MANIFEST_CTE_SQL = """,
failed AS (
  SELECT DISTINCT sc.namespace, f.table_name AS name, f.step
  FROM statement_failures f JOIN scopes sc ON f.catalog_name = sc.catalog_name AND f.schema_name = sc.namespace
  WHERE f.snapshot_id = (SELECT s FROM snapshot)
),
table_state AS (
  SELECT ts.namespace, ts.name,
         EXISTS (SELECT 1 FROM tag_plan p WHERE p.namespace = ts.namespace AND p.name = ts.name
                   AND p.action IN ('set_new', 'set_changed'))
         AND EXISTS (SELECT 1 FROM failed f WHERE f.namespace = ts.namespace AND f.name = ts.name
                       AND f.step = 'set_tags') AS set_failed,
         EXISTS (SELECT 1 FROM tag_plan p WHERE p.namespace = ts.namespace AND p.name = ts.name AND p.action = 'unset')
         AND EXISTS (SELECT 1 FROM failed f WHERE f.namespace = ts.namespace AND f.name = ts.name
                       AND f.step = 'unset_tags') AS unset_failed
  FROM tag_scope ts
),
next_owned AS (
  SELECT t.namespace, t.name, o.tag_key FROM table_state t JOIN owned_t o USING (namespace, name) WHERE t.set_failed
  UNION
  SELECT t.namespace, t.name, d.tag_key FROM table_state t JOIN desired_t d USING (namespace, name) WHERE NOT t.set_failed
  UNION
  SELECT t.namespace, t.name, p.tag_key FROM table_state t JOIN tag_plan p USING (namespace, name)
  WHERE NOT t.set_failed AND t.unset_failed AND p.action = 'unset'
  UNION
  SELECT r.namespace, r.name, o.tag_key FROM registered_all r JOIN owned_t o USING (namespace, name)
  WHERE NOT EXISTS (SELECT 1 FROM tag_scope ts WHERE ts.namespace = r.namespace AND ts.name = r.name)
    AND NOT EXISTS (SELECT 1 FROM table_diff d WHERE d.namespace = r.namespace AND d.name = r.name AND d.action = 'remove')
)"""

NEXT_MANIFEST_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + NEXT_MANIFEST_CTE_SQL + """
SELECT namespace, name, tag_key FROM next_owned
"""
)

WRITTEN_MANIFEST_CTE_SQL = """,
next_sets AS (
  SELECT ts.namespace, ts.name,
         coalesce(list_sort(list(DISTINCT n.tag_key) FILTER (WHERE n.tag_key IS NOT NULL)), []) AS keys
  FROM tag_scope ts LEFT JOIN next_owned n USING (namespace, name) GROUP BY ALL
),
old_sets AS (
  SELECT ts.namespace, ts.name,
         coalesce(list_sort(list(DISTINCT o.tag_key) FILTER (WHERE o.tag_key IS NOT NULL)), []) AS keys
  FROM tag_scope ts LEFT JOIN owned_t o USING (namespace, name) GROUP BY ALL
),
written_manifest AS (
  SELECT sc.catalog_name, n.namespace, n.name, array_to_string(n.keys, ',') AS property_value
  FROM next_sets n JOIN old_sets o USING (namespace, name) JOIN scopes sc ON sc.namespace = n.namespace
  WHERE n.keys <> o.keys
)"""

WRITE_MANIFEST_SQL = (
    "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + DESIRED_TAGS_CTE_SQL + TAG_PLAN_CTE_SQL
    + NEXT_MANIFEST_CTE_SQL + WRITTEN_MANIFEST_CTE_SQL + """
SELECT catalog_name, namespace, name, property_value FROM written_manifest
"""
)
