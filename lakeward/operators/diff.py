"""Source versus catalog: which registrations to add, update, remove or keep.

The diff is one aggregation over the union of four row sets keyed by
``(namespace, name)`` — eligible topic occurrences, registered tables, names
held by managed tables or views — so the whole decision costs one shuffle on
the table key, whatever the number of scopes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.functions.expressions import LOCATION_SCHEMES
from lakeward.operators.screening import COLUMN_SCHEMA, SCREENED_TOPICS_SQL, violations
from lakeward.operators.tags import DESIRED_TAGS_CTE_SQL
from lakeward.sources.pages import COUNTED_PAGES_SQL

TABLE_ACTIONS = ("add", "update", "remove", "unchanged", "conflict")
TAGGED_ACTIONS = ("add", "update", "unchanged")



def _no_columns():
    return F.array().cast(COLUMN_SCHEMA)


def _side(df: DataFrame, side: str, **cols) -> DataFrame:
    base = {
        "cluster_id": F.lit(None).cast("string"),
        "page_no": F.lit(None).cast("int"),
        "pos": F.lit(None).cast("int"),
        "location": F.lit(None).cast("string"),
        "table_format": F.lit(None).cast("string"),
        "columns": F.lit(None).cast(COLUMN_SCHEMA),
    }
    base.update(cols)
    return df.select(
        "namespace", "name", F.lit(side).alias("side"),
        *[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in base.items()],
    )


def diff_plan(eligible: DataFrame, registered: DataFrame, held: DataFrame,
              schemes=LOCATION_SCHEMES, allowed=("DELTA",), source_columns: DataFrame | None = None,
              registered_columns: DataFrame | None = None) -> DataFrame:
    """The table plan of one snapshot.

    ``eligible`` holds eligible topic occurrences of whole listings (the output
    of ``whole_eligible``), ``registered`` the registered tables of those
    scopes, ``held`` the names managed tables and views hold there.  The last
    occurrence of a name gives the source descriptor; a descriptor with a
    validation problem is left out of both sides, so it is neither changed
    nor removed.  ``source_columns`` and ``registered_columns`` (namespace, name,
    columns) give the ordered column lists that either side declares; a table
    without one has none.

    Columns: cluster_id, namespace, name, action, drift, old_location,
    location, table_format, old_columns, columns.
    """
    rows = (
        _side(eligible, "s", cluster_id="cluster_id", page_no="page_no", pos="pos",
              location="location", table_format="table_format")
        .unionByName(_side(registered, "t", cluster_id="cluster_id", location="location"))
        .unionByName(_side(held, "n"))
    )
    for side, lists in (("sc", source_columns), ("tc", registered_columns)):
        if lists is not None:
            rows = rows.unionByName(_side(lists, side, columns=F.col("columns").cast(COLUMN_SCHEMA)))
    src = F.when(F.col("side") == "s", F.struct("cluster_id", "location", "table_format"))
    g = rows.groupBy("namespace", "name").agg(
        F.max_by(src, F.when(F.col("side") == "s", F.struct("page_no", "pos"))).alias("s"),
        F.max(F.when(F.col("side") == "t", F.struct("cluster_id", "location"))).alias("t"),
        F.max(F.col("side") == "n").alias("held"),
        *[F.coalesce(F.max(F.when(F.col("side") == side, F.col("columns"))), _no_columns()).alias(side) for side in ("sc", "tc")],
    )
    desc = g.select(
        "namespace", "name", "t", "held",
        F.col("s.cluster_id").alias("cluster_id"), F.col("s.location").alias("location"),
        F.col("s.table_format").alias("table_format"), F.col("sc").alias("columns"), F.col("tc").alias("old_columns"),
        F.col("s").isNotNull().alias("in_source"),
    )
    invalid = F.col("in_source") & (F.size(violations(schemes, allowed)) > 0)
    in_t = F.col("t").isNotNull()
    loc_differs = ~F.col("location").eqNullSafe(F.col("t.location"))
    cols_differ = ~F.col("columns").eqNullSafe(F.col("old_columns"))
    drift = (
        F.when(loc_differs & cols_differ, F.lit("both"))
        .when(loc_differs, F.lit("location"))
        .when(cols_differ, F.lit("columns"))
    )
    action = (
        F.when(F.col("in_source") & in_t, F.when(drift.isNotNull(), F.lit("update")).otherwise(F.lit("unchanged")))
        .when(F.col("in_source"), F.when(F.coalesce(F.col("held"), F.lit(False)), F.lit("conflict")).otherwise(F.lit("add")))
        .when(in_t, F.lit("remove"))
    )
    return desc.filter(~F.coalesce(invalid, F.lit(False))).select(
        F.coalesce(F.col("cluster_id"), F.col("t.cluster_id")).alias("cluster_id"),
        "namespace",
        "name",
        action.alias("action"),
        F.when(F.col("in_source") & in_t, drift).alias("drift"),
        F.col("t.location").alias("old_location"),
        "location",
        "table_format",
        "old_columns",
        "columns",
    ).filter(F.col("action").isNotNull())


def diff_tables(plan: DataFrame, *more: str) -> DataFrame:
    """The public columns of the table plan, and ``more`` of its columns."""
    return plan.select(
        "cluster_id", "namespace", "name", "action", "old_location", "location", "table_format", *more
    )


def detect_drift(plan: DataFrame) -> DataFrame:
    """Tables on both sides whose location, column list or both changed."""
    return plan.filter(F.col("drift").isNotNull()).select(
        "namespace", "name", "drift", "old_location", "location"
    )


def table_action_counts(plan: DataFrame, whole_scopes: DataFrame) -> DataFrame:
    """Per whole scope, the number of tables for each of the five actions (0 when none)."""
    counts = plan.groupBy("namespace", "action").agg(F.count(F.lit(1)).alias("tables"))
    grid = whole_scopes.select(
        "cluster_id", "namespace", F.explode(F.array(*[F.lit(a) for a in TABLE_ACTIONS])).alias("action")
    )
    return grid.join(counts, ["namespace", "action"], "left").select(
        "cluster_id", "namespace", "action", F.coalesce(F.col("tables"), F.lit(0)).cast("bigint").alias("tables")
    )


def tag_scope(plan: DataFrame, tags_whole_scopes: DataFrame) -> DataFrame:
    """Tables whose tags are reconciled: added and kept ones of scopes whose governance listing is whole."""
    return plan.filter(F.col("action").isin(*TAGGED_ACTIONS)).join(
        tags_whole_scopes.select("cluster_id"), "cluster_id", "left_semi"
    ).select("cluster_id", "namespace", "name", "action")


def consecutive_snapshots(whole: DataFrame) -> DataFrame:
    """(cluster_id, from_snapshot, to_snapshot) for consecutive whole listings of a scope.

    ``whole`` has one row per whole listing, a few per scope and day, so the
    window over each scope's listings is small.
    """
    w = Window.partitionBy("cluster_id").orderBy("snapshot_id")
    return whole.select(
        "cluster_id",
        F.lag("snapshot_id").over(w).alias("from_snapshot"),
        F.col("snapshot_id").alias("to_snapshot"),
    ).filter(F.col("from_snapshot").isNotNull())


def _between(pairs: DataFrame, rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of both ends of each pair, side-tagged, keyed by (cluster_id, to_snapshot, *keys)."""
    r = rows.select("cluster_id", F.col("snapshot_id").alias("at"), *keys, F.col(value).alias("v"))
    new = r.join(pairs.withColumnRenamed("to_snapshot", "at").withColumn("to_snapshot", F.col("at")),
                 ["cluster_id", "at"])
    old = r.join(pairs.withColumnRenamed("from_snapshot", "at").withColumn("from_snapshot", F.col("at")),
                 ["cluster_id", "at"])
    cols = ["cluster_id", "from_snapshot", "to_snapshot", *keys]
    none = F.lit(None).cast("string")
    return new.select(*cols, F.col("v").alias("new"), none.alias("old"), F.lit(1).alias("n_new"), F.lit(0).alias("n_old")).unionByName(
        old.select(*cols, none.alias("new"), F.col("v").alias("old"), F.lit(0).alias("n_new"), F.lit(1).alias("n_old"))
    )


def topic_changes(descriptors: DataFrame, whole: DataFrame) -> DataFrame:
    """Tables that appeared, disappeared or moved between consecutive whole listings of a scope."""
    pairs = consecutive_snapshots(whole)
    both = _between(pairs, descriptors.select("cluster_id", "snapshot_id", "name", "location"), ["name"], "location")
    g = both.groupBy("cluster_id", "from_snapshot", "to_snapshot", "name").agg(
        F.max("n_new").alias("in_new"), F.max("n_old").alias("in_old"),
        F.max("new").alias("location"), F.max("old").alias("old_location"),
    )
    change = (
        F.when((F.col("in_new") == 1) & (F.col("in_old") == 0), F.lit("appeared"))
        .when((F.col("in_new") == 0) & (F.col("in_old") == 1), F.lit("disappeared"))
        .when(~F.col("location").eqNullSafe(F.col("old_location")), F.lit("relocated"))
    )
    return g.select(
        "cluster_id", "from_snapshot", "to_snapshot", "name", change.alias("change"),
        "old_location", "location",
    ).filter(F.col("change").isNotNull())


def tag_changes(desired: DataFrame, whole: DataFrame) -> DataFrame:
    """Desired tags added, removed or changed between consecutive whole governance listings."""
    pairs = consecutive_snapshots(whole)
    rows = desired.select("cluster_id", "snapshot_id", "topic", "tag_key", "tag_value")
    both = _between(pairs, rows, ["topic", "tag_key"], "tag_value")
    g = both.groupBy("cluster_id", "from_snapshot", "to_snapshot", "topic", "tag_key").agg(
        F.max("n_new").alias("in_new"), F.max("n_old").alias("in_old"),
        F.max("new").alias("tag_value"), F.max("old").alias("old_value"),
    )
    change = (
        F.when((F.col("in_new") == 1) & (F.col("in_old") == 0), F.lit("added"))
        .when((F.col("in_new") == 0) & (F.col("in_old") == 1), F.lit("removed"))
        .when(~F.col("tag_value").eqNullSafe(F.col("old_value")), F.lit("changed"))
    )
    return g.select(
        "cluster_id", "from_snapshot", "to_snapshot", "topic", "tag_key", change.alias("change"),
        "old_value", "tag_value",
    ).filter(F.col("change").isNotNull())


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) for the table diff of the latest snapshot.  It
# extends the CTEs of ``COUNTED_PAGES_SQL`` and ``SCREENED_TOPICS_SQL``.
TABLE_DIFF_SQL = """,
whole_scopes AS (
  SELECT s.* FROM scopes s JOIN listing_status l ON l.cluster_id = s.cluster_id
  WHERE l.snapshot_id = (SELECT s FROM snapshot) AND l.topics_whole
),
target AS (
  SELECT w.cluster_id, w.namespace, c.table_name AS name, coalesce(c.comment, '') AS location
  FROM catalog_tables c JOIN whole_scopes w ON c.table_catalog = w.catalog_name AND c.table_schema = w.namespace
  WHERE c.table_type = 'EXTERNAL' AND regexp_full_match(c.table_name, '[A-Za-z0-9_\\-]+')
),
held AS (
  SELECT w.namespace, c.table_name AS name
  FROM catalog_tables c JOIN whole_scopes w ON c.table_catalog = w.catalog_name AND c.table_schema = w.namespace
  WHERE c.table_type <> 'EXTERNAL'
),
table_diff AS (
  SELECT coalesce(s.cluster_id, t.cluster_id) AS cluster_id, coalesce(s.namespace, t.namespace) AS namespace,
         coalesce(s.name, t.name) AS name,
         CASE WHEN s.name IS NOT NULL AND t.name IS NOT NULL
                THEN CASE WHEN s.location = t.location THEN 'unchanged' ELSE 'update' END
              WHEN s.name IS NOT NULL
                THEN CASE WHEN EXISTS (SELECT 1 FROM held h WHERE h.namespace = s.namespace AND h.name = s.name)
                          THEN 'conflict' ELSE 'add' END
              ELSE 'remove' END AS action,
         t.location AS old_location, s.location, s.table_format
  FROM latest_tables s FULL OUTER JOIN target t ON s.namespace = t.namespace AND s.name = t.name
)"""

DIFF_TABLES_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + """
SELECT cluster_id, namespace, name, action, old_location, location, table_format FROM table_diff
"""

TABLE_ACTION_COUNTS_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + """
SELECT w.cluster_id, w.namespace, a.action, count(d.name) AS tables
FROM whole_scopes w
CROSS JOIN (VALUES ('add'), ('update'), ('remove'), ('unchanged'), ('conflict')) a(action)
LEFT JOIN table_diff d ON d.namespace = w.namespace AND d.action = a.action
GROUP BY ALL
"""

# Neither listing carries a column list, so both sides compare as empty lists
# and only the location can drift.
DETECT_DRIFT_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + """
SELECT namespace, name, 'location' AS drift, old_location, location
FROM table_diff WHERE action = 'update'
"""

# Consecutive whole topic listings of each scope, compared by eligible name.
TOPIC_CHANGES_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + """,
whole_steps AS (
  SELECT cluster_id, lag(snapshot_id) OVER (PARTITION BY cluster_id ORDER BY snapshot_id) AS from_snapshot,
         snapshot_id AS to_snapshot
  FROM listing_status WHERE topics_whole
),
pairs AS (SELECT * FROM whole_steps WHERE from_snapshot IS NOT NULL),
eligible_at AS (
  SELECT snapshot_id, cluster_id, name, location FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.snapshot_id, namespace, name ORDER BY page_no DESC, pos DESC) AS rn
    FROM screened_all_reason r JOIN listing_status l USING (cluster_id, snapshot_id)
    WHERE r.skip_reason IS NULL AND l.topics_whole
  ) WHERE rn = 1
),
before AS (
  SELECT p.cluster_id, p.from_snapshot, p.to_snapshot, e.name, e.location
  FROM pairs p JOIN eligible_at e ON e.cluster_id = p.cluster_id AND e.snapshot_id = p.from_snapshot
),
after AS (
  SELECT p.cluster_id, p.from_snapshot, p.to_snapshot, e.name, e.location
  FROM pairs p JOIN eligible_at e ON e.cluster_id = p.cluster_id AND e.snapshot_id = p.to_snapshot
)
SELECT coalesce(b.cluster_id, a.cluster_id) AS cluster_id, coalesce(b.from_snapshot, a.from_snapshot) AS from_snapshot,
       coalesce(b.to_snapshot, a.to_snapshot) AS to_snapshot, coalesce(b.name, a.name) AS name,
       CASE WHEN b.name IS NULL THEN 'appeared' WHEN a.name IS NULL THEN 'disappeared' ELSE 'relocated' END AS change,
       b.location AS old_location, a.location AS location
FROM before b FULL OUTER JOIN after a
  ON b.cluster_id = a.cluster_id AND b.to_snapshot = a.to_snapshot AND b.name = a.name
WHERE b.name IS NULL OR a.name IS NULL OR b.location <> a.location
"""

TAG_SCOPE_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + TABLE_DIFF_SQL + """
SELECT d.cluster_id, d.namespace, d.name, d.action
FROM table_diff d JOIN listing_status l
  ON l.cluster_id = d.cluster_id AND l.snapshot_id = (SELECT s FROM snapshot)
WHERE l.tags_whole AND d.action IN ('add', 'update', 'unchanged')
"""

# Consecutive whole governance listings of each scope, compared by topic and key.
TAG_CHANGES_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + DESIRED_TAGS_CTE_SQL + """,
tag_steps AS (
  SELECT cluster_id, lag(snapshot_id) OVER (PARTITION BY cluster_id ORDER BY snapshot_id) AS from_snapshot,
         snapshot_id AS to_snapshot
  FROM listing_status WHERE tags_whole
),
tag_pairs AS (SELECT * FROM tag_steps WHERE from_snapshot IS NOT NULL),
before AS (
  SELECT p.cluster_id, p.from_snapshot, p.to_snapshot, d.topic, d.tag_key, d.tag_value
  FROM tag_pairs p JOIN desired_all d ON d.cluster_id = p.cluster_id AND d.snapshot_id = p.from_snapshot
),
after AS (
  SELECT p.cluster_id, p.from_snapshot, p.to_snapshot, d.topic, d.tag_key, d.tag_value
  FROM tag_pairs p JOIN desired_all d ON d.cluster_id = p.cluster_id AND d.snapshot_id = p.to_snapshot
)
SELECT coalesce(b.cluster_id, a.cluster_id) AS cluster_id, coalesce(b.from_snapshot, a.from_snapshot) AS from_snapshot,
       coalesce(b.to_snapshot, a.to_snapshot) AS to_snapshot, coalesce(b.topic, a.topic) AS topic,
       coalesce(b.tag_key, a.tag_key) AS tag_key,
       CASE WHEN b.tag_key IS NULL THEN 'added' WHEN a.tag_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.tag_value AS old_value, a.tag_value AS tag_value
FROM before b FULL OUTER JOIN after a
  ON b.cluster_id = a.cluster_id AND b.to_snapshot = a.to_snapshot AND b.topic = a.topic AND b.tag_key = a.tag_key
WHERE b.tag_key IS NULL OR a.tag_key IS NULL OR b.tag_value IS DISTINCT FROM a.tag_value
"""
