"""From listed topics to the source table descriptors of a snapshot.

Each listed topic gets one table format and, if it cannot become a table, the
first rule it fails.  Eligible topics of scopes whose listing is whole become
one descriptor per ``(namespace, name)``, the last occurrence in arrival order
winning.  Descriptors that would make unsafe statements are reported and left
out of the diff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.sources.catalog import REGISTERED_TABLES_SQL
from lakeward.sources.pages import COUNTED_PAGES_SQL
from lakeward.functions.expressions import (
    COLUMN_TYPES,
    LOCATION_SCHEMES,
    ascii_lower,
    has_allowed_scheme,
    is_safe_name,
)

DEFAULT_FORMAT = "DELTA"
DEFAULT_ALLOWED_FORMATS = ("DELTA",)

SKIP_REASONS = ("no_location", "bad_scheme", "unsafe_name", "not_running", "unsupported_format")

RUNNING = "RUNNING"

COLUMN_SCHEMA = "array<struct<name: string, type: string, nullable: boolean>>"


def table_format(formats: str | Column = "table_formats", preferred: str = DEFAULT_FORMAT) -> Column:
    """One format per topic: ``preferred`` if the list holds exactly that.

    Else, ``DELTA`` when the list is null, empty or holds exactly ``DELTA``; otherwise
    its first entry upper-cased.  The preference is case-sensitive, the
    fallback is not: ``['delta']`` gives DELTA, ``['ICEBERG','delta']`` ICEBERG.
    """
    f = F.col(formats) if isinstance(formats, str) else formats
    prefer = f.isNull() | (F.size(f) == 0) | F.coalesce(F.array_contains(f, DEFAULT_FORMAT), F.lit(False))
    own = F.coalesce(F.array_contains(f, preferred), F.lit(False))
    return F.when(own, F.lit(preferred)).when(prefer, F.lit(DEFAULT_FORMAT)).otherwise(F.upper(F.get(f, 0)))


def resolve_formats(topics: DataFrame, allowed=DEFAULT_ALLOWED_FORMATS) -> DataFrame:
    """Every listed topic with its resolved format and whether it may be registered."""
    fmt = table_format()
    return topics.select(
        "snapshot_id", "cluster_id", "page_no", "pos", "name", "table_formats",
        fmt.alias("table_format"),
        F.coalesce(fmt.isin(*allowed), F.lit(False)).alias("supported"),
    )


def skip_reason(schemes=LOCATION_SCHEMES, allowed=DEFAULT_ALLOWED_FORMATS) -> Column:
    """The first screening rule a topic row fails, null when it is eligible."""
    loc = F.col("location")
    return (
        F.when(loc.isNull() | (loc == ""), F.lit("no_location"))
        .when(~has_allowed_scheme(loc, schemes), F.lit("bad_scheme"))
        .when(~is_safe_name("name"), F.lit("unsafe_name"))
        .when(F.col("phase") != RUNNING, F.lit("not_running"))
        .when(~F.coalesce(F.col("table_format").isin(*allowed), F.lit(False)), F.lit("unsupported_format"))
    )


def screen_topics(topics: DataFrame, scopes: DataFrame, schemes=LOCATION_SCHEMES,
                  allowed=DEFAULT_ALLOWED_FORMATS, *more: str) -> DataFrame:
    """Listed topics of the scope clusters, each with its first skip reason, and ``more`` columns of theirs.

    ``topics`` is the output of ``scan_topics`` already restricted to one
    snapshot.  Repeated items stay repeated.  A topic that lists several formats gets
    the first of the ``allowed`` ones if it lists that exactly.
    """
    sc = scopes.select("cluster_id", "namespace")
    t = topics.join(sc, "cluster_id").withColumn("table_format", table_format(preferred=allowed[0]))
    return t.select(
        "snapshot_id", "cluster_id", "namespace", "page_no", "pos", "name", "location",
        "table_format", skip_reason(schemes, allowed).alias("skip_reason"), *more,
    )


def skip_summary(screened: DataFrame) -> DataFrame:
    """Per scope and reason (``eligible`` for none), the number of topic rows."""
    reason = F.coalesce(F.col("skip_reason"), F.lit("eligible"))
    return screened.groupBy("cluster_id", "namespace", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("topics")
    )


def whole_eligible(screened: DataFrame, whole_scopes: DataFrame) -> DataFrame:
    """Eligible topic rows of listings that are whole."""
    return screened.filter(F.col("skip_reason").isNull()).join(
        whole_scopes.select("cluster_id", "snapshot_id"), ["cluster_id", "snapshot_id"], "left_semi"
    )


def latest_tables(screened: DataFrame, whole_scopes: DataFrame) -> DataFrame:
    """One descriptor per eligible ``(namespace, name)``; the greatest (page_no, pos) wins.

    ``whole_scopes`` holds the (cluster_id, snapshot_id) of listings that are
    whole; other listings give no descriptors.  Listings carry no column
    lists, so ``columns`` is empty.
    """
    eligible = whole_eligible(screened, whole_scopes)
    best = eligible.groupBy("snapshot_id", "namespace", "name").agg(
        F.max_by(
            F.struct("cluster_id", "location", "table_format"),
            F.struct("page_no", "pos"),
        ).alias("d")
    )
    return best.select(
        "snapshot_id",
        F.col("d.cluster_id").alias("cluster_id"),
        "namespace",
        "name",
        F.col("d.location").alias("location"),
        F.col("d.table_format").alias("table_format"),
        F.array().cast(COLUMN_SCHEMA).alias("columns"),
    )


def violations(schemes=LOCATION_SCHEMES, allowed=DEFAULT_ALLOWED_FORMATS) -> Column:
    """Array of (rule, detail) for every way a descriptor row is unsafe."""
    col_types = [t for t in COLUMN_TYPES]
    rules = F.array(
        F.when(~is_safe_name("namespace"), F.struct(F.lit("namespace").alias("rule"), F.col("namespace").alias("detail"))),
        F.when(~is_safe_name("name"), F.struct(F.lit("name").alias("rule"), F.col("name").alias("detail"))),
        F.when(
            ~has_allowed_scheme("location", schemes),
            F.struct(F.lit("location").alias("rule"), F.col("location").alias("detail")),
        ),
        F.when(
            ~F.coalesce(F.col("table_format").isin(*allowed), F.lit(False)),
            F.struct(F.lit("format").alias("rule"), F.col("table_format").alias("detail")),
        ),
    )
    bad_columns = F.transform(
        F.filter(
            F.coalesce(F.col("columns"), F.array().cast(COLUMN_SCHEMA)),
            lambda c: ~is_safe_name(c["name"]) | ~F.coalesce(F.upper(c["type"]).isin(*col_types), F.lit(False)),
        ),
        lambda c: F.struct(
            F.lit("column").alias("rule"),
            F.concat_ws(" ", c["name"], c["type"]).alias("detail"),
        ),
    )
    return F.filter(F.concat(rules, bad_columns), lambda r: r.isNotNull())


def validate_tables(descriptors: DataFrame, schemes=LOCATION_SCHEMES,
                    allowed=DEFAULT_ALLOWED_FORMATS) -> DataFrame:
    """One row per violation of a descriptor: namespace, name, rule and detail."""
    return descriptors.select(
        "namespace", "name", F.explode(violations(schemes, allowed)).alias("v")
    ).select("namespace", "name", "v.rule", "v.detail")


def non_external_names(catalog_tables: DataFrame, scopes: DataFrame) -> DataFrame:
    """Names in each scope's schema that a managed table or a view holds."""
    sc = scopes.select("catalog_name", "namespace")
    t = catalog_tables.filter(F.col("table_type") != "EXTERNAL")
    return t.join(
        sc, (t["table_catalog"] == sc["catalog_name"]) & (t["table_schema"] == sc["namespace"])
    ).select("namespace", F.col("table_name").alias("name"), "table_type")


def name_conflicts(descriptors: DataFrame, catalog_tables: DataFrame, scopes: DataFrame) -> DataFrame:
    """Eligible tables whose exact name a managed table or view already holds."""
    held = non_external_names(catalog_tables, scopes)
    return descriptors.select("namespace", "name").join(held, ["namespace", "name"])


def catalog_name_collisions(descriptors: DataFrame, registered: DataFrame) -> DataFrame:
    """Table identities that become one once names are lower-cased and '-' becomes '_'."""
    pairs = descriptors.select("namespace", "name").unionByName(registered.select("namespace", "name"))
    mapped = pairs.select(
        F.replace(ascii_lower("namespace"), F.lit("-"), F.lit("_")).alias("mapped_namespace"),
        F.replace(ascii_lower("name"), F.lit("-"), F.lit("_")).alias("mapped_name"),
        F.concat_ws(".", "namespace", "name").alias("original"),
    )
    grouped = mapped.groupBy("mapped_namespace", "mapped_name").agg(
        F.array_sort(F.collect_set("original")).alias("originals")
    )
    return grouped.select(
        "mapped_namespace", "mapped_name", "originals", F.size("originals").cast("bigint").alias("count")
    ).filter(F.col("count") >= 2)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect): listed topics of the latest snapshot, their
# skip reasons, and one descriptor per name of each whole listing.  It extends
# the counted-pages CTEs of ``lakeward.sources.pages.COUNTED_PAGES_SQL``.
SCREENED_TOPICS_SQL = """,
snapshot AS (SELECT max(snapshot_id) AS s FROM topic_pages),
topic_items AS (
  SELECT snapshot_id, source_id AS cluster_id, page_no,
         unnest(from_json(json_extract(body, '$.data'), '["JSON"]')) AS item,
         unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos
  FROM topic_pages_counted WHERE good AND json_type(body, '$.data') = 'ARRAY'
),
topics AS (
  SELECT snapshot_id, cluster_id, page_no, CAST(pos AS INTEGER) AS pos,
         coalesce(json_extract_string(item, '$.spec.display_name'), '') AS name,
         json_extract_string(item, '$.spec.storage.table_path') AS location,
         coalesce(json_extract_string(item, '$.status.phase'), '') AS phase,
         from_json(json_extract(item, '$.spec.table_formats'), '["VARCHAR"]') AS formats
  FROM topic_items
),
screened_all AS (
  SELECT t.snapshot_id, t.cluster_id, s.namespace, t.page_no, t.pos, t.name, t.location, t.phase,
         CASE WHEN t.formats IS NULL OR len(t.formats) = 0 OR list_contains(t.formats, 'DELTA') THEN 'DELTA'
              ELSE upper(t.formats[1]) END AS table_format
  FROM topics t JOIN scopes s USING (cluster_id)
),
screened_all_reason AS (
  SELECT *, CASE
    WHEN location IS NULL OR location = '' THEN 'no_location'
    WHEN NOT (starts_with(location, 's3://') OR starts_with(location, 's3a://')
              OR starts_with(location, 'abfss://') OR starts_with(location, 'gs://')) THEN 'bad_scheme'
    WHEN NOT regexp_full_match(name, '[A-Za-z0-9_\\-]+') THEN 'unsafe_name'
    WHEN phase <> 'RUNNING' THEN 'not_running'
    WHEN coalesce(table_format, '') <> 'DELTA' THEN 'unsupported_format'
  END AS skip_reason
  FROM screened_all
),
screened_reason AS (
  SELECT * FROM screened_all_reason WHERE snapshot_id = (SELECT s FROM snapshot)
),
latest_tables AS (
  SELECT cluster_id, namespace, name, location, table_format FROM (
    SELECT r.*, row_number() OVER (PARTITION BY namespace, name ORDER BY page_no DESC, pos DESC) AS rn
    FROM screened_reason r JOIN listing_status l USING (cluster_id, snapshot_id)
    WHERE r.skip_reason IS NULL AND l.topics_whole
  ) WHERE rn = 1
)"""

SKIP_SUMMARY_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + """
SELECT cluster_id, namespace, coalesce(skip_reason, 'eligible') AS reason, count(*) AS topics
FROM screened_reason GROUP BY ALL
"""

LATEST_TABLES_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + """
SELECT cluster_id, namespace, name, location, table_format FROM latest_tables
"""

SCAN_TOPICS_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + """
SELECT snapshot_id, cluster_id, page_no, pos, name, location, phase, formats AS table_formats FROM topics
"""

SCREEN_TOPICS_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + """
SELECT snapshot_id, cluster_id, namespace, page_no, pos, name, location, table_format, skip_reason
FROM screened_reason
"""

NAME_CONFLICTS_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + """
SELECT l.namespace, l.name, c.table_type
FROM latest_tables l JOIN scopes s USING (cluster_id)
JOIN catalog_tables c
  ON c.table_catalog = s.catalog_name AND c.table_schema = l.namespace AND c.table_name = l.name
WHERE c.table_type <> 'EXTERNAL'
"""

RESOLVE_FORMATS_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + """
SELECT snapshot_id, cluster_id, page_no, pos, name, formats AS table_formats, table_format,
       coalesce(table_format = 'DELTA', false) AS supported
FROM (
  SELECT *, CASE WHEN formats IS NULL OR len(formats) = 0 OR list_contains(formats, 'DELTA') THEN 'DELTA'
                 ELSE upper(formats[1]) END AS table_format
  FROM topics
)
"""

# Names fold by lower-casing ASCII letters only and turning '-' into '_'.
CATALOG_NAME_COLLISIONS_SQL = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + """,
registered AS (""" + REGISTERED_TABLES_SQL + """),
identities AS (
  SELECT namespace, name FROM latest_tables UNION SELECT namespace, name FROM registered
),
folded AS (
  SELECT translate(namespace, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', 'abcdefghijklmnopqrstuvwxyz_') AS mapped_namespace,
         translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ-', 'abcdefghijklmnopqrstuvwxyz_') AS mapped_name,
         namespace || '.' || name AS original
  FROM identities
)
SELECT mapped_namespace, mapped_name, list_sort(list(DISTINCT original)) AS originals,
       count(DISTINCT original) AS count
FROM folded GROUP BY ALL HAVING count(DISTINCT original) >= 2
"""
