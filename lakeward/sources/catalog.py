"""The catalog's side: registered tables, their tags and the keys the job owns.

The catalog is read as whole tables in one pass each, joined to the scopes,
instead of one query per table.  ``scopes`` is a dimension table with one row
per managed cluster; the joins to it are left to the planner, which broadcasts
it when its measured size is under the broadcast threshold and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import is_safe_name

MANIFEST_PROPERTY = "managed_tag_keys"

# A property read that failed lands as this message instead of a value.
MISSING_PROPERTY_MESSAGE = "does not have property"


def scan_registered(catalog_tables: DataFrame, scopes: DataFrame) -> DataFrame:
    """External tables registered in each scope's catalog schema.

    The location is kept in the table comment; a null comment becomes ''.
    Names that are not plain identifiers are left out.
    """
    sc = scopes.select("cluster_id", "catalog_name", "namespace")
    t = catalog_tables.filter(F.col("table_type") == "EXTERNAL").filter(is_safe_name("table_name"))
    return t.join(
        sc,
        (t["table_catalog"] == sc["catalog_name"]) & (t["table_schema"] == sc["namespace"]),
    ).select(
        "cluster_id",
        "catalog_name",
        "namespace",
        F.col("table_name").alias("name"),
        F.coalesce(F.col("comment"), F.lit("")).alias("location"),
    )


def _registered_keys(catalog_tables: DataFrame, scopes: DataFrame) -> DataFrame:
    return scan_registered(catalog_tables, scopes).select("catalog_name", "namespace", "name")


def scan_table_tags(table_tags: DataFrame, catalog_tables: DataFrame, scopes: DataFrame) -> DataFrame:
    """Current tags of every registered table; a null value becomes ''."""
    reg = _registered_keys(catalog_tables, scopes)
    t = table_tags.select(
        F.col("catalog_name"),
        F.col("schema_name").alias("namespace"),
        F.col("table_name").alias("name"),
        F.col("tag_name").alias("tag_key"),
        F.coalesce(F.col("tag_value"), F.lit("")).alias("tag_value"),
    )
    return t.join(reg, ["catalog_name", "namespace", "name"], "left_semi").drop("catalog_name")


def manifest_keys(value):
    """Owned keys from a comma-joined property value, as an array column.

    Empty items are dropped and repeats count once; items are not trimmed.
    A null value, '' and a failed-read message give no keys.
    """
    v = F.col(value) if isinstance(value, str) else value
    usable = v.isNotNull() & ~F.contains(v, F.lit(MISSING_PROPERTY_MESSAGE))
    keys = F.array_distinct(F.array_remove(F.split(v, ","), ""))
    return F.when(usable, keys).otherwise(F.array().cast("array<string>"))


def read_manifest_property(table_properties: DataFrame, catalog_tables: DataFrame, scopes: DataFrame) -> DataFrame:
    """Tag keys the job owns on each registered table, from the table property."""
    reg = _registered_keys(catalog_tables, scopes)
    p = table_properties.filter(F.col("property_key") == MANIFEST_PROPERTY).select(
        "catalog_name",
        F.col("schema_name").alias("namespace"),
        F.col("table_name").alias("name"),
        F.explode(manifest_keys("property_value")).alias("tag_key"),
    )
    return (
        p.join(reg, ["catalog_name", "namespace", "name"], "left_semi")
        .drop("catalog_name")
        .dropDuplicates(["namespace", "name", "tag_key"])
    )


def latest_manifest_docs(manifest_docs: DataFrame, scopes: DataFrame) -> DataFrame:
    """The newest saved owned-keys document of each scope namespace (content may be unreadable)."""
    docs = manifest_docs.join(scopes.select("namespace"), "namespace", "left_semi")
    return docs.groupBy("namespace").agg(
        F.max_by(F.col("content"), F.col("modified_at")).alias("content"),
        F.max("modified_at").alias("modified_at"),
    )


def parse_manifest_doc(content) -> "F.Column":
    """The document's entries as ``map<string, variant>`` when it is a JSON object, else null.

    Only the entries become variants, which have a size limit; the document has none.
    """
    c = F.col(content) if isinstance(content, str) else content
    return F.from_json(c, "map<string, variant>")


def doc_entries(latest_docs: DataFrame) -> DataFrame:
    """(namespace, name, items) for every document entry whose value is an array."""
    parsed = latest_docs.select("namespace", parse_manifest_doc("content").alias("doc"))
    entries = parsed.select("namespace", F.explode("doc"))
    return entries.select(
        "namespace",
        F.col("key").alias("name"),
        F.try_variant_get("value", "$", "array<variant>").alias("items"),
    ).filter(F.col("items").isNotNull())


def read_manifest_json(manifest_docs: DataFrame, scopes: DataFrame) -> DataFrame:
    """Owned keys from the newest per-namespace document, keyed by bare table name.

    An unreadable newest document means the namespace owns nothing; an older
    version is never used instead.  Non-array entries and non-string items are
    ignored.
    """
    entries = doc_entries(latest_manifest_docs(manifest_docs, scopes))
    items = entries.select("namespace", "name", F.explode("items").alias("value"))
    keys = items.filter(F.schema_of_variant(F.col("value")) == "STRING").select(
        "namespace", "name", F.variant_get(F.col("value"), "$", "string").alias("tag_key")
    )
    return keys.dropDuplicates(["namespace", "name", "tag_key"])


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) over the landed tables.
REGISTERED_TABLES_SQL = """
SELECT s.cluster_id, s.catalog_name, s.namespace, c.table_name AS name, coalesce(c.comment, '') AS location
FROM catalog_tables c JOIN scopes s ON c.table_catalog = s.catalog_name AND c.table_schema = s.namespace
WHERE c.table_type = 'EXTERNAL' AND regexp_full_match(c.table_name, '[A-Za-z0-9_\\-]+')
"""

CURRENT_TAGS_SQL = """
WITH registered AS (""" + REGISTERED_TABLES_SQL + """)
SELECT t.schema_name AS namespace, t.table_name AS name, t.tag_name AS tag_key, coalesce(t.tag_value, '') AS tag_value
FROM table_tags t JOIN registered r
  ON t.catalog_name = r.catalog_name AND t.schema_name = r.namespace AND t.table_name = r.name
"""

OWNED_KEYS_FROM_PROPERTY_SQL = """
WITH registered AS (""" + REGISTERED_TABLES_SQL + """)
SELECT DISTINCT namespace, name, tag_key FROM (
  SELECT p.schema_name AS namespace, p.table_name AS name, unnest(string_split(p.property_value, ',')) AS tag_key
  FROM table_properties p JOIN registered r
    ON p.catalog_name = r.catalog_name AND p.schema_name = r.namespace AND p.table_name = r.name
  WHERE p.property_key = 'managed_tag_keys' AND p.property_value IS NOT NULL
    AND NOT contains(p.property_value, 'does not have property')
) WHERE tag_key <> ''
"""

OWNED_KEYS_FROM_DOCUMENTS_SQL = """
WITH latest AS (
  SELECT namespace, arg_max(content, modified_at) AS content
  FROM manifest_docs WHERE namespace IN (SELECT namespace FROM scopes) GROUP BY ALL
),
docs AS (
  SELECT namespace, content FROM latest WHERE json_valid(content) AND json_type(content) = 'OBJECT'
),
entries AS (
  SELECT namespace, unnest(json_keys(content)) AS name, content FROM docs
),
arrays AS (
  SELECT namespace, name,
         json_extract(content, '/' || replace(replace(name, '~', '~0'), '/', '~1')) AS items FROM entries
),
items AS (
  SELECT namespace, name, unnest(from_json(items, '["JSON"]')) AS item FROM arrays WHERE json_type(items) = 'ARRAY'
)
SELECT DISTINCT namespace, name, json_extract_string(item, '$') AS tag_key FROM items WHERE json_type(item) = 'VARCHAR'
"""
