"""From governance entities to one desired tag set per managed topic.

Labels become ``key = 'true'`` and named attributes ``key = value as text``;
keys are folded into the catalog's alphabet.  Within one entity an attribute
beats a label and a later item an earlier one.  Between entities of one
topic, the last entity (by page and position) that yields any tag gives the
whole set; the others are ignored, never merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import fold_tag_key, is_tag_key, normalize_tag_key, tag_value_text
from lakeward.operators.screening import SCREENED_TOPICS_SQL
from lakeward.sources.pages import COUNTED_PAGES_SQL

LABEL_VALUE = "true"

TOPIC_KEY = ["snapshot_id", "cluster_id", "topic"]
ITEM_KEY = [*TOPIC_KEY, "page_no", "pos"]


def scope_entities(entities: DataFrame, scopes: DataFrame) -> DataFrame:
    """Entities of managed clusters, with the qualified name split into cluster and topic.

    ``registry:cluster:topic`` — the topic keeps any further colons.  Names
    with fewer than three parts are dropped, as are entities of clusters that
    the page's registry does not manage for any scope.
    """
    parts = F.split(F.col("qualified_name"), ":", 3)
    e = entities.filter(F.col("qualified_name").isNotNull()).select(
        "snapshot_id", "registry_id", "page_no", "pos", "labels", "metadata",
        F.get(parts, 1).alias("cluster_id"),
        F.get(parts, 2).alias("topic"),
    ).filter(F.col("topic").isNotNull())
    sc = scopes.select("registry_id", "cluster_id")
    return e.join(sc, ["registry_id", "cluster_id"], "left_semi").select(
        "snapshot_id", "cluster_id", "topic", "page_no", "pos", "labels", "metadata"
    )


def raw_tag_keys(entities: DataFrame) -> DataFrame:
    """Every distinct raw label and attribute name of the given entities."""
    labels = entities.select(F.explode("labels").alias("raw_key"))
    names = entities.select(F.explode("metadata").alias("m")).select(F.col("m.name").alias("raw_key"))
    return labels.unionByName(names).filter(F.col("raw_key").isNotNull()).distinct()


def normalize_tag_keys(entities: DataFrame) -> DataFrame:
    """Each distinct raw key with its folded tag key, null when it must be dropped."""
    return raw_tag_keys(entities).select("raw_key", normalize_tag_key("raw_key").alias("tag_key"))


def _keyed(tags: Column) -> Column:
    """The ``tags`` whose folded key the catalog accepts and that have a value."""
    return F.filter(tags, lambda tag: is_tag_key(tag["tag_key"]) & tag["tag_value"].isNotNull())


def _label_tags() -> Column:
    """The tags of an entity's labels, in their order."""
    return _keyed(F.transform("labels", lambda raw, at: F.struct(
        at.alias("item_pos"), fold_tag_key(raw).alias("tag_key"), F.lit(LABEL_VALUE).alias("tag_value"), raw.alias("raw_key"),
    )))


def _attribute_tags() -> Column:
    """The tags of an entity's attributes, in their order."""
    return _keyed(F.transform("metadata", lambda m, at: F.struct(
        at.alias("item_pos"), fold_tag_key(m["name"]).alias("tag_key"), tag_value_text(m["value_json"]).alias("tag_value"), m["name"].alias("raw_key"),
    )))


def classification_tags(scoped: DataFrame) -> DataFrame:
    """One ``(key, 'true')`` row per non-empty label that folds to a valid key."""
    return scoped.select(*ITEM_KEY, F.inline(_label_tags()))


def metadata_tags(scoped: DataFrame) -> DataFrame:
    """One row per named, non-null attribute whose name folds to a valid key."""
    return scoped.select(*ITEM_KEY, F.inline(_attribute_tags()))


def chosen_tags(scoped: DataFrame) -> DataFrame:
    """The ``tags`` of the chosen entity of each topic as one array: labels in their order, then attributes.

    Entities without tags never win.  The choice is a plain maximum (combined
    map-side), so a topic with very many entities is never gathered into one task.
    """
    none = F.array().cast("array<struct<item_pos: int, tag_key: string, tag_value: string, raw_key: string>>")
    tags = F.concat(F.coalesce(_label_tags(), none), F.coalesce(_attribute_tags(), none))
    # no filter on the tags: it would be moved before the selection and work all of them out once more
    wins_by = F.when(F.size("tags") > 0, F.struct("page_no", "pos"))
    return scoped.select(*ITEM_KEY, tags.alias("tags")).groupBy(*TOPIC_KEY).agg(F.max_by("tags", wins_by).alias("tags"))


def desired_tags(scoped: DataFrame, with_raw_keys: bool = False) -> DataFrame:
    """One desired value per (cluster_id, topic, tag_key) and the number of items that fed it."""
    items = chosen_tags(scoped).select(*TOPIC_KEY, F.posexplode("tags").alias("at", "tag"))
    aggs = [F.max_by("tag.tag_value", "at").alias("tag_value"), F.count(F.lit(1)).alias("sources")]
    if with_raw_keys:
        aggs.append(F.array_sort(F.collect_set("tag.raw_key")).alias("raw_keys"))
    return items.groupBy(*TOPIC_KEY, F.col("tag.tag_key").alias("tag_key")).agg(*aggs)


def tag_key_collisions(scoped: DataFrame) -> DataFrame:
    """Desired keys fed by several items of the chosen entity, with the winning value."""
    d = desired_tags(scoped, with_raw_keys=True)
    return d.filter(F.col("sources") > 1).select(
        "snapshot_id", "cluster_id", "topic", "tag_key", "tag_value", "sources", "raw_keys"
    )


def attach_tags(descriptors: DataFrame, desired: DataFrame) -> DataFrame:
    """Each source table with its desired tags as a key-sorted array, empty when none."""
    sets = desired.groupBy("snapshot_id", "cluster_id", "topic").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("tag_key").alias("key"), F.col("tag_value").alias("value")))
        ).alias("tags")
    )
    d = descriptors.select("snapshot_id", "cluster_id", "namespace", "name", "location", "table_format")
    joined = d.join(
        sets,
        (d["snapshot_id"] == sets["snapshot_id"]) & (d["cluster_id"] == sets["cluster_id"])
        & (d["name"] == sets["topic"]),
        "left",
    )
    empty = F.array().cast("array<struct<key: string, value: string>>")
    return joined.select(
        d["snapshot_id"], d["cluster_id"], "namespace", "name", "location", "table_format",
        F.coalesce(F.col("tags"), empty).alias("tags"),
    )


def untagged_tables(attached: DataFrame, tags_whole_scopes: DataFrame) -> DataFrame:
    """Source tables governance gives no tag at all, in scopes whose listing was whole."""
    return attached.filter(F.size("tags") == 0).join(
        tags_whole_scopes.select("cluster_id", "snapshot_id"), ["cluster_id", "snapshot_id"], "left_semi"
    ).select("snapshot_id", "cluster_id", "namespace", "name", "location")


def desired_by_table(desired: DataFrame, scopes: DataFrame) -> DataFrame:
    """Desired tags keyed by the table they would land on: (namespace, name, tag_key, tag_value)."""
    sc = scopes.select("cluster_id", "namespace")
    return desired.join(sc, "cluster_id").select(
        "snapshot_id", "namespace", F.col("topic").alias("name"), "tag_key", "tag_value"
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect).  Key folding of a SQL expression: runs of
# separators become '_', then '_' is trimmed.  Separators: . , - = / : ' ; ( ) `
# and the characters Python counts as white space (which include U+001C..U+001F).
FOLD_KEY_SQL = r"""regexp_replace(regexp_replace({},
           '[.,=/:'';()`\x{{9}}-\x{{d}}\x{{1c}}-\x{{20}}\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}-]+',
           '_', 'g'), '^_+|_+$', '', 'g')"""

# Desired tags of every governance snapshot (``desired_all``) and of the latest
# topic snapshot (``desired``).  It extends the CTEs of ``COUNTED_PAGES_SQL``
# and ``SCREENED_TOPICS_SQL``.
DESIRED_TAGS_CTE_SQL = r""",
entity_items AS (
  SELECT snapshot_id, source_id AS registry_id, page_no,
         unnest(from_json(json_extract(body, '$.data.kafka_topic'), '["JSON"]')) AS e,
         unnest(range(CAST(json_array_length(body, '$.data.kafka_topic') AS BIGINT))) AS pos
  FROM entity_pages_counted
  WHERE good AND json_type(body, '$.data.kafka_topic') = 'ARRAY'
),
entity_named AS (
  SELECT snapshot_id, registry_id, page_no, pos, e, string_split(json_extract_string(e, '$.qualifiedName'), ':') AS parts
  FROM entity_items WHERE json_extract_string(e, '$.qualifiedName') IS NOT NULL
),
scoped_entities AS (
  SELECT n.snapshot_id, s.cluster_id, array_to_string(n.parts[3:], ':') AS topic, n.page_no, n.pos, n.e
  FROM entity_named n JOIN scopes s ON s.registry_id = n.registry_id AND s.cluster_id = n.parts[2]
  WHERE len(n.parts) >= 3
),
label_items AS (
  SELECT snapshot_id, cluster_id, topic, page_no, pos, 0 AS kind, unnest(range(len(labels))) AS item_pos,
         unnest(labels) AS raw,
         'true' AS tag_value
  FROM (SELECT *, from_json(json_extract(e, '$.tags'), '["VARCHAR"]') AS labels FROM scoped_entities)
  WHERE labels IS NOT NULL
),
meta_items AS (
  SELECT snapshot_id, cluster_id, topic, page_no, pos, 1 AS kind, unnest(range(len(meta))) AS item_pos, unnest(meta) AS m
  FROM (SELECT *, from_json(json_extract(e, '$.business_metadata'), '["JSON"]') AS meta FROM scoped_entities)
  WHERE meta IS NOT NULL
),
raw_items AS (
  SELECT snapshot_id, cluster_id, topic, page_no, pos, kind, item_pos, raw, tag_value
  FROM label_items WHERE raw IS NOT NULL AND raw <> ''
  UNION ALL
  SELECT snapshot_id, cluster_id, topic, page_no, pos, kind, item_pos, json_extract_string(m, '$.name') AS raw,
         CASE json_type(m, '$.value')
           WHEN 'VARCHAR' THEN json_extract_string(m, '$.value')
           WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(m, '$.value') = 'true' THEN 'True' ELSE 'False' END
           ELSE CAST(json_extract(m, '$.value') AS VARCHAR) END AS tag_value
  FROM meta_items
  WHERE coalesce(json_extract_string(m, '$.name'), '') <> '' AND coalesce(json_type(m, '$.value'), 'NULL') <> 'NULL'
),
keyed_items AS (
  SELECT *, """ + FOLD_KEY_SQL.format("raw") + r""" AS tag_key
  FROM raw_items
),
tag_items AS (
  SELECT * FROM keyed_items WHERE regexp_full_match(tag_key, '[A-Za-z0-9_]+')
),
chosen_entities AS (
  SELECT snapshot_id, cluster_id, topic, arg_max(page_no, CAST(page_no AS BIGINT) * 1000000000 + pos) AS page_no,
         arg_max(pos, CAST(page_no AS BIGINT) * 1000000000 + pos) AS pos
  FROM tag_items GROUP BY ALL
),
desired_all AS (
  SELECT snapshot_id, cluster_id, topic, tag_key,
         arg_max(tag_value, CAST(kind AS BIGINT) * 1000000000 + item_pos) AS tag_value, count(*) AS sources
  FROM tag_items JOIN chosen_entities USING (snapshot_id, cluster_id, topic, page_no, pos)
  GROUP BY ALL
),
desired AS (
  SELECT cluster_id, topic, tag_key, tag_value, sources FROM desired_all WHERE snapshot_id = (SELECT s FROM snapshot)
)"""

DESIRED_TAGS_SQL = ("WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + DESIRED_TAGS_CTE_SQL
                    + "\nSELECT cluster_id, topic, tag_key, tag_value, sources FROM desired\n")

UNTAGGED_TABLES_SQL = ("WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + DESIRED_TAGS_CTE_SQL + """
SELECT l.cluster_id, l.namespace, l.name, l.location
FROM latest_tables l JOIN listing_status ls
  ON ls.cluster_id = l.cluster_id AND ls.snapshot_id = (SELECT s FROM snapshot) AND ls.tags_whole
WHERE NOT EXISTS (SELECT 1 FROM desired d WHERE d.cluster_id = l.cluster_id AND d.topic = l.name)
""")

_TAGS_WITH = "WITH " + COUNTED_PAGES_SQL + SCREENED_TOPICS_SQL + DESIRED_TAGS_CTE_SQL

CLASSIFICATION_TAGS_SQL = _TAGS_WITH + """
SELECT cluster_id, topic, page_no, CAST(pos AS INTEGER) AS pos, CAST(item_pos AS INTEGER) AS item_pos, tag_key, tag_value
FROM tag_items WHERE kind = 0 AND snapshot_id = (SELECT s FROM snapshot)
"""

METADATA_TAGS_SQL = _TAGS_WITH + """
SELECT cluster_id, topic, page_no, CAST(pos AS INTEGER) AS pos, CAST(item_pos AS INTEGER) AS item_pos, tag_key, tag_value
FROM tag_items WHERE kind = 1 AND snapshot_id = (SELECT s FROM snapshot)
"""

NORMALIZE_TAG_KEYS_SQL = _TAGS_WITH + """,
raw_keys AS (
  SELECT unnest(from_json(json_extract(e, '$.tags'), '["VARCHAR"]')) AS raw FROM entity_items
  UNION
  SELECT json_extract_string(unnest(from_json(json_extract(e, '$.business_metadata'), '["JSON"]')), '$.name')
  FROM entity_items
),
folded_keys AS (
  SELECT raw, """ + FOLD_KEY_SQL.format("raw") + """ AS folded FROM raw_keys WHERE raw IS NOT NULL
)
SELECT raw AS raw_key, CASE WHEN regexp_full_match(folded, '[A-Za-z0-9_]+') THEN folded END AS tag_key
FROM folded_keys
"""

TAG_KEY_COLLISIONS_SQL = _TAGS_WITH + """
SELECT d.cluster_id, d.topic, d.tag_key, d.tag_value, d.sources, list_sort(list(DISTINCT t.raw)) AS raw_keys
FROM desired_all d
JOIN chosen_entities c USING (snapshot_id, cluster_id, topic)
JOIN tag_items t USING (snapshot_id, cluster_id, topic, page_no, pos, tag_key)
WHERE d.snapshot_id = (SELECT s FROM snapshot) AND d.sources > 1
GROUP BY d.cluster_id, d.topic, d.tag_key, d.tag_value, d.sources
"""

ATTACH_TAGS_SQL = _TAGS_WITH + """
SELECT l.cluster_id, l.namespace, l.name, l.location, l.table_format,
       coalesce((SELECT list({'key': d.tag_key, 'value': d.tag_value} ORDER BY d.tag_key)
                 FROM desired d WHERE d.cluster_id = l.cluster_id AND d.topic = l.name), []) AS tags
FROM latest_tables l
"""

_ENTITY_FIELDS = """CASE WHEN json_type(e, '$.tags') = 'ARRAY'
            THEN from_json(json_extract(e, '$.tags'), '["VARCHAR"]') END AS labels,
       CASE WHEN json_type(e, '$.business_metadata') = 'ARRAY'
            THEN list_transform(from_json(json_extract(e, '$.business_metadata'), '["JSON"]'),
                                lambda m: {'name': json_extract_string(m, '$.name'),
                                      'value_json': CASE WHEN coalesce(json_type(m, '$.value'), 'NULL') <> 'NULL'
                                                         THEN CAST(json_extract(m, '$.value') AS VARCHAR) END}) END
         AS metadata"""

SCAN_ENTITIES_SQL = _TAGS_WITH + """
SELECT snapshot_id, registry_id, page_no, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.qualifiedName') AS qualified_name, """ + _ENTITY_FIELDS + """
FROM entity_items
"""

SCOPE_ENTITIES_SQL = _TAGS_WITH + """
SELECT cluster_id, topic, page_no, CAST(pos AS INTEGER) AS pos, """ + _ENTITY_FIELDS + """
FROM scoped_entities WHERE snapshot_id = (SELECT s FROM snapshot)
"""
