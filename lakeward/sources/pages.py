"""Landed listing pages: which attempt counts, whether it parses, and whether a
listing is whole.

A *listing* is every page landed for one source (a cluster's topic listing or
a registry's governance listing) in one snapshot.  Pages arrive as raw JSON
bodies with their HTTP status; retries, duplicates, truncated bodies and
missing pages are all normal.  Removal of tables is inferred from absence, so
a listing that is not provably whole must never be mistaken for an empty one.

Bodies are parsed exactly once, with a declared schema, on the map side; only
the parsed fields travel through the one shuffle that groups the attempts of
a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import json_field_text

# One listed topic: only the fields the reconcile reads.
TOPIC_SCHEMA = (
    "struct<spec: struct<display_name: string, table_formats: array<string>, "
    "storage: struct<table_path: string>>, status: struct<phase: string>>"
)

# One governance entity.  Attributes stay JSON text until they are needed, so
# that a value of any type keeps its text and ``true`` differs from ``"true"``.
ENTITY_SCHEMA = "struct<qualifiedName: string, tags: array<string>, business_metadata: array<string>>"

# Page bodies.  ``{item}`` is the schema of one listed item.
TOPIC_BODY_SCHEMA = "struct<metadata: struct<next: string>, data: array<{item}>>"
ENTITY_BODY_SCHEMA = "struct<data: struct<kafka_topic: array<{item}>>, errors: string>"

# A governance listing is paged 500 entities at a time.
ENTITY_PAGE_SIZE = 500

# A listing whose latest page landed this long after the snapshot is late.
LATE_AFTER_SECONDS = 900

KINDS = {
    "topics": ("cluster_id", TOPIC_BODY_SCHEMA, TOPIC_SCHEMA, "page.data"),
    "entities": ("registry_id", ENTITY_BODY_SCHEMA, ENTITY_SCHEMA, "page.data.kafka_topic"),
}


def _attempt_hash() -> Column:
    return F.xxhash64(F.col("status"), F.col("body"))


def _read(schema: str) -> Column:
    """The page in ``body`` as ``page``, with ``read`` true only if the whole text is JSON.

    A field of another type than declared is null and leaves the rest of the page
    intact.  The body is wrapped in an object whose last field follows it, which
    is reached only when nothing before it breaks the syntax or is left over.
    """
    return F.from_json(F.concat(F.lit('{"page":'), "body", F.lit(',"read":true}')), f"struct<page: {schema}, read: boolean>")


def parsed_pages(pages: DataFrame, kind: str) -> DataFrame:
    """``pages`` with ``p``: for a page of status 200 whose body is one JSON object, its fields and ``items``; else null.

    An item that is no object becomes an item without fields, so that a page
    always has as many items as its body lists.
    """
    _, body, item, listed = KINDS[kind]
    found = pages.withColumn("b", F.when(F.col("status") == 200, _read(body.format(item=item))))
    as_text = _read(body.format(item="string"))
    for field in listed.split("."):
        as_text = as_text[field]
    items = F.coalesce(F.col(f"b.{listed}"), F.transform(as_text, lambda text: F.from_json(text, item)))
    page = F.col("b.page")
    extra = page["metadata"]["next"].alias("next") if kind == "topics" else page["errors"].alias("errors")
    whole = F.col("b.read") & page.isNotNull()
    return found.withColumn("p", F.when(whole, F.struct(items.alias("items"), extra))).drop("b")


def counted_pages(pages: DataFrame, kind: str) -> DataFrame:
    """One row per (snapshot_id, source_id, page_no): the attempt that counts.

    The attempt with the latest ``fetched_at`` counts; identical repeats count
    once, and differing attempts tied on ``fetched_at`` make the page bad.  A
    counted page is good when its status is 200 and its body parses as a JSON
    object (governance pages also need no ``errors``).

    Columns: snapshot_id, source_id, page_no, status, fetched_at, parses,
    good, has_next, entries, data.
    """
    source_col = KINDS[kind][0]
    h = _attempt_hash()
    rows = parsed_pages(pages, kind).select(
        "snapshot_id",
        F.col(source_col).alias("source_id"),
        "page_no",
        "status",
        "fetched_at",
        h.alias("h"),
        "p",
    )
    order_hi = F.struct(F.col("fetched_at"), F.col("h"))
    order_lo = F.struct(F.col("fetched_at"), F.bitwise_not(F.col("h")).alias("h"))
    per_page = rows.groupBy("snapshot_id", "source_id", "page_no").agg(
        F.max_by(F.struct("status", "p"), order_hi).alias("latest"),
        F.max(order_hi).alias("hi"),
        F.max(order_lo).alias("lo"),
    )
    tied = per_page["hi"]["h"] != F.bitwise_not(per_page["lo"]["h"])
    p = F.col("latest.p")
    parses = p.isNotNull()
    good = (~tied) & (F.col("latest.status") == 200) & parses
    if kind == "topics":
        has_next = p["next"].isNotNull() & (p["next"] != "")
        entries = F.size(p["items"])
    else:
        good = good & (p["errors"].isNull() | p["errors"].isin("", "[]", "{}"))
        has_next = F.lit(None).cast("boolean")
        entries = F.coalesce(F.size(p["items"]), F.lit(0))
    return per_page.select(
        "snapshot_id",
        "source_id",
        "page_no",
        F.col("latest.status").alias("status"),
        F.col("hi.fetched_at").alias("fetched_at"),
        F.coalesce(parses, F.lit(False)).alias("parses"),
        F.coalesce(good, F.lit(False)).alias("good"),
        has_next.alias("has_next"),
        entries.alias("entries"),
        p["items"].alias("data"),
    )


def listing_status(counted: DataFrame, kind: str) -> DataFrame:
    """Per listing (snapshot_id, source_id): landed pages and whether it is whole.

    A topic listing is whole when pages 0..n are all present and good, page n
    has no ``next`` link and every lower page has one.  A governance listing is
    whole when pages 0..n are good, every page below n holds exactly 500
    entities and page n fewer.
    """
    n = F.count(F.lit(1))
    last = F.max_by(F.struct("has_next", "entries"), F.col("page_no"))
    agg = counted.groupBy("snapshot_id", "source_id").agg(
        n.alias("pages"),
        F.min("page_no").alias("first_no"),
        F.max("page_no").alias("last_no"),
        F.bool_and("good").alias("all_good"),
        F.count_if(F.coalesce(F.col("has_next"), F.lit(False))).alias("with_next"),
        F.count_if(F.col("entries") == ENTITY_PAGE_SIZE).alias("full_pages"),
        last.alias("last"),
    )
    contiguous = (F.col("first_no") == 0) & (F.col("last_no") == F.col("pages") - 1)
    if kind == "topics":
        ends = (~F.coalesce(F.col("last.has_next"), F.lit(False))) & (
            F.col("with_next") == F.col("pages") - 1
        )
    else:
        ends = (F.col("last.entries") < ENTITY_PAGE_SIZE) & (
            F.col("full_pages") == F.col("pages") - 1
        )
    whole = (F.col("pages") > 0) & contiguous & F.col("all_good") & ends
    return agg.select(
        "snapshot_id", "source_id", F.col("pages").cast("int").alias("pages"),
        F.coalesce(whole, F.lit(False)).alias("whole"),
    )


def scan_topics(topic_pages: DataFrame) -> DataFrame:
    """One row per listed topic on every good counted page, in arrival order."""
    return topics_from_counted(counted_pages(topic_pages, "topics"))


def topics_from_counted(counted: DataFrame) -> DataFrame:
    return topic_fields(counted.filter("good").select(
        "snapshot_id", F.col("source_id").alias("cluster_id"), "page_no", F.posexplode("data").alias("pos", "t"),
    ))


def topic_fields(items: DataFrame, *more: str) -> DataFrame:
    """The named fields of listed topics ``t`` at ``pos`` of their page, and ``more`` columns of ``items``."""
    spec = F.col("t.spec")
    return items.select(
        "snapshot_id",
        "cluster_id",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(spec["display_name"], F.lit("")).alias("name"),
        spec["storage"]["table_path"].alias("location"),
        F.coalesce(F.col("t.status.phase"), F.lit("")).alias("phase"),
        spec["table_formats"].alias("table_formats"),
        *more,
    )


def entity_items(counted: DataFrame) -> DataFrame:
    """Entities of every good counted governance page, attributes still as JSON text."""
    good = counted.filter("good")
    return good.select(
        "snapshot_id", F.col("source_id").alias("registry_id"), "page_no",
        F.posexplode("data").alias("pos", "e"),
    ).select(
        "snapshot_id",
        "registry_id",
        "page_no",
        F.col("pos").cast("int").alias("pos"),
        F.col("e.qualifiedName").alias("qualified_name"),
        F.col("e.tags").alias("labels"),
        F.col("e.business_metadata").alias("attributes"),
    )


def scan_entities(entity_pages: DataFrame) -> DataFrame:
    """One row per governance entity on every good counted page, in arrival order.

    Attribute values are given as their compact JSON text, so a JSON string
    keeps its quotes and ``"true"`` differs from ``true``.
    """
    return entities_from_counted(counted_pages(entity_pages, "entities"))


def entities_from_counted(counted: DataFrame) -> DataFrame:
    items = entity_items(counted)
    metadata = F.transform("attributes", lambda text: F.struct(
        F.from_json(text, "name string")["name"].alias("name"), json_field_text(text, "value").alias("value_json"),
    ))
    return items.select(
        "snapshot_id", "registry_id", "page_no", "pos", "qualified_name", "labels",
        metadata.alias("metadata"),
    )


def page_quarantine(topic_pages: DataFrame, entity_pages: DataFrame) -> DataFrame:
    """Counted pages that cannot be used, with the reason, for operators to inspect."""
    return quarantine_from_counted(counted_pages(topic_pages, "topics"), counted_pages(entity_pages, "entities"))


def quarantine_from_counted(counted_topics: DataFrame, counted_entities: DataFrame) -> DataFrame:
    out = []
    for kind, counted in (("topics", counted_topics), ("entities", counted_entities)):
        c = counted.filter(~F.col("good"))
        reason = (
            F.when(F.col("status") != 200, F.lit("status"))
            .when(~F.col("parses"), F.lit("unparseable"))
            .otherwise(F.lit("rejected"))
        )
        out.append(
            c.select(
                F.lit(kind).alias("source_kind"), "source_id", "snapshot_id", "page_no",
                "status", "fetched_at", reason.alias("reason"),
            )
        )
    return out[0].unionByName(out[1])


def fetch_status(scopes: DataFrame, topic_pages: DataFrame, entity_pages: DataFrame) -> DataFrame:
    """Per scope and snapshot: whether each listing landed whole.

    Every scope has a row for every snapshot that either page table holds; a
    listing of which nothing has landed is not whole.
    """
    return status_from_counted(
        scopes, counted_pages(topic_pages, "topics"), counted_pages(entity_pages, "entities")
    )


def status_from_counted(scopes: DataFrame, counted_topics: DataFrame, counted_entities: DataFrame) -> DataFrame:
    topics = listing_status(counted_topics, "topics")
    entities = listing_status(counted_entities, "entities")
    sc = scopes.select("cluster_id", "registry_id")
    t = sc.join(topics, sc["cluster_id"] == topics["source_id"]).select(
        "cluster_id", "snapshot_id",
        F.col("whole").alias("topics_whole"), F.col("pages").alias("topic_pages"),
        F.lit(None).cast("boolean").alias("tags_whole"), F.lit(None).cast("int").alias("entity_pages"),
    )
    e = sc.join(entities, sc["registry_id"] == entities["source_id"]).select(
        "cluster_id", "snapshot_id",
        F.lit(None).cast("boolean").alias("topics_whole"), F.lit(None).cast("int").alias("topic_pages"),
        F.col("whole").alias("tags_whole"), F.col("pages").alias("entity_pages"),
    )
    none = F.lit(None)
    snapshots = topics.select("snapshot_id").union(entities.select("snapshot_id")).distinct()  # one row for each landing time
    all_pairs = sc.join(F.broadcast(snapshots)).select(
        "cluster_id", "snapshot_id", none.cast("boolean").alias("topics_whole"), none.cast("int").alias("topic_pages"),
        none.cast("boolean").alias("tags_whole"), none.cast("int").alias("entity_pages"),
    )
    return t.unionByName(e).unionByName(all_pairs).groupBy("cluster_id", "snapshot_id").agg(
        F.coalesce(F.max("topics_whole"), F.lit(False)).alias("topics_whole"),
        F.coalesce(F.max("tags_whole"), F.lit(False)).alias("tags_whole"),
        F.coalesce(F.max("topic_pages"), F.lit(0)).alias("topic_pages"),
        F.coalesce(F.max("entity_pages"), F.lit(0)).alias("entity_pages"),
    )


def landing_audit(topic_pages: DataFrame, entity_pages: DataFrame, landing_marks: DataFrame) -> DataFrame:
    """Per landed listing: retries, repeats, gaps, unreadable pages, lateness and marks."""
    parts = []
    for kind, pages in (("topics", topic_pages), ("entities", entity_pages)):
        source_col = KINDS[kind][0]
        row_id = F.struct(F.col("fetched_at"), F.length("body"), _attempt_hash())
        per_page = (
            pages.groupBy("snapshot_id", F.col(source_col).alias("source_id"), "page_no")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(row_id).alias("distinct_rows"),
                F.max("fetched_at").alias("latest"),
            )
        )
        counted = counted_pages(pages, kind)
        status = listing_status(counted, kind)
        unreadable = counted.groupBy("snapshot_id", "source_id").agg(
            F.count_if(~F.col("good")).alias("unreadable")
        )
        listing = (
            per_page.groupBy("snapshot_id", "source_id")
            .agg(
                F.sum("rows").alias("attempts"),
                F.count(F.lit(1)).alias("pages"),
                F.count_if(F.col("distinct_rows") >= 2).alias("retried"),
                F.sum(F.col("rows") - F.col("distinct_rows")).alias("repeated"),
                (F.max("page_no") + 1 - F.count(F.lit(1))).alias("missing"),
                F.max("latest").alias("latest"),
            )
            .join(unreadable, ["snapshot_id", "source_id"], "left")
            .join(status.select("snapshot_id", "source_id", "whole"), ["snapshot_id", "source_id"], "left")
            .withColumn("source_kind", F.lit(kind))
        )
        parts.append(listing)
    listings = parts[0].unionByName(parts[1])
    marks = landing_marks.groupBy("source_kind", "source_id", "snapshot_id").agg(
        F.count(F.lit(1)).alias("marks"), F.max("pages").alias("mark_pages")
    )
    joined = listings.join(marks, ["source_kind", "source_id", "snapshot_id"], "full")
    late = F.col("latest") >= F.timestamp_seconds(F.col("snapshot_id") + LATE_AFTER_SECONDS)
    return joined.select(
        "source_kind",
        "source_id",
        "snapshot_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("int").alias("pages"),
        F.coalesce(F.col("retried"), F.lit(0)).cast("int").alias("retried"),
        F.coalesce(F.col("repeated"), F.lit(0)).cast("int").alias("repeated"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("int").alias("missing"),
        F.coalesce(F.col("unreadable"), F.lit(0)).cast("int").alias("unreadable"),
        F.coalesce(late, F.lit(False)).alias("late"),
        F.coalesce(F.col("marks"), F.lit(0)).cast("int").alias("marks"),
        F.col("mark_pages").cast("int").alias("mark_pages"),
        F.coalesce(F.col("whole"), F.lit(False)).alias("whole"),
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB dialect) stating the same rules over the landed tables.
# The counted pages of each listing, then each listing's completeness.
COUNTED_PAGES_SQL = """
topic_latest AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY snapshot_id, cluster_id, page_no) AS latest_at FROM topic_pages
),
topic_counted AS (
  SELECT snapshot_id, cluster_id AS source_id, page_no,
         count(DISTINCT struct_pack(s := status, b := body)) AS variants,
         any_value(status) AS status, any_value(body) AS body
  FROM topic_latest WHERE fetched_at = latest_at GROUP BY ALL
),
topic_valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM topic_counted
),
topic_pages_counted AS (
  SELECT snapshot_id, source_id, page_no, doc AS body,
         coalesce(variants = 1 AND status = 200 AND json_type(doc) = 'OBJECT', false) AS good,
         coalesce(json_extract_string(doc, '$.metadata.next'), '') <> '' AS has_next
  FROM topic_valid
),
entity_latest AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY snapshot_id, registry_id, page_no) AS latest_at FROM entity_pages
),
entity_counted AS (
  SELECT snapshot_id, registry_id AS source_id, page_no,
         count(DISTINCT struct_pack(s := status, b := body)) AS variants,
         any_value(status) AS status, any_value(body) AS body
  FROM entity_latest WHERE fetched_at = latest_at GROUP BY ALL
),
entity_valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc FROM entity_counted
),
entity_pages_counted AS (
  SELECT snapshot_id, source_id, page_no, doc AS body,
         coalesce(variants = 1 AND status = 200 AND json_type(doc) = 'OBJECT'
                  AND coalesce(json_type(doc, '$.errors'), 'NULL') IN ('NULL', 'ARRAY')
                  AND coalesce(json_array_length(doc, '$.errors'), 0) = 0, false) AS good,
         coalesce(json_array_length(doc, '$.data.kafka_topic'), 0) AS entries
  FROM entity_valid
),
topic_listing AS (
  SELECT snapshot_id, source_id, count(*) AS pages,
         min(page_no) = 0 AND max(page_no) = count(*) - 1 AND bool_and(good)
           AND count(*) FILTER (WHERE has_next) = count(*) - 1 AND NOT arg_max(has_next, page_no) AS whole
  FROM topic_pages_counted GROUP BY ALL
),
entity_listing AS (
  SELECT snapshot_id, source_id, count(*) AS pages,
         min(page_no) = 0 AND max(page_no) = count(*) - 1 AND bool_and(good)
           AND count(*) FILTER (WHERE entries = 500) = count(*) - 1 AND arg_max(entries, page_no) < 500 AS whole
  FROM entity_pages_counted GROUP BY ALL
),
listing_status AS (
  SELECT cluster_id, snapshot_id,
         coalesce(bool_or(topics_whole), false) AS topics_whole, coalesce(bool_or(tags_whole), false) AS tags_whole,
         CAST(coalesce(max(topic_pages), 0) AS INTEGER) AS topic_pages,
         CAST(coalesce(max(entity_pages), 0) AS INTEGER) AS entity_pages
  FROM (
    SELECT s.cluster_id, t.snapshot_id, t.whole AS topics_whole, NULL AS tags_whole, t.pages AS topic_pages, NULL AS entity_pages
    FROM scopes s JOIN topic_listing t ON t.source_id = s.cluster_id
    UNION ALL
    SELECT s.cluster_id, e.snapshot_id, NULL, e.whole, NULL, e.pages
    FROM scopes s JOIN entity_listing e ON e.source_id = s.registry_id
    UNION ALL
    SELECT s.cluster_id, x.snapshot_id, NULL, NULL, NULL, NULL
    FROM scopes s CROSS JOIN (SELECT snapshot_id FROM topic_pages UNION SELECT snapshot_id FROM entity_pages) x
  ) GROUP BY ALL
)"""

FETCH_STATUS_SQL = "WITH " + COUNTED_PAGES_SQL + """
SELECT cluster_id, snapshot_id, topics_whole, tags_whole, topic_pages, entity_pages FROM listing_status
"""

# Per landed listing: attempts, retried and repeated pages, gaps below the
# highest page, unreadable counted pages, late arrival and landing marks.
LANDING_AUDIT_SQL = "WITH " + COUNTED_PAGES_SQL + """,
landed_rows AS (
  SELECT 'topics' AS source_kind, cluster_id AS source_id, snapshot_id, page_no, fetched_at,
         struct_pack(s := status, f := fetched_at, b := body) AS r
  FROM topic_pages
  UNION ALL
  SELECT 'entities', registry_id, snapshot_id, page_no, fetched_at,
         struct_pack(s := status, f := fetched_at, b := body)
  FROM entity_pages
),
listing_rows AS (
  SELECT source_kind, source_id, snapshot_id, count(*) AS attempts, count(DISTINCT page_no) AS pages,
         count(*) - count(DISTINCT struct_pack(p := page_no, r := r)) AS repeated,
         coalesce(max(page_no) + 1 - count(DISTINCT page_no), 0) AS missing,
         coalesce(epoch(max(fetched_at)) >= snapshot_id + 900, false) AS late
  FROM landed_rows GROUP BY source_kind, source_id, snapshot_id
),
retried AS (
  SELECT source_kind, source_id, snapshot_id, count(*) AS retried FROM (
    SELECT source_kind, source_id, snapshot_id, page_no FROM landed_rows
    GROUP BY source_kind, source_id, snapshot_id, page_no HAVING count(DISTINCT r) >= 2
  ) GROUP BY source_kind, source_id, snapshot_id
),
unreadable AS (
  SELECT 'topics' AS source_kind, source_id, snapshot_id, count(*) FILTER (WHERE NOT good) AS unreadable
  FROM topic_pages_counted GROUP BY source_id, snapshot_id
  UNION ALL
  SELECT 'entities', source_id, snapshot_id, count(*) FILTER (WHERE NOT good) FROM entity_pages_counted
  GROUP BY source_id, snapshot_id
),
wholes AS (
  SELECT 'topics' AS source_kind, source_id, snapshot_id, whole FROM topic_listing
  UNION ALL
  SELECT 'entities', source_id, snapshot_id, whole FROM entity_listing
),
marks AS (
  SELECT source_kind, source_id, snapshot_id, count(*) AS marks, max(pages) AS mark_pages
  FROM landing_marks GROUP BY source_kind, source_id, snapshot_id
),
listings AS (
  SELECT source_kind, source_id, snapshot_id FROM listing_rows
  UNION SELECT source_kind, source_id, snapshot_id FROM marks
)
SELECT k.source_kind, k.source_id, k.snapshot_id,
       CAST(coalesce(l.attempts, 0) AS INTEGER) AS attempts, CAST(coalesce(l.pages, 0) AS INTEGER) AS pages,
       CAST(coalesce(t.retried, 0) AS INTEGER) AS retried, CAST(coalesce(l.repeated, 0) AS INTEGER) AS repeated,
       CAST(coalesce(l.missing, 0) AS INTEGER) AS missing, CAST(coalesce(u.unreadable, 0) AS INTEGER) AS unreadable,
       coalesce(l.late, false) AS late, CAST(coalesce(m.marks, 0) AS INTEGER) AS marks, m.mark_pages,
       coalesce(w.whole, false) AS whole
FROM listings k
LEFT JOIN listing_rows l USING (source_kind, source_id, snapshot_id)
LEFT JOIN retried t USING (source_kind, source_id, snapshot_id)
LEFT JOIN unreadable u USING (source_kind, source_id, snapshot_id)
LEFT JOIN wholes w USING (source_kind, source_id, snapshot_id)
LEFT JOIN marks m USING (source_kind, source_id, snapshot_id)
"""
