"""Queries against their equivalent SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from lakeward import queries as q
from lakeward.operators import diff as D
from lakeward.operators import screening as S
from lakeward.operators import tags as T
from lakeward.plans import reports as R
from lakeward.plans import tagplan as P
from lakeward.sources import catalog as C
from lakeward.sources import pages as G
from lakeward.sources.landed import TABLE_SCHEMAS

CASES = {
    "fetch_status": (q.fetch_status, G.FETCH_STATUS_SQL),
    "scan_registered": (q.scan_registered, C.REGISTERED_TABLES_SQL),
    "scan_table_tags": (q.scan_table_tags, C.CURRENT_TAGS_SQL),
    "read_manifest_property": (q.read_manifest_property, C.OWNED_KEYS_FROM_PROPERTY_SQL),
    "read_manifest_json": (q.read_manifest_json, C.OWNED_KEYS_FROM_DOCUMENTS_SQL),
    "skip_summary": (q.skip_summary, S.SKIP_SUMMARY_SQL),
    "latest_tables": (q.latest_tables, S.LATEST_TABLES_SQL),
    "diff_tables": (q.diff_tables, D.DIFF_TABLES_SQL),
    "table_action_counts": (q.table_action_counts, D.TABLE_ACTION_COUNTS_SQL),
    "desired_tags": (q.desired_tags, T.DESIRED_TAGS_SQL),
    "tag_plan": (q.tag_plan, P.TAG_PLAN_SQL),
    "tags_to_set": (q.tags_to_set, P.TAGS_TO_SET_SQL),
    "tags_to_unset": (q.tags_to_unset, P.TAGS_TO_UNSET_SQL),
    "tag_action_counts": (q.tag_action_counts, P.TAG_ACTION_COUNTS_SQL),
    "scan_topics": (q.scan_topics, S.SCAN_TOPICS_SQL),
    "screen_topics": (q.screen_topics, S.SCREEN_TOPICS_SQL),
    "name_conflicts": (q.name_conflicts, S.NAME_CONFLICTS_SQL),
    "detect_drift": (q.detect_drift, D.DETECT_DRIFT_SQL),
    "topic_changes": (q.topic_changes, D.TOPIC_CHANGES_SQL),
    "untagged_tables": (q.untagged_tables, T.UNTAGGED_TABLES_SQL),
    "stale_manifest_keys": (q.stale_manifest_keys, P.STALE_MANIFEST_KEYS_SQL),
    "tag_key_usage": (q.tag_key_usage, R.TAG_KEY_USAGE_SQL),
    "resolve_formats": (q.resolve_formats, S.RESOLVE_FORMATS_SQL),
    "catalog_name_collisions": (q.catalog_name_collisions, S.CATALOG_NAME_COLLISIONS_SQL),
    "tag_scope": (q.tag_scope, D.TAG_SCOPE_SQL),
    "tag_changes": (q.tag_changes, D.TAG_CHANGES_SQL),
    "classification_tags": (q.classification_tags, T.CLASSIFICATION_TAGS_SQL),
    "metadata_tags": (q.metadata_tags, T.METADATA_TAGS_SQL),
    "normalize_tag_keys": (q.normalize_tag_keys, T.NORMALIZE_TAG_KEYS_SQL),
    "tag_key_collisions": (q.tag_key_collisions, T.TAG_KEY_COLLISIONS_SQL),
    "attach_tags": (q.attach_tags, T.ATTACH_TAGS_SQL),
    "scan_entities": (q.scan_entities, T.SCAN_ENTITIES_SQL),
    "scope_entities": (q.scope_entities, T.SCOPE_ENTITIES_SQL),
    "foreign_tag_takeover": (q.foreign_tag_takeover, P.FOREIGN_TAG_TAKEOVER_SQL),
    "next_manifest": (q.next_manifest, P.NEXT_MANIFEST_SQL),
    "write_manifest": (q.write_manifest, P.WRITE_MANIFEST_SQL),
    "effective_failures": (q.effective_failures, R.EFFECTIVE_FAILURES_SQL),
    "landing_audit": (q.landing_audit, G.LANDING_AUDIT_SQL),
    "orphaned_state": (q.orphaned_state, R.ORPHANED_STATE_SQL),
}


def duck(root: str, sql: str):
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0001", "odd", "sf001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_equivalent_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    fn, sql = CASES[name]
    df = fn(spark, root)
    cols, want = duck(root, sql)
    assert cols == df.columns
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    assert got == Counter(tuple(norm(v) for v in r) for r in want)
