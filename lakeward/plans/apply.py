"""What the plans change in the catalog's state, and the state after it.

A change log holds, for each row of a state table that is new, different or gone,
its key, its new values and whether it is ``deleted``.  Its size follows the
plan's, not the table's.  A change whose statement failed at the snapshot is not
in it, and one table's failure never blocks another.  Merging a log into a table
removes the rows it names and adds the new ones.  Logs and state tables meet in
merge joins: their files are far smaller than their rows, so the planner would take
many of them for small enough to pass whole through the driver, several times in
each run.  Data files are never read or touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.sources.catalog import MANIFEST_PROPERTY, latest_manifest_docs, parse_manifest_doc
from lakeward.sources.landed import Landed

TABLE_KEY = ["table_catalog", "table_schema", "table_name"]
TAG_KEY = ["catalog_name", "schema_name", "table_name"]

#: The columns that name a row of each state table.
STATE_KEYS = {
    "catalog_tables": TABLE_KEY,
    "table_tags": [*TAG_KEY, "tag_name"],
    "table_properties": [*TAG_KEY, "property_key"],
    "manifest_docs": ["namespace", "doc_path", "modified_at"],
}


def _with_catalog(df: DataFrame, scopes: DataFrame) -> DataFrame:
    return df.join(scopes.select("catalog_name", "namespace"), "namespace")


def applied_table_changes(plan: DataFrame, failures: DataFrame, scopes: DataFrame) -> DataFrame:
    """Table plan rows that take effect: their statement did not fail at the snapshot.

    Columns: catalog_name, namespace, name, action, location, table_format.
    """
    f = failures.groupBy("namespace", "name").agg(
        F.max(F.col("step") == "create_table").alias("create_failed"),
        F.max(F.col("step") == "drop_table").alias("drop_failed"),
    )
    p = plan.filter(F.col("action").isin("add", "update", "remove")).join(f, ["namespace", "name"], "left")
    failed = F.when(F.col("action") == "remove", F.col("drop_failed")).otherwise(F.col("create_failed"))
    return _with_catalog(p.filter(~F.coalesce(failed, F.lit(False))), scopes).select(
        "catalog_name", "namespace", "name", "action", "location", "table_format"
    )


def merge_changes(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``table`` with a change log applied; ``changes`` has at most one row for each key."""
    kept = table.join(changes.select(*key).hint("merge"), key, "left_anti").select(*table.columns)
    return kept.unionByName(changes.filter(~F.col("deleted")).select(*table.columns))


def catalog_changes(catalog_tables: DataFrame, changes: DataFrame) -> DataFrame:
    """Change log of the catalog's table list: removes deleted, updates relocated, adds registered."""
    rows = changes.select(
        F.col("catalog_name").alias("table_catalog"), F.col("namespace").alias("table_schema"),
        F.col("name").alias("table_name"), "action", "location", "table_format",
    )
    never = F.lit(None).cast("timestamp")
    new = rows.filter(F.col("action").isin("add", "remove")).select(
        *TABLE_KEY, F.lit("EXTERNAL").alias("table_type"), F.col("table_format").alias("data_source_format"),
        F.col("location").alias("comment"), never.alias("created"), never.alias("last_altered"),
        (F.col("action") == "remove").alias("deleted"),
    )
    moved = catalog_tables.join(rows.filter(F.col("action") == "update").select(*TABLE_KEY, "location").hint("merge"), TABLE_KEY).select(
        *TABLE_KEY, "table_type", "data_source_format", F.col("location").alias("comment"), "created",
        never.alias("last_altered"), F.lit(False).alias("deleted"),
    )
    return new.unionByName(moved)


def _table_rows(changes: DataFrame, actions: tuple[str, ...]) -> DataFrame:
    return changes.filter(F.col("action").isin(*actions)).select(
        "catalog_name", F.col("namespace").alias("schema_name"), F.col("name").alias("table_name")
    )


def _with_leftovers(edits: DataFrame, table: DataFrame, gone: DataFrame, key: str, value: str) -> DataFrame:
    """``edits`` and a deletion for every other row of ``table`` that belongs to the tables in ``gone``."""
    left = table.join(gone.hint("merge"), TAG_KEY, "left_semi").join(edits.select(*TAG_KEY, key).hint("merge"), [*TAG_KEY, key], "left_anti")
    return edits.unionByName(left.select(*TAG_KEY, key, F.lit(None).cast("string").alias(value), F.lit(True).alias("deleted")))


def tag_changes(table_tags: DataFrame, facts: DataFrame, changes: DataFrame, scopes: DataFrame, cleared=("remove",)) -> DataFrame:
    """Change log of the table tags.

    For a table whose set did not fail, new keys are added and changed keys
    take the desired value; for one whose unset did not fail, unset keys are
    deleted.  An add whose create failed gets no tags.  Tables whose change is one
    of ``cleared`` lose all other tags.
    """
    ok_set = F.col("action").isin("set_new", "set_changed") & ~F.col("set_failed") & ~(
        F.coalesce(F.col("table_action") == "add", F.lit(False)) & F.col("failed_create_table")
    )
    ok_unset = (F.col("action") == "unset") & ~F.col("unset_failed")
    edits = _with_catalog(facts.filter(ok_set | ok_unset), scopes).select(
        F.col("catalog_name"), F.col("namespace").alias("schema_name"), F.col("name").alias("table_name"),
        F.col("tag_key").alias("tag_name"), F.when(ok_set, F.col("tag_value")).alias("tag_value"),
        (F.col("action") == "unset").alias("deleted"),
    )
    return _with_leftovers(edits, table_tags, _table_rows(changes, cleared), "tag_name", "tag_value")


def write_manifest(summary: DataFrame, scopes: DataFrame) -> DataFrame:
    """Changed owned-key sets of tables in tag scope as the comma-joined property value."""
    s = summary.filter(F.col("in_scope") & F.col("owned_changed"))
    return _with_catalog(s, scopes).select(
        "catalog_name", "namespace", "name", F.array_join("owned_after", ",").alias("property_value")
    )


def property_changes(table_properties: DataFrame, manifest_rows: DataFrame, summary: DataFrame,
                     changes: DataFrame, cleared=("remove",)) -> DataFrame:
    """Change log of the table properties: rewritten owned-key values, and removed tables' properties gone.

    A table whose ``set_manifest`` statement failed keeps its old value, and an
    add whose create failed gets no property.  Tables whose change is one of
    ``cleared`` lose all other properties.
    """
    failed = summary.filter(
        F.coalesce(F.col("manifest_failed"), F.lit(False))
        | (F.coalesce(F.col("table_action") == "add", F.lit(False)) & F.coalesce(F.col("create_failed"), F.lit(False)))
    ).select("namespace", "name")
    writes = manifest_rows.join(failed, ["namespace", "name"], "left_anti").select(
        "catalog_name", F.col("namespace").alias("schema_name"), F.col("name").alias("table_name"),
        F.lit(MANIFEST_PROPERTY).alias("property_key"), "property_value", F.lit(False).alias("deleted"),
    )
    return _with_leftovers(writes, table_properties, _table_rows(changes, cleared), "property_key", "property_value")


def _doc_json(entries: DataFrame, salt_buckets: int) -> DataFrame:
    """(namespace, content) documents from (namespace, name, keys_json) entries.

    Entries are first rendered as JSON fragments and joined within hash
    buckets of the table name, so only the final concatenation of a few
    fragments per namespace happens in one task.
    """
    quoted = F.to_json(F.array("name"))
    frag = entries.select(
        "namespace",
        (F.abs(F.xxhash64("name")) % salt_buckets).alias("bucket"),
        F.concat(quoted.substr(F.lit(2), F.length(quoted) - 2), F.lit(":"), F.col("keys_json")).alias("frag"),
    )
    partial = frag.groupBy("namespace", "bucket").agg(F.array_join(F.collect_list("frag"), ",").alias("frag"))
    whole = partial.groupBy("namespace").agg(F.array_join(F.collect_list("frag"), ",").alias("body"))
    return whole.select("namespace", F.concat(F.lit("{"), F.col("body"), F.lit("}")).alias("content"))


def convert_manifest(owned: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Owned keys of each namespace as one JSON document {table: [keys]}, keys sorted and distinct."""
    entries = owned.groupBy("namespace", "name").agg(
        F.to_json(F.array_sort(F.collect_set("tag_key"))).alias("keys_json")
    )
    return _doc_json(entries, salt_buckets)


def write_manifest_json(manifest_docs: DataFrame, scopes: DataFrame, summary: DataFrame,
                        salt_buckets: int = 64) -> DataFrame:
    """New owned-key documents for namespaces where any reconciled table's keys changed.

    The old document's entries are kept (none if it was unreadable) and each
    reconciled table's entry is replaced by its next keys; entries are never
    pruned.
    """
    changed_ns = summary.filter(F.col("in_scope") & F.col("owned_changed")).select("namespace").distinct()
    latest = latest_manifest_docs(manifest_docs, scopes).join(changed_ns, "namespace", "left_semi")
    old_entries = latest.select("namespace", F.explode(parse_manifest_doc("content"))).select(
        "namespace", F.col("key").alias("name"), F.to_json("value").alias("keys_json"), F.lit(0).alias("src")
    )
    new_entries = summary.filter("in_scope").join(changed_ns, "namespace", "left_semi").select(
        "namespace", "name", F.to_json("owned_after").alias("keys_json"), F.lit(1).alias("src")
    )
    merged = old_entries.unionByName(new_entries).groupBy("namespace", "name").agg(
        F.max_by("keys_json", "src").alias("keys_json")
    )
    return _doc_json(merged, salt_buckets)


def document_changes(manifest_docs: DataFrame, written: DataFrame, scopes: DataFrame) -> DataFrame:
    """Change log of the owned-key documents: each one ``written`` replaces all earlier versions of its namespace's."""
    paths = manifest_docs.groupBy("namespace").agg(F.max_by("doc_path", "modified_at").alias("doc_path"))
    first = F.concat("catalog_name", F.lit("/"), "namespace", F.lit(".json"))
    new = written.join(scopes.select("namespace", "catalog_name"), "namespace").join(paths, "namespace", "left").select(
        "namespace", F.coalesce("doc_path", first).alias("doc_path"), F.current_timestamp().alias("modified_at"),
        "content", F.lit(False).alias("deleted"),
    )
    old = manifest_docs.join(written.select("namespace"), "namespace", "left_semi")
    return new.unionByName(old.select("namespace", "doc_path", "modified_at", F.lit(None).cast("string").alias("content"), F.lit(True).alias("deleted")))


def removal_changes(state: Landed, removed: DataFrame) -> dict[str, DataFrame]:
    """Change logs that drop tables (``applied_table_changes``' columns) with all their tags and properties."""
    gone = _table_rows(removed, ("remove",))
    value = F.lit(None).cast("string")

    def all_of(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.join(gone.hint("merge"), TAG_KEY, "left_semi").select(*TAG_KEY, key, value.alias(name), F.lit(True).alias("deleted"))

    return {
        "catalog_tables": catalog_changes(state.catalog_tables, removed),
        "table_tags": all_of(state.table_tags, "tag_name", "tag_value"),
        "table_properties": all_of(state.table_properties, "property_key", "property_value"),
    }
