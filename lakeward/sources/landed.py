"""The landed inputs of a reconcile, read with declared schemas.

A caller lands the topic-listing pages, the governance pages and the catalog's
own listings as Parquet tables; :func:`load_landed` reads one folder of them.
Every table is read with an explicit schema, so a missing or unreadable state
table fails the job instead of being taken as empty.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_SCHEMAS: dict[str, str] = {
    "scopes": (
        "cluster_id string, environment_id string, registry_id string, "
        "catalog_name string, namespace string"
    ),
    "topic_pages": (
        "snapshot_id bigint, cluster_id string, page_no int, status int, "
        "fetched_at timestamp, body string"
    ),
    "entity_pages": (
        "snapshot_id bigint, registry_id string, page_no int, status int, "
        "fetched_at timestamp, body string"
    ),
    "catalog_tables": (
        "table_catalog string, table_schema string, table_name string, table_type string, "
        "data_source_format string, comment string, created timestamp, last_altered timestamp"
    ),
    "table_tags": (
        "catalog_name string, schema_name string, table_name string, tag_name string, "
        "tag_value string"
    ),
    "table_properties": (
        "catalog_name string, schema_name string, table_name string, property_key string, "
        "property_value string"
    ),
    "manifest_docs": "namespace string, doc_path string, modified_at timestamp, content string",
    "statement_failures": (
        "snapshot_id bigint, catalog_name string, schema_name string, table_name string, "
        "step string, failed_at timestamp, error_class string, message string"
    ),
    "landing_marks": (
        "snapshot_id bigint, source_kind string, source_id string, pages int, "
        "landed_at timestamp"
    ),
}

# The tables that hold catalog state; a reconcile writes new versions of these.
STATE_TABLES = ("catalog_tables", "table_tags", "table_properties", "manifest_docs")


@dataclass(frozen=True)
class Landed:
    """One consistent set of reconcile inputs, as DataFrames.

    ``version`` names the committed version that the state tables were read from;
    None means that they are the landed ones.
    """

    scopes: DataFrame
    topic_pages: DataFrame
    entity_pages: DataFrame
    catalog_tables: DataFrame
    table_tags: DataFrame
    table_properties: DataFrame
    manifest_docs: DataFrame
    statement_failures: DataFrame
    landing_marks: DataFrame
    version: str | None = None

    def replace(self, version: str | None = None, **tables: DataFrame) -> "Landed":
        """A copy with some tables swapped, e.g. the next catalog state and the ``version`` it comes from."""
        own = version if any(name in STATE_TABLES for name in tables) else self.version
        return dataclasses.replace(self, version=own, **tables)

    @property
    def spark(self) -> SparkSession:
        return self.scopes.sparkSession


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load_landed(spark: SparkSession, root: str, **overrides: DataFrame) -> Landed:
    """Read ``<root>/<table>.parquet`` for every input table.

    Keyword arguments replace single tables, for example a scopes table that
    restricts the run to some clusters.
    """
    tables = {
        name: overrides[name] if name in overrides else read_table(spark, f"{root}/{name}.parquet", name)
        for name in TABLE_SCHEMAS
    }
    return Landed(**tables)
