"""Small landed inputs built in the tests.

All names, locations, labels and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from lakeward.sources.landed import TABLE_SCHEMAS, Landed

S = 1_796_601_600  # a snapshot id (epoch seconds)
T0 = dt.datetime(2026, 12, 7, 0, 0, 5)


def topic(name, path="s3://lake/t", phase="RUNNING", formats=("DELTA",)):
    spec = {"display_name": name, "storage": {"kind": "S3", "table_path": path}}
    if formats is not None:
        spec["table_formats"] = list(formats)
    return {"spec": spec, "status": {"phase": phase}}


def topic_body(items, next_link=None):
    meta = {"first": "https://topics.invalid/p0"}
    if next_link:
        meta["next"] = next_link
    return json.dumps({"metadata": meta, "data": items})


def entity(qualified, labels=None, metadata=None):
    e = {"qualifiedName": qualified, "tags": labels or []}
    if metadata is not None:
        e["business_metadata"] = [{"name": k, "value": v} for k, v in metadata]
    return e


def entity_body(items, errors=None):
    body = {"data": {"kafka_topic": items}}
    if errors is not None:
        body["errors"] = errors
    return json.dumps(body)


class LandedBuilder:
    """Collects rows per table and turns them into a :class:`Landed`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.rows = {name: [] for name in TABLE_SCHEMAS}
        self.scope("lkc-a", "reg-1", "cat", "ns_a")

    def scope(self, cluster, registry, catalog, namespace, environment="env-1"):
        self.rows["scopes"].append((cluster, environment, registry, catalog, namespace))
        return self

    def topic_page(self, cluster, page_no, body, status=200, snapshot=S, at=T0):
        self.rows["topic_pages"].append((snapshot, cluster, page_no, status, at, body))
        return self

    def topics(self, cluster, items, snapshot=S):
        """One whole listing of one page."""
        return self.topic_page(cluster, 0, topic_body(items), snapshot=snapshot)

    def entity_page(self, registry, page_no, body, status=200, snapshot=S, at=T0):
        self.rows["entity_pages"].append((snapshot, registry, page_no, status, at, body))
        return self

    def entities(self, registry, items, snapshot=S):
        return self.entity_page(registry, 0, entity_body(items), snapshot=snapshot)

    def table(self, catalog, schema, name, comment, table_type="EXTERNAL"):
        self.rows["catalog_tables"].append((catalog, schema, name, table_type, "DELTA", comment, T0, T0))
        return self

    def tag(self, catalog, schema, name, key, value):
        self.rows["table_tags"].append((catalog, schema, name, key, value))
        return self

    def owned(self, catalog, schema, name, value):
        self.rows["table_properties"].append((catalog, schema, name, "managed_tag_keys", value))
        return self

    def failure(self, catalog, schema, name, step, snapshot=S):
        self.rows["statement_failures"].append((snapshot, catalog, schema, name, step, T0, "PERMISSION_DENIED", "denied"))
        return self

    def build(self) -> Landed:
        return Landed(**{
            name: self.spark.createDataFrame(rows, TABLE_SCHEMAS[name]) for name, rows in self.rows.items()
        })
