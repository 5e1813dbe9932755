"""Rebuilds lost owned-key records from what governance has ever demanded.

A tag can only be removed if the job knows that it set it.  Where that record is
lost or unreadable, a tag whose key and value governance once demanded for the
table is taken to be the job's own; tags that never matched stay people's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.jobs.history import desired_history, whole_tag_listings
from lakeward.jobs.state import StateStore
from lakeward.plans import apply as A
from lakeward.session import materialize
from lakeward.sources import catalog as C
from lakeward.sources.landed import Landed

RECOVERED = "recovered-keys"


def tables_without_record(landed: Landed, manifest_form: str = "property") -> DataFrame:
    """Registered tables whose owned keys are unknown, which is not the same as owning none.

    A property is lost if it is absent, null or holds the message of a failed read.
    A document is lost, for all tables of its namespace, if it is absent or its newest
    version is no JSON object.
    """
    registered = C.scan_registered(landed.catalog_tables, landed.scopes).select("cluster_id", "catalog_name", "namespace", "name")
    if manifest_form == "document":
        readable = C.latest_manifest_docs(landed.manifest_docs, landed.scopes).filter(C.parse_manifest_doc("content").isNotNull())
        return registered.join(readable, "namespace", "left_anti")
    value = F.col("property_value")
    good = landed.table_properties.filter((F.col("property_key") == C.MANIFEST_PROPERTY) & value.isNotNull() & ~F.contains(value, F.lit(C.MISSING_PROPERTY_MESSAGE)))
    good = good.select("catalog_name", F.col("schema_name").alias("namespace"), F.col("table_name").alias("name"))
    return registered.join(good, ["catalog_name", "namespace", "name"], "left_anti")


def recoverable_keys(landed: Landed, manifest_form: str = "property") -> DataFrame:
    """Tags of tables without a record that governance once demanded with just this value.

    ``last_desired`` is the latest whole governance listing that did, and
    ``still_desired`` tells whether it is the latest of all.
    """
    checks = whole_tag_listings(landed)
    latest = checks.groupBy("cluster_id").agg(F.max("snapshot_id").alias("latest"))
    demanded = desired_history(landed).join(checks, ["cluster_id", "snapshot_id"], "left_semi").withColumnRenamed("topic", "name")
    demanded = demanded.groupBy("cluster_id", "name", "tag_key", "tag_value").agg(F.max("snapshot_id").alias("last_desired"))
    carried = C.scan_table_tags(landed.table_tags, landed.catalog_tables, landed.scopes).distinct()
    found = tables_without_record(landed, manifest_form).join(carried, ["namespace", "name"]).join(demanded, ["cluster_id", "name", "tag_key", "tag_value"])
    found = found.groupBy("cluster_id", "catalog_name", "namespace", "name", "tag_key").agg(F.max("last_desired").alias("last_desired"))
    return found.join(latest, "cluster_id").select("catalog_name", "namespace", "name", "tag_key", "last_desired", (F.col("last_desired") == F.col("latest")).alias("still_desired"))


def recover_owned_keys(landed: Landed, state_dir: str, manifest_form: str = "property") -> DataFrame:
    """Commit the recovered keys as records of the given form (``property`` or ``document``), and return them.

    Good records stay as they are, also those that own nothing.
    """
    found = materialize(recoverable_keys(landed, manifest_form))
    if manifest_form == "document":
        changes = {"manifest_docs": A.document_changes(landed.manifest_docs, materialize(A.convert_manifest(found)), landed.scopes)}
    else:
        changes = {"table_properties": found.groupBy("catalog_name", F.col("namespace").alias("schema_name"), F.col("name").alias("table_name")).agg(
            F.array_join(F.array_sort(F.collect_set("tag_key")), ",").alias("property_value")
        ).withColumns({"property_key": F.lit(C.MANIFEST_PROPERTY), "deleted": F.lit(False)})}
    store = StateStore(landed.spark, state_dir)
    return store.read(store.write(0, RECOVERED, {"recovered": found.drop("catalog_name")}, None, landed, changes), "recovered")
