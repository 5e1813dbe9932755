"""Hands table registration over to the platform's own catalog sync.

The owned keys are committed as documents, in which the tags-only sync keeps
them, before a second version drops the registrations.  So a stop in between
leaves every table registered and nothing unowned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.jobs.state import StateStore
from lakeward.plans import apply as A
from lakeward.plans.ddl import hand_over_statements
from lakeward.session import materialize
from lakeward.sources import catalog as C
from lakeward.sources.landed import Landed

SAVED, DROPPED = "hand-over-keys", "hand-over"


def hand_over_registrations(landed: Landed, state_dir: str) -> DataFrame:
    """Save every registered table's tags and owned keys, then drop all registrations.

    One row for each table, with the statements that drop it and, once the
    platform has registered it again, restore its tags.  Managed tables, views and
    schemas that no scope covers stay.
    """
    store = StateStore(landed.spark, state_dir)
    registered = materialize(C.scan_registered(landed.catalog_tables, landed.scopes))
    owned = materialize(C.read_manifest_property(landed.table_properties, landed.catalog_tables, landed.scopes))
    tables = hand_over_statements(registered, C.scan_table_tags(landed.table_tags, landed.catalog_tables, landed.scopes), owned)
    documents = materialize(A.convert_manifest(owned))
    saved = store.write(0, SAVED, {"tables": tables}, None, landed, {
        "manifest_docs": A.document_changes(landed.manifest_docs, documents, landed.scopes)
    })
    state = store.state_of(saved, landed)
    none = F.lit(None).cast("string")
    removed = registered.select("catalog_name", "namespace", "name", F.lit("remove").alias("action"), none.alias("location"), none.alias("table_format"))
    store.write(0, DROPPED, {}, None, state, A.removal_changes(state, removed))
    return store.read(saved, "tables")
