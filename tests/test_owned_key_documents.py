"""Owned-key documents are read whole, or not at all."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeward.sources.catalog import parse_manifest_doc


def test_every_entry_of_a_document_is_read(spark):
    entry = F.concat(F.lit('"t'), "id", F.lit('": ["k", "'), "id", F.lit('"]'))
    docs = spark.range(5_000).agg(F.concat(F.lit("{"), F.concat_ws(",", F.collect_list(entry)), F.lit("}")).alias("content"))
    found = parse_manifest_doc("content")
    assert tuple(docs.select(F.size(found), F.to_json(found["t4999"])).first()) == (5_000, '["k","4999"]')


def test_unreadable_documents_have_no_entries(spark):
    docs = spark.createDataFrame([('{"a": ["x"]',), ("[1]",), ("",), (None,)], "content string")
    assert [r[0] for r in docs.select(parse_manifest_doc("content")).collect()] == [None] * 4
