"""The corpus pipeline over the small tables, stage by stage."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from lakeward.llm.storage import kept


def test_stages_keep_the_columns_and_drop_what_they_reject(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, left = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = kept(stage(spark, docs, sf0001), "stage")
        assert docs.dtypes == columns, name
        assert left * 0.5 < docs.count() <= left, name
        left = docs.count()
    packed = kept(corpus_pipeline.STAGES[-1][1](spark, docs, sf0001), "packed")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


@pytest.mark.parametrize("labels", [[], [(20, None), (21, None)], [(20, 0)]], ids=["no rows", "no values", "one clean document"])
def test_toxicity_stage_keeps_all_without_evidence(spark, docs, scratch, labels):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, scratch).count() == docs.count()
