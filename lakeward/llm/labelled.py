"""The bounded sample of labelled documents that classifiers are fitted on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.llm.storage import kept


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (a null id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled documents as (text, label), with their whole texts.

    ``labels`` holds the rows to learn from.  Which of them are taken depends on
    a hash of their ids alone, so the sample is the same on every run.  Rows
    without an id, a text or a label are left out, and equal texts count once.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most `rows` rows of two numbers
        .where(F.col("text").isNotNull())
        .groupBy("text")
        .agg(F.min(F.struct("doc_id", "label")).alias("first"))
        .select("first.doc_id", "text", "first.label")
        .orderBy(F.xxhash64("doc_id", "text"), "doc_id", "text")
        .limit(rows)  # an id can have many texts
    )
    # written first, as a sorted limit that is collected sends so many rows of every partition
    return kept(found, "sample").toPandas().sort_values(["doc_id", "text"])[["text", "label"]].reset_index(drop=True)
