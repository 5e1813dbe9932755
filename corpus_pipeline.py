"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages in order.  Each is a function of the session, the
documents that the stage before has left, and the folder of corpus tables, from
which it takes labels or benchmark items.  All stages but the last return
documents with their columns as they came.  :func:`run` writes each stage's
result and reads it again for the next, so a lost executor costs one stage at
most.

Run it with ``python corpus_pipeline.py FOLDER OUTPUT``; the session must name a
shared folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.decontamination import find_near_passages
from lakeward.llm.jaccard import near_duplicates
from lakeward.llm.queries import pack_documents, table
from lakeward.llm.repeats import remove_repeats
from lakeward.llm.storage import identified, kept
from lakeward.llm.toxicity import fit_toxicity

#: Documents with a term of the lexicon and at least this probability of being toxic go.
TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the toxicity model rejects; without usable labels all stay."""
    model = fit_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return docs.where(~model.rejects(F.col("text"), TOXIC))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    rows = identified(docs, "documents")
    found = near_duplicates(rows.select(F.col("row_id").alias("id"), F.col("row.text").alias("text")))
    return rows.join(found.where("component_id = id"), F.col("row_id") == F.col("id"), "left_semi").select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the passages of 200 bytes and more that occur more than once out of the texts.

    A character that a cut has split goes too.  Every document stays, if only
    with an empty text, and a null text stays null.
    """
    text = F.when(F.col("row.text").isNotNull(), F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    changed = {"text": text, "n_chars": F.when(F.col("row.n_chars").isNotNull(), F.length(text)).cast("long")} if "n_chars" in docs.columns else {"text": text}
    return remove_repeats(docs).select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark, be it with a few words changed."""
    return find_near_passages(docs, table(spark, folder, "benchmark")).where("n_near = 0").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder`` and returns the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
