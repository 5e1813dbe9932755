"""Each operator on a folder of corpus tables, as a function of ``(spark, folder)``.

The tables are ``<folder>/<name>.parquet``: documents (doc_id, text, lang,
source, n_chars), labels (doc_id, quality, toxic), pages (page_id, url, html),
benchmark (item_id, text) and embeddings (vec_id, embedding).  The functions
apply an operator to its whole table and add sizes and checksums, by which two
results can be compared without moving texts.  Tokenizer files are looked up in
the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.decontamination import find_near_passages, find_passages
from lakeward.llm.jaccard import near_duplicates as link_near_duplicates
from lakeward.llm.labelled import fold
from lakeward.llm.lexical import rank_documents
from lakeward.llm.packing import pack, token_pieces
from lakeward.llm.quality import fit_quality
from lakeward.llm.repeats import remove_repeats
from lakeward.llm.sharding import write_shuffled_shards
from lakeward.llm.simhash import near_fingerprints
from lakeward.llm.storage import fresh_folder, kept
from lakeward.llm.token_files import read_token_files, write_token_files
from lakeward.llm.topk import top_k
from lakeward.llm.toxicity import fit_toxicity
from lakeward.llm.urls import UrlRule, judge_urls

#: Hosts and paths with a fixed verdict.
URL_RULES = [UrlRule("block", "net"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"), UrlRule("allow", "org", "/fr/")]
#: Tokens in a training sequence.
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _checksum(text: Column) -> Column:
    return F.crc32(F.coalesce(text.cast("binary"), F.lit(b"")))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in random order in eight shards of equal length, as written and read back."""
    docs = table(spark, folder, "documents")
    out = fresh_folder(spark, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    write_shuffled_shards(docs, [F.col("_metadata.file_name"), F.col("_metadata.row_index")], size, 8, out)
    shards = spark.read.schema("slot long, row struct<doc_id: long, text: string>, shard int").parquet(out)
    text = F.col("row.text")
    return shards.select(
        "row.doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
        _checksum(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids, written as flat files in id order and read back from them."""
    out = fresh_folder(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed into sequences; one row for each piece of a document, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=SEQUENCE_TOKENS)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learned from three of four folds of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scores = fit_toxicity(docs, labels.where(~held_out)).score(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), scores.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from two of three folds of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    scores = fit_quality(docs, labels.where(~held_out)).score(F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), scores.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that gave it, if one did."""
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many benchmark phrases every document has with few words changed or between, and of which items."""
    found = find_near_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select("row.doc_id", "n_near", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another: shingle similarity of 80 percent or more."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    return link_near_duplicates(docs).withColumnRenamed("id", "doc_id")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that also start elsewhere."""
    left = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
    return left.select(
        "row.doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by inner product in steps of 1/256, of every fiftieth vector."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & usable).select("id", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    found = top_k(whole.where(F.col("id") % 50 == 0), whole, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    found = rank_documents(docs, table(spark, folder, "benchmark"), 10)
    return found.select("search.item_id", "rank", F.col("id").alias("doc_id"), "score")


def similarity_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's similarity hash, and the group of documents whose hashes lie near one another."""
    found = near_fingerprints(table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
