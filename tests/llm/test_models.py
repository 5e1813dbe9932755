"""Scores and verdicts that are learned: accuracy on rows held out, and defined results for odd rows."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from lakeward.llm import queries
from lakeward.llm.labelled import training_sample
from lakeward.llm.toxicity import Lexicon, fit_toxicity, fold_text
from lakeward.llm.urls import UrlRule, judge_urls


def test_disguised_terms_match_and_exceptions_silence_them():
    lexicon = Lexicon({" blorg": 2.0}, (" blorgia ",))  # made-up words
    assert lexicon.rate("you blorg") == lexicon.rate("you BL0RG!") == lexicon.rate("you blоrg") == 1.0
    assert lexicon.rate("lovely blorgia") == lexicon.rate("ablorg") == lexicon.rate("") == lexicon.rate(None) == 0


@pytest.mark.parametrize(("query", "label", "least"), [(queries.toxicity_scores, "toxic", 0.93), (queries.quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, sf001, query, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held_out = query(spark, sf001).where("held_out").join(labels, "doc_id")
    right, bounded = held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.min(F.col("score").between(0, 1))).first()
    assert right >= least
    assert bounded


def test_scores_without_labels(spark, docs):
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.s for r in docs.select(model.score(F.col("text")).alias("s")).collect()} == {0.5}


def test_toxic_words_late_in_a_text_are_learned(spark):
    rng = random.Random(2)
    filler = [" ".join("".join(rng.choices("2689", k=9)) for _ in range(2_100)) for _ in range(80)]
    rows = [(i, f"{text} {'blorg' if i % 2 else 'lovely'}", i % 2) for i, text in enumerate(filler)]  # made-up words
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert fit_toxicity(docs.drop("toxic"), docs.drop("text")).lexicon.rate("you blorg") > 0


def test_sample_is_bounded_when_an_id_has_many_texts(spark):
    docs = spark.range(60).select(F.lit(1).alias("doc_id"), (F.col("id") % 30).cast("string").alias("text"))
    labels = spark.createDataFrame([(1, 1)], "doc_id long, toxic int")
    assert len(training_sample(docs, labels, "toxic", 10)) == 10
    assert sorted(training_sample(docs, labels, "toxic", 40)["text"]) == sorted(map(str, range(30)))


def test_url_rules_and_models(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "good.net", "/en/"), UrlRule("allow", "org")]
    urls = [f"http://spam{i}.net/win-cash-{i}" for i in range(40)] + [f"http://a.org/wiki/page-{i}" for i in range(40)]
    own = ["https://X.good.net/en/a?b", "http://good.net/de/", "http://notgood.net/en/", "http://b.com/wiki/page-7", "http://b.com/win-cash-7", "no address", None]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls + own)], "host int, url string")
    found = {r.url: r for r in judge_urls(rows.select("url", F.lit("clash").alias("rule")), rules).collect()}
    assert len(found) == rows.count()
    assert [(found[u].host, found[u].path, found[u].rule, found[u].verdict) for u in own[:3]] == [
        ("x.good.net", "/en/a", "good.net/en/", "allow"),
        ("good.net", "/de/", "net/", "block"),
        ("notgood.net", "/en/", "net/", "block"),
    ]
    assert (found[own[3]].verdict, found[own[4]].verdict) == ("allow", "block")
    assert (found["no address"].host, found["no address"].path, found["no address"].rule) == ("", "", None)
    assert (found[None].host, found[None].verdict) == ("", "block")
    assert judge_urls(rows.where("false"), rules).count() == 0


def test_exceptions_silence_the_terms_inside_them_at_any_length():
    lexicon = Lexicon({" bad ": 1.0, " worse": 2.0, " bad worse ": 4.0}, (" not bad ", " so bad worse or "))
    text = "bad. not bad, so bad worse or worse not worse; bad"
    # the first and last "bad", and the two "worse" after the second exception
    assert lexicon.rate(text) == pytest.approx((1 + 2 + 2 + 1) / len(fold_text(text).split()))
    assert lexicon.rate(f"{text} " * 50_000) == pytest.approx(lexicon.rate(text), rel=1e-3)
