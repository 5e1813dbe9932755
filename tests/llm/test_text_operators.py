"""Operators on texts against brute-force versions over small made-up documents."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakeward.llm import repeats
from lakeward.llm.decontamination import find_near_passages, find_passages
from lakeward.llm.jaccard import near_duplicates
from lakeward.llm.repeats import remove_repeats
from tests.llm.conftest import made_up_texts

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:  # spreads the smallest id along the links
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_duplicates(docs.withColumnRenamed("doc_id", "id")).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_near_duplicates_of_an_empty_table(no_docs):
    assert near_duplicates(no_docs.withColumnRenamed("doc_id", "id")).count() == 0


@pytest.mark.parametrize("gathered", [repeats.GROUP_CONTEXTS, 0], ids=["sorted together", "dealt by passage"])
def test_repeated_passages_match_every_window(docs, monkeypatch, gathered):
    monkeypatch.setattr(repeats, "GROUP_CONTEXTS", gathered)
    length, texts = 60, [(t or "").encode() for t in made_up_texts()]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    expected = {}
    for i, text in enumerate(texts):
        gone = {k for p in range(len(text) - length + 1) if seen[text[p : p + length]] > 1 for k in range(p, p + length)}
        expected[i] = bytes(c for k, c in enumerate(text) if k not in gone)
    found = {r.row.doc_id: r for r in remove_repeats(docs, length).collect()}
    assert {i: bytes(r.kept) for i, r in found.items()} == expected
    for i, r in found.items():
        assert sum(s.stop - s.start for s in r.removed) == len(texts[i]) - len(expected[i])


def test_repeated_passages_of_an_empty_table(no_docs):
    assert remove_repeats(no_docs).count() == 0


def test_benchmark_passages_match_every_window(spark, docs):
    texts = made_up_texts()
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    inside = split.findall(texts[22])[20:45]
    items = [(1, " ".join(inside)), (2, " ".join(inside[:4]).upper().replace("É", "é")), (3, None), (4, "..."), (5, "nowhere to be found"), (1, "one"), (None, "one"), (None, " ".join(split.findall(texts[30])[:3]))]
    expected = {}
    words = {i: split.findall((t or "").translate(_ASCII_LOWER)) for i, t in enumerate(texts)}
    for i, own in words.items():
        hit, found = set(), set()
        for item, text in items:
            theirs = split.findall((text or "").translate(_ASCII_LOWER))
            for k in range(max(1, len(theirs) - 9)) if theirs else ():
                window = theirs[k : k + 10]
                for p in range(len(own) - len(window) + 1):
                    if own[p : p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        found |= {str(item)} - {"None"}
        expected[i] = (len(own), len(hit), sorted(found))
    result = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in result} == expected
    assert sum(n > 0 for _, n, _ in expected.values()) > 1
    assert any(n > 0 and not ids for _, n, ids in expected.values())  # found by a row without an id


def test_benchmark_passages_of_empty_tables(spark, docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(no_docs, nothing).count() == 0
    assert find_passages(docs, nothing).where(F.col("n_hit") > 0).count() == 0


def test_changed_benchmark_passages_match_every_span(spark, docs):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    texts = dict(enumerate(made_up_texts()))
    passage = split.findall(texts[22].translate(_ASCII_LOWER))[20:50]
    made_up = {  # copies of the passage, altered for the test so that no ten words in a row are left
        "changed": [f"new{k}" if k % 8 == 4 else w for k, w in enumerate(passage)],
        "dropped": [w for k, w in enumerate(passage) if k % 8 != 4],
        "inserted": [x for k, w in enumerate(passage) for x in ([w, f"new{k}"] if k % 8 == 4 else [w])],
        "moved": [passage[k ^ 1] for k in range(len(passage))],
        "half": [f"new{k}" if k % 2 else w for k, w in enumerate(passage)],
    }
    texts |= {100 + i: " ".join(words) for i, words in enumerate(made_up.values())}
    items = [(1, " ".join(passage)), (2, " ".join(passage[:6])), (3, "a b a b a b a b c d"), (4, None), (5, "one")]
    phrases = {}
    for item, text in items:
        theirs = split.findall(text or "")
        for k in range(max(1, len(theirs) - 9)) if theirs else ():
            phrases.setdefault(tuple(theirs[k : k + 10]), set()).add(str(item))
    expected = {}
    for i, text in texts.items():
        own = split.findall((text or "").translate(_ASCII_LOWER))
        near = [p for p in phrases if any((Counter(own[s : s + len(p) + len(p) // 5]) & Counter(p)).total() >= len(p) - len(p) // 10 for s in range(len(own)))]
        expected[i] = (len(near), sorted(set().union(*(phrases[p] for p in near))))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {r.row.doc_id: (r.n_near, r["items"]) for r in find_near_passages(rows, benchmark).collect()} == expected
    assert [expected[100 + i][0] > 0 for i in range(5)] == [True, True, True, True, False]
    assert {r.row.doc_id for r in find_passages(rows.where("doc_id between 100 and 103"), benchmark.where("item_id = 1")).where("n_hit > 0").collect()} == set()


def test_changed_benchmark_passages_of_empty_tables(spark, docs, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_near_passages(no_docs, nothing).count() == 0
    assert find_near_passages(docs, nothing).where("n_near = 0").count() == docs.count()
