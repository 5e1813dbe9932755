"""Ranked search, similarity hashes and shared beginnings against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lakeward.llm import lexical
from lakeward.llm.lexical import rank_documents
from lakeward.llm.prefix_tree import SlotTable, prefix_tree
from lakeward.llm.simhash import allotted, close_pairs, fingerprint, near_fingerprints
from lakeward.llm.wordblocks import word_blocks
from tests.llm.conftest import made_up_texts

_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(t.translate(_ASCII_LOWER) for t in _TERM.findall(text or ""))


def ranked(texts: dict[int, str | None], search: str | None, k: int) -> list[tuple[int, int, int]]:
    """Rank, id and score of the best documents, each scored term by term."""
    counts = {i: terms(t) for i, t in texts.items()}
    lengths = {i: c.total() for i, c in counts.items()}
    documents, everything = sum(n > 0 for n in lengths.values()), sum(lengths.values())
    scores = Counter()
    for term, repeats in terms(search).items():
        having = [i for i, c in counts.items() if term in c]
        rarity = math.floor(1000 * math.log((2 * documents + 2) / (2 * len(having) + 1)))
        for i in having:
            scores[i] += repeats * rarity * (10**9 * counts[i][term] // (1000 * counts[i][term] + 8 * (25 + 75 * lengths[i] * documents // everything)))
    best = sorted((-score, i) for i, score in scores.items() if score > 0)[:k]
    return [(place + 1, i, -score) for place, (score, i) in enumerate(best)]


@pytest.mark.parametrize("block", [lexical.BLOCK_TEXTS, 2], ids=["one block", "several blocks"])
def test_ranked_search_matches_term_by_term_scores(spark, docs, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_TEXTS", block)
    texts = made_up_texts()
    searches = [texts[9], f"{texts[-4]} {texts[-5]}", "ONE, one?", "missing", "", None, texts[9]]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(searches)], "item_id long, text string, rank long")
    found = rank_documents(docs.withColumnRenamed("doc_id", "id"), rows, 4).collect()
    expected = {(i, *row) for i, t in enumerate(searches) for row in ranked(dict(enumerate(texts)), t, 4)}
    assert {(r.search.item_id, r["rank"], r.id, r.score) for r in found} == expected
    assert len(found) == len(expected)


def test_ranked_search_of_empty_tables(spark, docs, no_docs):
    docs, no_docs = (d.withColumnRenamed("doc_id", "id") for d in (docs, no_docs))
    assert rank_documents(no_docs, docs).count() == 0
    assert rank_documents(docs, no_docs).count() == 0


def test_sums_stay_exact_for_terms_repeated_without_end():
    weights = lexical.Weights(np.array([0, 0, 1]), np.array([0, 5000, 5000]), np.array([2**41 + 1, 3, 2**20]))
    impacts = np.array([999_999, 999_998])
    scores = lexical.exact_scores(weights, 2, np.array([0, 5000]), np.array([1, 1]), impacts, 2)
    assert scores.tolist() == [[0, (2**41 + 1) * 999_999 + 3 * 999_998], [0, 2**20 * 999_998]]


def test_words_of_long_texts_are_not_cut():
    text = ("ab  c\n" * 50 + "d" * 300 + "\t e").encode()
    assert [w for block in word_blocks(text, 7) for w in block] == text.split()


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(numbers: list[int], distance: int) -> dict[int, int]:
    """The smallest position that links between near numbers lead to, for each position."""
    found = dict(enumerate(numbers))
    root = {i: i for i in found}
    for _ in numbers:
        for a, b in combinations(found, 2):
            if (found[a] ^ found[b]).bit_count() <= distance:
                root[a] = root[b] = min(root[a], root[b])
    return root


def test_similarity_hashes_match_all_pairs(docs):
    numbers = [slow_fingerprint(t) for t in made_up_texts()]
    root = components(numbers, 2)
    found = near_fingerprints(docs.withColumnRenamed("doc_id", "id")).collect()
    assert {r.id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (n, root[i]) for i, n in enumerate(numbers)}


def test_fingerprints_of_long_texts_are_made_in_pieces(monkeypatch):
    text = "Aa bb  c " * 300
    monkeypatch.setattr("lakeward.llm.simhash.word_blocks", lambda t: word_blocks(t, 10))
    assert fingerprint(text.encode()) == slow_fingerprint(text)


@pytest.mark.parametrize(("distance", "parts"), [(2, 2), (2, 4), (3, 2), (1, 2)])
def test_close_pairs_match_all_pairs(spark, distance, parts):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 8)
    flips = [sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False)) for _ in range(160)]
    half = int(centres[0]) & ~0xFFFFFFFF  # many values share their upper half
    numbers = {int(centres[i % 8]) ^ f for i, f in enumerate(flips)} | {half | int(n) for n in rng.integers(0, 2**32, 60)} | {-1, 0, -2}
    expected = {(a, b) for a, b in combinations(sorted(numbers), 2) if ((a ^ b) % 2**64).bit_count() <= distance}
    found = close_pairs(spark.createDataFrame([(n,) for n in numbers], "fingerprint long"), distance, parts).collect()
    assert sorted((r.a, r.b) for r in found) == sorted(expected)


def test_looked_up_values_are_never_sent_to_the_driver(spark, capsys):
    close_pairs(spark.range(40).withColumnRenamed("id", "fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_allowed_differences_are_the_cheapest_that_suffice():
    costs = np.random.default_rng(1).random((50, 3, 4)).cumsum(axis=2)
    for row, numbers in zip(costs, allotted(costs, 0), strict=True):
        every = [(a, b, c) for a in range(-1, 3) for b in range(-1, 3) for c in range(-1, 3) if a + b + c == 0]
        assert numbers.sum() == 0
        assert np.isclose(sum(row[p, n + 1] for p, n in enumerate(numbers)), min(sum(row[p, n + 1] for p, n in enumerate(e)) for e in every))


def test_similarity_hashes_of_an_empty_table(no_docs):
    assert near_fingerprints(no_docs.withColumnRenamed("doc_id", "id")).count() == 0


# Made-up chat turns: shared beginnings, nulls, a repeated turn number, a repeated conversation.
CHATS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    2: [("user", "hi"), ("assistant", "hello")],
    3: [("user", "hi"), ("assistant", "é"), (None, None)],
    4: [("user", "hi"), ("assistant", "hello"), ("user", "bye")],
    5: [("assistant", "hi")],
    6: [],
    -7: [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("user", "x" * 900)],
}


def tree_rows(chats: dict) -> set:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(chats.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(all(m[:-1] != n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), leaves, saved))
    return rows


@pytest.mark.parametrize("shard_turns", [1_000_000, 3], ids=["one shard", "many shards"])
def test_prefix_tree_matches_all_beginnings(spark, shard_turns):
    rows = [(c, i or None, role, text, "own") for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "own"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, digest string")
    tree = prefix_tree(turns, spark.createDataFrame([(6,)], "conv_id long"), shard_turns)
    nodes = tree.nodes.drop("digest").collect()
    assert {tuple(r) for r in nodes} == tree_rows(CHATS)
    assert len(nodes) == len(tree_rows(CHATS))
    ends = tree.ends.join(tree.nodes.withColumnRenamed("conv_id", "first"), "digest").collect()
    assert {(r.conv_id, r.depth) for r in ends} == {(c, len(turns)) for c, turns in CHATS.items()}


def test_prefix_tree_of_an_empty_table(spark):
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).nodes.count() == 0


def test_slots_are_perfect_and_know_strangers():
    digests = np.random.default_rng(3).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = SlotTable(digests[:4000])
    assert sorted(table.slots(digests[:4000]).tolist()) == list(range(4000))
    assert (table.slots(digests[4000:]) == -1).all()
