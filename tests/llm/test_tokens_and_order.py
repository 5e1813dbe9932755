"""Token files, packing, shards and search: round trips, optimal small cases and brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeward.llm.packing import complete_bins, pack, token_pieces
from lakeward.llm.sharding import write_shuffled_shards
from lakeward.llm.token_files import read_token_files, write_token_files
from lakeward.llm.tokens import TextEncoder
from lakeward.llm.topk import top_k
from tests.llm.conftest import made_up_texts


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole_text_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_pieces_give_the_ids_of_whole_texts(name):
    spaces = ["a  b", " a\n b \n\n  c ", "it's\t x", "  x ́y", "<|endoftext|> a", "no"]
    texts = [*made_up_texts(), *spaces]
    found = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(tokenizer_path(name)).encode(texts)]
    assert found == whole_text_ids(name, texts)


def test_token_files_round_trip(spark, docs, scratch):
    write_token_files(docs, f"{scratch}/tokens", tokenizer_path("word_bpe_49k.json"), end_id=1)
    expected, start = {}, 0
    for i, ids in enumerate(whole_text_ids("word_bpe_49k.json", made_up_texts())):
        expected[i] = (start, [*ids, 1])
        start += len(ids) + 1
    found = read_token_files(spark, f"{scratch}/tokens").collect()
    assert {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in found} == expected


def test_token_files_of_an_empty_table(spark, no_docs, scratch):
    write_token_files(no_docs, f"{scratch}/tokens", tokenizer_path("word_bpe_49k.json"), end_id=1)
    assert read_token_files(spark, f"{scratch}/tokens").count() == 0


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """Tries every assignment of the pieces to bins."""
    best = len(lengths)

    def place(rest: list[int], bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for i, used in enumerate(bins):
            if used + rest[0] <= capacity and used not in bins[:i]:
                place(rest[1:], [*bins[:i], used + rest[0], *bins[i + 1 :]])
        place(rest[1:], [*bins, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_bin_completion_is_optimal_on_small_cases():
    rng = random.Random(3)
    for _ in range(60):
        capacity = rng.randint(8, 40)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 10))]
        found = complete_bins(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert sorted(n for filling, times in found for n in filling * times) == sorted(lengths)
        assert all(sum(filling) <= capacity for filling, _ in found)
        assert sum(times for _, times in found) == fewest_bins(lengths, capacity)


def test_bin_completion_tries_every_filling():
    lengths = [1, 2, 2, 3, 8, 16, 19, 25, 27, 42, 46, 48, 61]  # fill three sequences of 100 exactly
    found = complete_bins(np.bincount(lengths, minlength=101), 100)
    assert sum(times for _, times in found) == 3
    assert sorted(n for filling, times in found for n in filling * times) == lengths


def test_packed_sequences_hold_all_tokens_without_gaps(docs):
    capacity = 128
    pieces = pack(token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), 0, capacity), capacity).collect()
    texts, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(texts.setdefault(r.doc_id, []))
        texts[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert texts == {i: [*ids, 0] for i, ids in enumerate(whole_text_ids("byte_bpe_50k.json", made_up_texts()))}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_packing_an_empty_table(no_docs):
    assert pack(token_pieces(no_docs, tokenizer_path("byte_bpe_50k.json"), 0, 128), 128).count() == 0


def test_shards_hold_every_row_once_in_random_order(spark, docs, no_docs, scratch):
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    write_shuffled_shards(docs, [F.col("doc_id")], size, 4, f"{scratch}/shards", bucket_bytes=4_000)
    rows = spark.read.parquet(f"{scratch}/shards").orderBy("shard", "slot").collect()
    assert sorted(r.row.doc_id for r in rows) == list(range(len(made_up_texts())))
    assert [r.row.doc_id for r in rows] != list(range(len(rows)))
    by_shard = [[r.slot for r in rows if r.shard == s] for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    write_shuffled_shards(no_docs, [F.col("doc_id")], size, 4, f"{scratch}/none")


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-2, 3, (90, 3)).astype(float)  # few values, so many scores are equal
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = top_k(table.where("id % 10 = 0"), table, 4, tile_rows=16).collect()
    expected = set()
    for q in range(0, 90, 10):
        order = sorted((i for i in range(90) if i != q), key=lambda i: (-(vectors[i] @ vectors[q]), i))[:4]
        expected |= {(q, n + 1, i, vectors[i] @ vectors[q]) for n, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected
    assert top_k(table.where("false"), table, 4).count() == 0
