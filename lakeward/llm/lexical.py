"""Ranks all documents for a set of search texts by the words they share.

A document's score for a search text adds up, over the text's terms, the rarity
of the term times its impact in the document, which grows with its occurrences
and shrinks with the document's length (the BM25 formula in whole numbers).  The
search texts' own vocabulary is small, so documents are first cut down to their
counts of those terms.  Blocks of documents then become dense tiles of impacts,
which meet the tile of term weights in one matrix product each.  Products run in
float64 on numbers so small that every partial sum stays exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.batches import small
from lakeward.llm.storage import identified, kept
from lakeward.llm.topk import best
from lakeward.llm.wordblocks import word_blocks

#: Search texts worked on at once, by number and by bytes; more of them take further passes over the term counts.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 4 << 20
#: Terms and documents in a tile.
TILE_TERMS, TILE_DOCS = 4096, 1024
#: An impact is below 2**20 and a weight is cut into digits of 20 bits, so a tile's sums stay below 2**52.
DIGIT_BITS = 20

#: Bytes that belong to terms (ASCII letters and digits, and all beyond ASCII), A-Z as a-z; the others part terms.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(text: bytes, wanted: dict[bytes, int]) -> tuple[int, Counter]:
    """How many terms ``text`` has, and how often those in ``wanted`` occur, by their numbers."""
    total, found = 0, Counter()
    for words in word_blocks(text.translate(_TERM_BYTES)):
        total += len(words)
        found.update(map(wanted.get, words))
    found.pop(None, None)
    return total, found


def _blocks(searches: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The search texts in blocks that the driver can hold, whatever their number."""
    block, size = [], 0
    for row in searches.select("row_id", F.coalesce(F.col("row.text").cast("binary"), F.lit(b"")).alias("text")).toLocalIterator():
        block.append((row.row_id, bytes(row.text)))
        size += len(row.text)
        if len(block) == BLOCK_TEXTS or size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _counted(docs: DataFrame, wanted: dict[bytes, int]) -> DataFrame:
    """``id``, ``n_terms``, and ``terms`` with their ``counts``, for every document that has terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                total, found = term_counts(text.as_py() or b"", wanted)
                if total:
                    rows.append((key, total, list(found), list(found.values())))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["id", "n_terms", "terms", "counts"])

    return docs.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(count, "id long, n_terms long, terms array<int>, counts array<long>")


def _impacts(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


@dataclass
class Weights:
    """What each term is worth in each search text: entries of a sparse table, in order of their terms."""

    searches: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def tile(self, first: int, shape: tuple[int, int]) -> np.ndarray:
        """The table of all search texts by the terms from ``first`` on."""
        own = slice(*np.searchsorted(self.terms, [first, first + shape[1]]))
        tile = np.zeros(shape, np.int64)
        tile[self.searches[own], self.terms[own] - first] = self.values[own]
        return tile


def exact_scores(weights: Weights, searches: int, terms: np.ndarray, places: np.ndarray, impacts: np.ndarray, docs: int) -> np.ndarray:
    """Whole scores, search texts by documents, from the impacts of ``terms`` in the documents at ``places``."""
    scores = np.zeros((searches, docs), np.int64)
    for first in range(0, int(weights.terms.max(initial=-1)) + 1, TILE_TERMS):
        inside = (terms >= first) & (terms < first + TILE_TERMS)
        tile = np.zeros((TILE_TERMS, docs))
        tile[terms[inside] - first, places[inside]] = impacts[inside]
        used = np.flatnonzero(tile.any(axis=1))
        left, tile, shift = weights.tile(first, (searches, TILE_TERMS))[:, used], tile[used], 0
        while left.any():
            scores += ((left & ((1 << DIGIT_BITS) - 1)).astype(np.float64) @ tile).astype(np.int64) << shift
            left, shift = left >> DIGIT_BITS, shift + DIGIT_BITS
    return scores


def _top(counted: DataFrame, keys: np.ndarray, weights: Weights, documents: int, all_terms: int, k: int) -> DataFrame:
    """Each partition's ``k`` best documents for each search text, as ``row_id``, ``id`` and ``score``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.zeros(0, np.int64)] * len(keys)
        points = list(ids)
        for batch in small(batches, TILE_DOCS):
            own = batch.column("id").to_numpy()
            # whole numbers of any size: lengths times documents can exceed 64 bits
            lengths = np.array([25 + 75 * n * documents // all_terms for n in batch.column("n_terms").to_pylist()], np.int64)
            terms, counts = (pa.concat_arrays([batch.column(c).flatten()]).to_numpy() for c in ("terms", "counts"))
            places = np.repeat(np.arange(len(own)), batch.column("terms").value_lengths().to_numpy())
            scores = exact_scores(weights, len(keys), terms, places, _impacts(counts, lengths[places]), len(own))
            for at in range(len(keys)):
                some = np.flatnonzero(scores[at])
                if len(points[at]) == k:
                    some = some[scores[at][some] >= points[at][-1]]
                if len(some):
                    found, reached = np.r_[ids[at], own[some]], np.r_[points[at], scores[at][some]]
                    first = best(reached, found, k)
                    ids[at], points[at] = found[first], reached[first]
        rows = [np.repeat(keys, [len(i) for i in ids]), np.concatenate(ids), np.concatenate(points)]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["row_id", "id", "score"])

    return counted.mapInArrow(multiply, "row_id long, id long, score long")


def rank_documents(docs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every row of ``searches``: ``search`` (that row), ``rank`` from 1, ``id`` and ``score``.

    ``docs`` has ``id`` (long) and ``text``, ``searches`` has ``text`` and any
    other columns.  Terms are runs of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z as a-z; a null text has none.  A term that
    a search text repeats counts each time.  Only scores above 0 count, so a
    search text can have fewer answers or none; of equal scores the smaller id
    ranks first.  Repeated rows of either table count as rows of their own.
    Documents without an id take no part.  Texts may be of any length, but a
    search text's terms must fit in a task.
    """
    numbered = identified(searches, "searches")
    parts = []
    for block in _blocks(numbered):
        wanted: dict[bytes, int] = {}
        for _, text in block:
            for words in word_blocks(text.translate(_TERM_BYTES)):
                for word in words:
                    wanted.setdefault(word, len(wanted))
        counted = kept(_counted(docs.where("id is not null"), wanted), "term-counts")
        documents, all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # at most one row for each term of the block
        rarity = np.zeros(len(wanted), np.int64)
        for term, count in held:
            rarity[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
        entries = sorted((term, at, count) for at, (_, text) in enumerate(block) for term, count in term_counts(text, wanted)[1].items())
        terms, places, counts = np.array(entries, np.int64).reshape(-1, 3).T
        weights = Weights(places, terms, counts * rarity[terms])
        parts.append(_top(counted, np.array([key for key, _ in block]), weights, documents, all_terms, k))
    if not parts:
        return numbered.select(F.col("row").alias("search"), F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("row_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(numbered, "row_id").select(F.col("row").alias("search"), "rank", "id", "score")
