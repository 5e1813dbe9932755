"""Exact search for the nearest vectors by inner product, in tiles.

Queries and candidates are packed into tiles of a few thousand vectors.  Every
query tile meets every candidate tile once, as one matrix product; each product
keeps only the best candidates of each query, a task merges the lists of its
tiles, and Spark merges what the tasks have kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a tile.
TILE_ROWS = 4096


def _tiles(vectors: DataFrame, prefix: str, rows: int) -> DataFrame:
    """``vectors`` (id long, vector array of double) as tiles of about ``rows``: one to a partition, in two binary columns."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if held:
            tile = pd.concat(held)
            yield pd.DataFrame({"ids": [tile["id"].to_numpy("<i8").tobytes()], "parts": [np.stack(tile["vector"]).astype("<f8").tobytes()]})

    tiles = max(1, math.ceil(vectors.count() / rows))
    return vectors.select("id", "vector").repartition(tiles).mapInPandas(pack, "ids binary, parts binary").toDF(f"{prefix}_ids", f"{prefix}_parts")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, best first; of equal scores the smaller id wins."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def top_k(queries: DataFrame, candidates: DataFrame, k: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, itself left out.

    Both tables have ``id`` (long) and ``vector`` (array of double); vectors of
    the two sides must have one length, and a query has all candidates if there
    are fewer than ``k``.  Ids should be unique: rows that repeat a query's id
    are one query, and its best answers are taken from all of them.  The result
    has ``query_id``, ``rank`` from 1, ``id`` and ``score`` (double; exact for
    whole numbers below 2**53).  Empty tables give an empty result.
    """

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for query_ids, query_parts, ids, parts in batch.itertuples(index=False):
                q, c = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                left, right = np.frombuffer(query_parts, "<f8").reshape(len(q), -1), np.frombuffer(parts, "<f8").reshape(len(c), -1)
                for start in range(0, len(q), 256):  # bounds the matrix of scores
                    for key, scores in zip(q[start : start + 256].tolist(), left[start : start + 256] @ right.T, strict=True):
                        scores[c == key] = -np.inf
                        places = best(scores, c, k)
                        places = places[scores[places] > -np.inf]
                        found, points = c[places], scores[places]
                        if key in kept:
                            found, points = np.r_[kept[key][0], found], np.r_[kept[key][1], points]
                            places = best(points, found, k)
                            found, points = found[places], points[places]
                        kept[key] = found, points
        for key, (found, points) in kept.items():
            yield pd.DataFrame({"query_id": key, "id": found, "score": points})

    pairs = _tiles(queries, "query", tile_rows).crossJoin(_tiles(candidates, "candidate", tile_rows))
    lists = pairs.select("query_ids", "query_parts", "candidate_ids", "candidate_parts").mapInPandas(multiply, "query_id long, id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return lists.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
