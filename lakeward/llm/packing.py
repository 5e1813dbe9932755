"""Packs documents' tokens into as few training sequences as possible.

How long the pieces are is all that packing depends on, and a sequence holds a
few thousand tokens at most.  So Spark counts the pieces of each length, bin
completion finds the fillings for these counts, whatever the number of
documents, and Spark then deals the pieces out to the fillings by their number
among those of their length.

Bin completion fills one sequence at a time around the longest piece left.  It
tries the undominated fillings (those in which no piece can be swapped for a
longer one that is at hand): first the best of those found quickly, then all
others.  The first descent, which always takes the best fit, gives the first
solution; the search then goes back for a better one, gives up a branch once its
waste rules that out, and ends when the bound is met, all is searched or the
steps are used up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.batches import small
from lakeward.llm.storage import kept
from lakeward.llm.tokens import encoder, text_batches

#: Fillings tried first for one sequence, and steps of the search after its first solution.
FILLINGS, STEPS = 3, 1_000
#: Groups that the pieces of one length are numbered in, so that a frequent length is no single group.
SPREAD = 512

Filling = tuple[int, ...]


def fillings(counts: np.ndarray, capacity: int, limit: int = FILLINGS) -> list[Filling]:
    """Some undominated ways to fill a sequence around the longest piece left, least waste first.

    ``counts[n]`` is the number of pieces of length ``n``.
    """
    longest = int(np.flatnonzero(counts)[-1])
    left = counts.copy()
    left[longest] -= 1
    shortest = int(np.flatnonzero(left)[0]) if left.any() else capacity + 1
    found: dict[Filling, int] = {}
    tries = 12 * limit

    def extend(chosen: Filling, room: int, most: int) -> None:
        nonlocal tries
        tries -= 1
        at_hand = np.flatnonzero(left[1 : min(room, most) + 1])[::-1] + 1 if room >= shortest else ()
        if len(at_hand) == 0:
            # dominated if a longer piece at hand fits in place of one of these
            if not any(left[n + 1 : n + room + 1].any() for n in chosen[1:]):
                found.setdefault(chosen, room)
            return
        for n in at_hand[: 2 * limit]:
            if tries <= 0 or sum(waste == 0 for waste in found.values()) >= limit:
                return
            left[n] -= 1
            extend((*chosen, int(n)), room - int(n), int(n))
            left[n] += 1

    extend((longest,), capacity - longest, capacity)
    if not found:  # the tries ran out before a whole filling: take the longest that fits, again and again
        chosen, room = (longest,), capacity - longest
        while room >= shortest and (fits := np.flatnonzero(left[: room + 1])).size:
            left[fits[-1]] -= 1
            chosen, room = (*chosen, int(fits[-1])), room - int(fits[-1])
        found[chosen] = room
    return sorted(found, key=lambda f: (found[f], len(f), [-n for n in f]))[:limit]


def other_fillings(counts: np.ndarray, capacity: int, known: list[Filling]) -> Iterator[Filling | None]:
    """All undominated fillings around the longest piece left but the ``known`` ones; None for each one passed over."""
    longest = int(np.flatnonzero(counts)[-1])
    left = counts.copy()
    left[longest] -= 1
    chosen, room = [longest], capacity - longest
    most, extended = capacity, True  # the longest piece that may come next, and whether one was just put in
    while True:
        at_hand = np.flatnonzero(left[1 : min(room, most) + 1])
        if len(at_hand):
            most, extended = int(at_hand[-1]) + 1, True
            chosen.append(most)
            left[most] -= 1
            room -= most
            continue
        if extended:
            dominated = any(left[n + 1 : n + room + 1].any() for n in set(chosen[1:]))
            yield None if dominated or tuple(chosen) in known else tuple(chosen)
        if len(chosen) == 1:
            return
        last = chosen.pop()
        left[last] += 1
        room += last
        most, extended = last - 1, False


def lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Sequences that no packing can do without: by total length, and by pieces longer than half."""
    lengths = np.arange(len(counts))
    return max(math.ceil(int((counts * lengths).sum()) / capacity), int(counts[lengths * 2 > capacity].sum()))


def complete_bins(counts: np.ndarray, capacity: int, steps: int = STEPS) -> list[tuple[Filling, int]]:
    """Fillings, each with the number of sequences that have it, for all pieces in ``counts``.

    A filling is used as often as the pieces allow, and also once where the
    search comes back for other solutions.  Inputs that ``steps`` suffice for are
    searched in full.
    """
    counts = np.asarray(counts, np.int64)
    total, bound = int((counts * np.arange(len(counts))).sum()), lower_bound(counts, capacity)
    best: list[tuple[Filling, int]] | None = None
    fewest = 0

    def uses(left: np.ndarray, used: int, chain: tuple | None, filling: Filling) -> list[tuple]:
        most = min(int(left[n]) // filling.count(n) for n in set(filling))
        return [(left, used, chain, (filling, times)) for times in sorted({1, most})]

    start: tuple = (counts, 0, None, None)
    stack = [start]
    while stack and (best is None or (steps > 0 and fewest > bound)):
        before, used, chain, choice = stack.pop()
        steps -= best is not None
        if isinstance(choice, Iterator):  # the fillings that have not been tried here yet
            filling = next(choice, ())
            if filling != ():
                stack.append((before, used, chain, choice))
            if filling:
                stack += uses(before, used, chain, filling)
            continue
        if choice is None:
            left = before
        else:
            filling, times = choice
            left = before.copy()
            np.subtract.at(left, list(filling), times)
            used, chain = used + times, (choice, chain)
        rest = int((left * np.arange(len(left))).sum())
        if rest == 0:
            if best is None or used < fewest:
                best, fewest = [], used
                while chain:
                    best.append(chain[0])
                    chain = chain[1]
            continue
        # waste so far and the tokens left must fit in fewer sequences than the best solution has
        if best is not None and used * capacity - (total - rest) > (fewest - 1) * capacity - total:
            continue
        if best is not None and used + lower_bound(left, capacity) >= fewest:
            continue
        first = fillings(left, capacity)
        stack.append((left, used, chain, other_fillings(left, capacity, first)))
        for filling in reversed(first):
            stack += uses(left, used, chain, filling)
    return best or []


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Every document's ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut, so that all pieces but the first are full.
    Returns ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  A null
    text counts as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in small(batches, 1024):
            texts, keys = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for first, last in text_batches(texts):
                rows = []
                for key, ids in zip(keys[first:last], own.encode(texts[first:last]), strict=True):
                    ids += end
                    count = len(ids) // 4
                    edges = [0, *range(count % capacity or capacity, count + 1, capacity)]
                    rows += [(key, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Gives every row of ``pieces`` its ``sequence_id`` and its ``offset`` there.

    ``length`` is a piece's number of tokens, 1 to ``capacity``; the other
    columns stay as they are (but earlier ``sequence_id`` and ``offset`` columns
    are replaced).  Sequences have no gaps.  An empty table stays empty.
    """
    pieces = kept(pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece")).select("piece", F.col("piece.length").cast("long").alias("length"), F.pmod(F.xxhash64("piece"), F.lit(SPREAD)).alias("spread")), "pieces")
    groups = pieces.groupBy("length", "spread").count()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("count")).collect():  # one row for each length at most
        counts[length] = n

    # for each place in a filling: the first piece, by number among those of its length, that takes it
    places, sequence, taken = [], 0, np.zeros(capacity + 1, np.int64)
    for filling, times in complete_bins(counts, capacity):
        offset = 0
        for n in filling:
            places.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        key = length.to_numpy(np.int64) << 44 | number.to_numpy(np.int64)
        row = table[np.searchsorted(table[:, 0] << 44 | table[:, 1], key, "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + number.to_numpy(np.int64) - row[:, 1], "offset": row[:, 3]})

    before = Window.partitionBy("length").orderBy("spread").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "spread", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "spread").orderBy(F.xxhash64("piece"))
    numbered = pieces.withColumn("n", F.row_number().over(within) - 1).join(starts, ["length", "spread"])
    placed = numbered.select("piece", place("length", F.col("first") + F.col("n")).alias("place"))
    return placed.select("piece.*", "place.sequence_id", "place.offset")
