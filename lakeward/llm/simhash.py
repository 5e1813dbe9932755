"""Finds texts whose similarity hashes differ in few bits.

A text's fingerprint takes, for each of 64 bits, the value that most of its
shingles' hashes have.  To find all pairs of fingerprints that differ in a few
bits, the bits are dealt into parts.  If each part is given a number of allowed
differences, and these numbers add up to the allowed total less the number of
parts plus one, then a close pair stays within the number of at least one part.
So a fingerprint is looked up in each part under all values that its number
allows.  The numbers are chosen for each fingerprint: parts whose values are
common get a small one or are left out, and rare ones a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.batches import small
from lakeward.llm.components import connected_components
from lakeward.llm.storage import kept
from lakeward.llm.wordblocks import word_blocks

BITS = 64
#: Neighbouring bits whose values are counted together to estimate how common a value is.
COUNTED_BITS = 16
#: What looking up one value costs, in candidates.
LOOKUP = 2.0

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_EACH_BYTE = 256 * np.arange(8)


def fingerprint(text: bytes, words: int = 3) -> int:
    """The similarity hash of a text: each bit that over half of the shingles' 64-bit hashes have.

    Shingles are ``words`` neighbouring words joined by spaces, with repeats;
    a text of fewer words is one shingle, and one without words gives 0.
    """
    counts, shingles, carried = np.zeros(8 * 256, np.int64), 0, []
    for block in word_blocks(text.lower()):
        block = carried + block
        joined = b" ".join(block)
        lengths = np.fromiter(map(len, block), np.int64, len(block))
        stops = np.cumsum(lengths + 1) - 1
        starts = (stops - lengths)[: max(0, len(block) - words + 1)].tolist()
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in zip(starts, stops[words - 1 :].tolist())])
        counts += np.bincount((np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _EACH_BYTE).ravel(), minlength=8 * 256)
        shingles += len(starts)
        carried = block[len(starts) :]
    if not shingles:
        return xxhash.xxh64_intdigest(b" ".join(carried), 42) if carried else 0
    ones = np.einsum("kv,vb->kb", counts.reshape(8, 256), _BYTE_BITS)
    return int.from_bytes(np.packbits(2 * ones.ravel() > shingles).tobytes())


def grouped_bits(fingerprints: DataFrame) -> list[int]:
    """All bit numbers in an order that brings correlated bits together.

    Each of them follows the one before it with which it is most correlated.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch.column("fingerprint").to_numpy()).astype(np.float64)
            both, rows = both + bits.T @ bits, rows + len(bits)
        cells = np.append(both.ravel(), rows).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "count"])

    cells = fingerprints.select("fingerprint").mapInArrow(counted, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count"))
    found = np.zeros(BITS * BITS + 1)
    for cell, count in cells.collect():  # 4097 rows at any size
        found[cell] = count
    both, rows = found[:-1].reshape(BITS, BITS), max(1.0, found[-1])
    ones = both.diagonal() / rows
    spread = np.sqrt(np.maximum(ones * (1 - ones), 1e-12))
    alike = np.abs(both / rows - np.outer(ones, ones)) / np.outer(spread, spread)
    order, rest = [0], set(range(1, BITS))
    while rest:
        order.append(max(rest, key=lambda bit: (alike[order[-1], bit], -bit)))
        rest.remove(order[-1])
    return order


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    """One row of 64 bits, the highest first, for each fingerprint (signed 64-bit)."""
    return np.unpackbits(fingerprints.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1)


def _reordered(fingerprints: np.ndarray, order: list[int]) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(_bits(fingerprints)[:, order], axis=1)).view(">i8").ravel().astype(np.int64)


def _near_counts(fingerprints: DataFrame, most: int) -> np.ndarray:
    """For each stretch of counted bits, value and distance up to ``most``: the share of fingerprints so near to it."""
    stretches = BITS // COUNTED_BITS
    values = F.explode(F.array(*[F.shiftrightunsigned("fingerprint", BITS - COUNTED_BITS * (s + 1)).bitwiseAND((1 << COUNTED_BITS) - 1) + F.lit(s << COUNTED_BITS) for s in range(stretches)]))
    shares = np.zeros((stretches, 1 << COUNTED_BITS, most + 1))
    counts = fingerprints.select(values.alias("value")).groupBy("value").count().toArrow()  # 4 * 2**16 rows at most
    value = counts.column("value").to_numpy()
    shares[value >> COUNTED_BITS, value & ((1 << COUNTED_BITS) - 1), 0] = counts.column("count").to_numpy()
    shares /= max(1.0, shares[0].sum())
    exact, all_values = shares[:, :, 0].copy(), np.arange(1 << COUNTED_BITS)
    for distance in range(1, most + 1):
        for flipped in combinations(range(COUNTED_BITS), distance):
            shares[:, :, distance] += exact[:, all_values ^ sum(1 << bit for bit in flipped)]
    return shares


def allotted(costs: np.ndarray, total: int) -> np.ndarray:
    """For each row, the cheapest numbers of allowed differences for its parts, which add up to ``total``.

    ``costs`` has an entry for each row, part and number, from -1 (the part is
    left out) up.  The best sums are built up part by part.
    """
    rows, parts, numbers = costs.shape
    sums = {0: np.zeros(rows)}
    chosen: list[dict[int, np.ndarray]] = []
    for part in range(parts):
        tried: dict[int, list[tuple[int, np.ndarray]]] = {}
        for before, cost in sums.items():
            for number in range(-1, numbers - 1):
                tried.setdefault(before + number, []).append((number, cost + costs[:, part, number + 1]))
        sums, picks = {}, {}
        for after, options in tried.items():
            all_costs = np.stack([cost for _, cost in options])
            first = all_costs.argmin(axis=0)
            sums[after] = all_costs[first, np.arange(rows)]
            picks[after] = np.array([number for number, _ in options])[first]
        chosen.append(picks)
    found, left = np.zeros((rows, parts), np.int64), np.full(rows, total)
    for part in reversed(range(parts)):
        for after, numbers_picked in chosen[part].items():
            own = left == after
            found[own, part] = numbers_picked[own]
        left = left - found[:, part]
    return found


def close_pairs(fingerprints: DataFrame, distance: int = 2, parts: int = 2) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct 64-bit ``fingerprint`` values that differ in at most ``distance`` bits.

    With two parts of 32 bits a value is rare even among billions of
    fingerprints, and most need 34 lookups at the default distance.  ``parts`` is
    2 or 4.
    """
    width = BITS // parts
    order = grouped_bits(fingerprints)

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(_reordered(own, order))], ["own", "fingerprint"])

    grouped = kept(fingerprints.select("fingerprint").mapInArrow(reorder, "own long, fingerprint long"), "fingerprints")
    near, count = _near_counts(grouped, distance), grouped.count()
    masks = [[sum(1 << bit for bit in flipped) for flipped in combinations(range(width), d)] for d in range(distance + 1)]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 8192):
            own = batch.column("fingerprint").to_numpy()
            pieces = np.ascontiguousarray(own.astype(">i8")).view(">u2").reshape(len(own), -1).astype(np.int64)
            costs = np.zeros((len(own), parts, distance + 2))
            for part in range(parts):
                within = np.zeros((len(own), distance + 1))
                within[:, 0] = 1  # the share at each distance, one counted stretch after the other
                for stretch in range(part * width // COUNTED_BITS, (part + 1) * width // COUNTED_BITS):
                    shares = near[stretch, pieces[:, stretch]]
                    within = np.stack([sum(within[:, d] * shares[:, e - d] for d in range(e + 1)) for e in range(distance + 1)], axis=1)
                lookups = np.cumsum([len(m) for m in masks])
                costs[:, part, 1:] = np.cumsum(within, axis=1) * count + LOOKUP * lookups
            numbers = allotted(costs, distance - parts + 1)
            yield pa.RecordBatch.from_arrays([batch.column("own"), batch.column("fingerprint"), pa.array(list(numbers.astype(np.int32)), pa.list_(pa.int32()))], ["own", "fingerprint", "numbers"])

    part = F.posexplode(F.array(*[F.shiftrightunsigned("fingerprint", BITS - width * (p + 1)).bitwiseAND((1 << width) - 1) for p in range(parts)])).alias("part", "value")
    stored = grouped.select("own", part)
    asking = grouped.mapInArrow(choose, "own long, fingerprint long, numbers array<int>").select("own", "numbers", part)
    allowed = F.array(*[F.array(*[F.lit(m).cast("long") for near_by in masks[: d + 1] for m in near_by]) for d in range(distance + 1)])
    asked = asking.where(F.col("numbers")[F.col("part")] >= 0).select(F.col("own").alias("other"), "part", "value", F.explode(F.get(allowed, F.col("numbers")[F.col("part")])).alias("mask"))
    asked = asked.select("other", "part", F.col("value").bitwiseXOR(F.col("mask")).alias("value"))
    # a fingerprint asks for dozens of values, so what looks small enough to broadcast is not
    met = stored.join(asked.hint("merge"), ["part", "value"]).where((F.col("own") != F.col("other")) & (F.bit_count(F.col("own").bitwiseXOR(F.col("other"))) <= distance))
    return met.select(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b")).distinct()


def near_fingerprints(docs: DataFrame, distance: int = 2, words: int = 3) -> DataFrame:
    """For each row of ``docs`` (``id`` long, ``text``): ``id``, its ``fingerprint`` (long) and ``component_id``.

    Texts are linked when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Words end at ASCII white space, and A-Z count as a-z.  Texts that
    are null or have no words have fingerprint 0 and are linked like any other.
    Rows that repeat an id are documents of their own; rows without an id are
    linked too, but give no component its name.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(text or b"", words) for text in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    members = kept(docs.select("id", hashed(F.col("text").cast("binary")).alias("fingerprint")), "members")
    distinct = kept(members.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    roots = connected_components(close_pairs(distinct.select("fingerprint"), distance))
    rooted = kept(distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")), "rooted")
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("fingerprint", "component_id")
    return members.join(named, "fingerprint").select("id", "fingerprint", "component_id")
