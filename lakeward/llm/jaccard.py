"""Near-duplicate documents: an exact Jaccard join of their word shingles.

Two sets that are alike differ in few shingles.  A hash deals all possible
shingles into segments, a few more than two alike sets can differ in; so, by the
pigeonhole principle, alike sets agree in whole segments.  How many segments
there are depends on the size of the sets, in bands: a set is cut as its own band
is, and once more as the next smaller band is, to meet the sets there.

A segment can also be compared up to one shingle: each set then lists the segment
as it is and with each of its shingles left out, and this counts for two
segments.  Small sets, which have few segments, use this for all of them.

A set needn't be looked up by all its segments, only by enough of them.  It skips
those that many others share by chance and takes the cheapest ones, judged by how
often each occurs.  What is found is then verified on the whole sets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.batches import small
from lakeward.llm.bytehash import Stretches, mix
from lakeward.llm.components import connected_components
from lakeward.llm.storage import kept

#: Sets that are compared with one another in one task.
BLOCK_SETS = 1_000
#: Up to so many differences, segments are compared up to one shingle.
FEW_DIFFERENCES = 12

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; of all words if there are fewer."""
    data = np.frombuffer((text or "").encode(errors="replace").translate(_LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data], True].view(np.int8)))
    if not len(edges):
        return np.zeros(0, np.uint64)
    hashes = Stretches(data).hash(edges[::2], edges[1::2])
    run = min(words, len(hashes))
    found = np.full(len(hashes) - run + 1, run, np.uint64)
    for i in range(run):
        found *= np.uint64(0x9FB21C651E98DF25)
        found += hashes[i : len(hashes) - run + 1 + i]
    found = np.sort(mix(found))
    return found[np.r_[True, found[1:] != found[:-1]]]


def set_key(shingles: np.ndarray) -> int:
    """One number for a set of shingles."""
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


class Segments:
    """How sets of each size are cut into segments, for a least similarity in percent."""

    def __init__(self, percent: int, largest: int = 1 << 31):
        self.percent = percent
        self.lows = [1]  # the smallest size in each band; alike sets lie in one band or two neighbours
        while self.lows[-1] <= largest:
            self.lows.append(self.lows[-1] * 100 // percent + 1)

    def band(self, size: int) -> int:
        return bisect_right(self.lows, size) - 1

    def differences(self, a: int, b: int) -> int:
        """In how many shingles two alike sets of these sizes can differ."""
        return (a + b) * (100 - self.percent) // (100 + self.percent)

    def most(self, band: int) -> int:
        """In how many shingles a set of this band and an alike one, no smaller, can differ."""
        top = self.lows[band + 1] - 1
        return self.differences(top, top * 100 // self.percent)

    def cut(self, band: int) -> tuple[int, int]:
        """The number of segments, and what each counts for: 2 if compared up to one shingle, else 1."""
        most = self.most(band)
        return (most // 2 + 2, 2) if most <= FEW_DIFFERENCES else (most + 2 + most // 8, 1)

    def needed(self, size: int, band: int) -> int:
        """What the segments that a set of this size is looked up by must count for together."""
        partner = size * 100 // self.percent if band == self.band(size) else self.lows[band + 1] - 1
        return self.differences(size, partner) + 1

    def keys(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """The keys under which a set is listed in a band, and each one's segment."""
        count, worth = self.cut(band)
        segment = ((shingles >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
        values, sums = mix(shingles), np.zeros(count, np.uint64)
        np.add.at(sums, segment, values)
        segments = np.arange(count)
        if worth == 2:
            sums, segments = np.r_[sums, sums[segment] - values], np.r_[segments, segment]
        return mix(sums + (segments + (band << 32)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), segments


def _joined(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns of a whole partition."""
    held = [batch for batch in batches if batch.num_rows]
    return [column.to_numpy() for column in pa.Table.from_batches(held).columns] if held else []


def _candidates(texts: DataFrame, segments: Segments, words: int) -> DataFrame:
    """``set_id`` and ``block``: alike sets have a block in common."""
    listed = "key long, set_id long, size int, band int, segment int"

    def listing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are listed once
        for batch in small(batches):
            found = []
            for text in batch.column(0).to_pylist():
                shingles = shingle_set(text, words)
                if not len(shingles) or (key := set_key(shingles)) in seen:
                    continue
                seen.add(key)
                own = segments.band(len(shingles))
                for band in range(max(0, own - 1), own + 1):
                    keys, segment = segments.keys(shingles, band)
                    found.append((keys.view(np.int64), np.full(len(keys), key), *(np.full(len(keys), x, np.int32) for x in (len(shingles), band)), segment.astype(np.int32)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["key", "set_id", "size", "band", "segment"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves out the keys that a single set has, which are nearly all; counts the others' sets."""
        if columns := _joined(batches):
            key, set_id = columns[:2]
            order = np.lexsort((set_id, key))
            key, set_id = key[order], set_id[order]
            order = order[np.r_[True, (key[1:] != key[:-1]) | (set_id[1:] != set_id[:-1])]]
            key = columns[0][order]
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sets = np.diff(np.r_[starts, len(key)])
            many = np.repeat(sets > 1, sets)
            yield pa.RecordBatch.from_arrays([pa.array(c[order][many]) for c in columns] + [pa.array(np.repeat(sets, sets)[many])], ["key", "set_id", "size", "band", "segment", "sets"])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The keys of the cheapest segments that each set must be looked up by."""
        if columns := _joined(batches):
            frame = pd.DataFrame(dict(zip(("key", "set_id", "size", "band", "segment", "sets"), columns, strict=True)))
            cost = frame.groupby(["set_id", "size", "band", "segment"], as_index=False)["sets"].sum().sort_values(["set_id", "band", "sets", "segment"])
            kinds = cost[["size", "band"]].drop_duplicates()
            cuts = [segments.cut(b) for b in kinds["band"]]
            kinds = kinds.assign(worth=[w for _, w in cuts], all=[n * w for n, w in cuts], need=[segments.needed(s, b) for s, b in zip(kinds["size"], kinds["band"], strict=True)])
            cost = cost.merge(kinds, on=["size", "band"], how="left")
            group = cost.groupby(["set_id", "band"])["worth"]
            free = cost["all"] - group.transform("sum")  # segments that no other set shares find nothing and cost nothing
            taken = cost[free + group.cumsum() - cost["worth"] < cost["need"]]
            keys = frame.merge(taken[["set_id", "band", "segment"]], on=["set_id", "band", "segment"])["key"].unique()
            yield pa.RecordBatch.from_arrays([pa.array(keys)], ["key"])

    # a task holds its whole part in memory, so the parts are smaller than usual
    parts = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = kept(texts.mapInArrow(listing, listed).repartition(parts, "key").mapInArrow(shared, f"{listed}, sets long"), "shared-segments")
    keys = lists.repartition("set_id").mapInArrow(chosen, "key long").distinct()
    found = kept(lists.select("key", "set_id").join(keys, "key"), "segment-matches")

    # the sets of a key meet at the smallest of them, and those that meet there once more at its own smallest
    smallest = found.groupBy("key").agg(F.min("set_id").alias("block"))
    met = kept(found.join(smallest, "key").select("set_id", "block").distinct(), "blocks")
    above = met.groupBy(F.col("set_id").alias("block")).agg(F.min("block").alias("above"))
    return met.join(above, "block").select("set_id", F.col("above").alias("block")).distinct()


def alike_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between alike sets, as pairs of places: enough of them to connect all that are connected."""
    sizes = np.array([len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count[code] > 1
    number = np.cumsum(count > 1) - 1
    owner, code = owner[shared], number[code[shared]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        low, high = np.searchsorted(code, (start, start + 4096))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[low:high], code[low:high] - start] = 1
        common += has @ has.T
    alike = common * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    links, unseen = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        if unseen[first]:
            unseen[first], waiting = False, [first]
            while waiting:
                at = waiting.pop()
                new = np.flatnonzero(alike[at] & unseen)
                unseen[new] = False
                links += [(at, int(other)) for other in new]
                waiting += new.tolist()
    return links


def _links(texts: DataFrame, sets: DataFrame, candidates: DataFrame, percent: int, words: int) -> DataFrame:
    """``a`` and ``b``: links between alike sets that connect all sets that are connected within a block.

    ``texts`` has ``id`` and ``text``, ``sets`` the ``id`` of one document for each ``set_id``.
    """
    # a large block is dealt into parts, and every two parts meet in a task
    parts = candidates.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tasks = candidates.join(parts, "block").select("set_id", "block", own.alias("own"), other.alias("other"))
    wanted = tasks.groupBy("set_id").agg(F.collect_list(F.struct("block", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))).alias("tasks"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            rows = []
            for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("set_id", "text", "tasks")), strict=True):
                shingles = shingle_set(text, words)
                if set_key(shingles) == key:  # another text can have the same id
                    rows += [(t["block"], t["x"], t["y"], key, shingles.tobytes()) for t in wanted]
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["block", "x", "y", "set_id", "shingles"])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_id")
        keys = block["set_id"].to_numpy()
        found = alike_sets([np.frombuffer(s, np.uint64) for s in block["shingles"]], percent)
        return pd.DataFrame({"a": [keys[a] for a, _ in found], "b": [keys[b] for _, b in found]}, dtype="int64")

    found = texts.join(wanted.join(sets, "set_id"), "id").select("set_id", "text", "tasks").mapInArrow(hashed, "block long, x int, y int, set_id long, shingles binary")
    return found.groupBy("block", "x", "y").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """For each row of ``docs`` (``id`` and ``text``): ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the document's own
    included.  Two documents are linked when the Jaccard similarity of their sets
    of ``words``-word shingles is at least ``percent``.  Words end at ASCII white
    space, and A-Z count as a-z.  A document with fewer words is one shingle; one
    without words, or a null text, has none and is linked with nothing.  Copies
    share a component, and rows that repeat an id are documents of their own.
    """

    @F.pandas_udf("set_id long, n_shingles long")
    def measured(texts: pd.Series) -> pd.DataFrame:
        found = [(set_key(s), len(s)) for s in (shingle_set(text, words) for text in texts)]
        return pd.DataFrame(found, columns=["set_id", "n_shingles"], dtype="int64")

    docs = docs.select("id", "text")
    members = kept(docs.select("id", measured("text").alias("found")).select("id", "found.*"), "members")
    sets = members.where("n_shingles > 0 and id is not null").groupBy("set_id").agg(F.min("id").alias("id"))
    candidates = kept(_candidates(docs.where("id is not null").select("text"), Segments(percent), words), "candidates")
    roots = connected_components(_links(docs, sets, candidates, percent, words))

    rooted = kept(sets.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "id", F.coalesce("root", "set_id").alias("root")), "sets")
    named = rooted.join(rooted.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return members.join(named, "set_id", "left").select("id", "n_shingles", component.alias("component_id"))
