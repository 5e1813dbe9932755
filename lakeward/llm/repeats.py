"""Removes every byte of a passage that also occurs elsewhere in the corpus.

A passage is a string of ``length`` bytes (200 as a rule), so what matters of a
suffix array is its order through the first ``length`` bytes: suffixes that
agree that far form a group, and the groups with more than one suffix are
exactly the repeated passages.  The order is refined digit by digit, most
significant first, and suffixes that are alone drop out after each pass:

1. The first digit is half a passage long.  Of all such halves inside a passage,
   the one with the smallest hash stands for it, so equal passages have equal
   digits, and only one suffix in fifty or so has to be looked at.
2. The second digit is everything that a passage around this half can reach.
   Where two places agree in all of it, all passages there are repeated.
3. The places that differ somewhere in it are sorted once for every way in which
   a passage can lie around the half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.llm.batches import small
from lakeward.llm.bytehash import Stretches, mix
from lakeward.llm.storage import identified, kept

#: Bytes of a long text that are looked at together.
SLICE_BYTES = 1 << 19
#: Contexts of one first digit that a task sorts together; larger groups are dealt out by whole passages.
GROUP_CONTEXTS = 2_000


def digit_places(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the first digits of all passages in ``data`` start, with the hashes of the first and second digits."""
    half = length // 2
    width = length - half + 1  # halves in a passage
    places, firsts, seconds = [], [], []
    for begin in range(0, max(1, len(data) - length + 1), SLICE_BYTES):
        # the passages that start in this slice, with what lies around their halves
        low = max(0, begin - length)
        part = data[low : begin + SLICE_BYTES + 2 * length]
        if len(data) - begin < length:
            break
        hashes = Stretches(part)
        halves = hashes.windows(half)
        # the smallest of `width` neighbours, the first one if several are equal: its place is in the low bits
        least = (halves & ~np.uint64(0xFFFFF)) | np.arange(len(halves), dtype=np.uint64)
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[: span - width], least[width - span :])
        starts = least[begin - low : begin - low + SLICE_BYTES] & np.uint64(0xFFFFF)
        chosen = np.unique(starts.astype(np.int64))
        left, right = np.maximum(chosen - (length - half), 0), np.minimum(chosen + length, len(part))
        places.append(chosen + low)
        firsts.append(halves[chosen])
        seconds.append(mix(hashes.hash(left, right) + (chosen - left).astype(np.uint64) * np.uint64(1_000_003) + (right - chosen).astype(np.uint64)))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(firsts)[first], np.concatenate(seconds)[first]


def passages_around(contexts: list[bytes], lefts: np.ndarray, groups: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each start of a passage in a context, with the contexts that have one there and the passages' hashes.

    A context is the text around a first digit, of which it has ``lefts`` bytes
    before; starts count from half a passage before the digit.  Equal passages of
    one group have equal hashes.
    """
    reach = length - length // 2
    padded = np.zeros((len(contexts), reach + length), np.uint8)
    sizes = np.array([len(c) for c in contexts], np.int64)
    for row, context, left in zip(padded, contexts, lefts, strict=True):
        row[reach - left : reach - left + len(context)] = np.frombuffer(context, np.uint8)
    hashes = Stretches(padded.reshape(-1))
    base = np.arange(len(contexts)) * padded.shape[1]
    for start in range(reach + 1):
        there = np.flatnonzero((start >= reach - lefts) & (start + length <= reach - lefts + sizes))
        yield start, there, mix(hashes.hash(base[there] + start, base[there] + start + length) ^ groups[there])


def repeated_around(contexts: list[bytes], lefts: np.ndarray, groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each context, the first and last start of a passage that another context of its group has too, or -1."""
    first, last = np.full(len(contexts), -1), np.full(len(contexts), -1)
    for start, there, keys in passages_around(contexts, lefts, groups, length):
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found = there[order[np.r_[same, False] | np.r_[False, same]]] if len(there) else there
        first[found] = np.where(first[found] < 0, start, first[found])
        last[found] = start
    return first, last


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every row of ``docs`` with what is left of its text: ``row``, ``kept`` and ``removed``.

    ``row`` is the whole input row as a struct; it needs a ``text``.  Bytes are
    those of the text in UTF-8.  ``kept`` has the bytes outside all strings of
    ``length`` bytes that also start elsewhere, in this document or another;
    overlapping ones count.  It can cut a character in two.  ``removed`` lists
    the maximal removed spans as structs of ``start`` and ``stop``.  A null text
    counts as empty, and texts shorter than ``length`` stay whole.
    """
    reach = length - length // 2
    docs = identified(docs, "documents")

    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = []
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if text.is_valid and len(data := text.as_buffer()) >= length:
                    place, first, second = digit_places(np.frombuffer(data, np.uint8), length)
                    found.append((np.full(len(place), row_id), place, first.view(np.int64), second.view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["row_id", "place", "first", "second"])

    texts = docs.select("row_id", F.col("row.text").alias("text"))
    places = texts.mapInArrow(digits, "row_id long, place long, first long, second long")
    # most digits occur once; they drop out here, before anything else about them is sent or stored
    several = places.groupBy("first").count().where("count > 1")
    places = kept(places.join(several, "first", "left_semi"), "places")

    # a digit can be that of very many places: they are counted before they are dealt out, and never gathered
    alike = kept(places.groupBy("first", "second").agg(F.count(F.lit(1)).alias("alike"), F.min(F.struct("row_id", "place")).alias("one")), "digits")
    differ = alike.groupBy("first").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    sorted_places = alike.join(differ, "first").select("one.*", "first", (F.col("alike") > 1).alias("repeated"), (F.col("kinds") > GROUP_CONTEXTS).alias("large"))
    repeated = places.join(alike.where("alike > 1").select("first", "second"), ["first", "second"], "left_semi")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = []
            for row_id, text, asked in zip(batch.column("row_id").to_pylist(), batch.column("text"), batch.column("asked").to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes()
                for one in asked:
                    left = min(one["place"], reach)
                    found.append((row_id, one["place"], one["first"], one["repeated"], one["large"], left, data[one["place"] - left : one["place"] + length]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["row_id", "place", "first", "repeated", "large", "before", "context"])

    asked = sorted_places.groupBy("row_id").agg(F.collect_list(F.struct("place", "first", "repeated", "large")).alias("asked"))
    around = kept(texts.join(asked, "row_id").mapInArrow(contexts, "row_id long, place long, first long, repeated boolean, large boolean, before long, context binary"), "contexts")

    def repeats_in(held: pa.Table) -> pa.RecordBatch:
        before, row_id, place, group = (held.column(c).to_numpy() for c in ("before", "row_id", "place", "first"))
        first, last = repeated_around(held.column("context").to_pylist(), before, group.view(np.uint64), length)
        found = np.flatnonzero((first >= 0) & ~held.column("repeated").to_numpy())
        start = place[found] - reach
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (row_id[found], start + first[found], start + last[found] + length)], ["row_id", "start", "stop"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Takes the groups as they come, and holds back the last one of a batch, which may go on in the next."""
        rest: list[pa.RecordBatch] = []
        for batch in small(batches, 8192):
            held = pa.Table.from_batches([*rest, batch]).combine_chunks()
            group = held.column("first").to_numpy()
            whole = int(np.searchsorted(group, group[-1]))
            if whole:
                yield repeats_in(held.slice(0, whole))
            rest = held.slice(whole).to_batches()
        if rest:
            yield repeats_in(pa.Table.from_batches(rest))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches, 4096):
            before, row_id, place, group = (batch.column(c).to_numpy() for c in ("before", "row_id", "place", "first"))
            for start, there, keys in passages_around(batch.column("context").to_pylist(), before, group.view(np.uint64), length):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(there), start)), pa.array(row_id[there]), pa.array(place[there])], ["key", "at", "row_id", "place"])

    partly = around.where("not large").repartition("first").sortWithinPartitions("first").mapInArrow(sort, "row_id long, start long, stop long")
    # counting tells which passages are alone; what a context has besides is shared, so nothing is looked up passage by passage
    passages = around.where("large").mapInArrow(dealt, "key long, at long, row_id long, place long")
    alone = passages.groupBy("key", "at").agg(F.count(F.lit(1)).alias("found"), F.min("row_id").alias("row_id"), F.min("place").alias("place")).where("found = 1")
    starts = F.sequence(reach - F.col("before"), reach - F.col("before") + F.octet_length("context") - length)
    shared = F.array_except(starts, F.coalesce("alone", F.array().cast("array<bigint>")))
    among_many = (
        around.where("large and not repeated")
        .join(alone.groupBy("row_id", "place").agg(F.collect_list("at").alias("alone")), ["row_id", "place"], "left")
        .select("row_id", (F.col("place") - reach).alias("zero"), shared.alias("shared"))
        .where(F.size("shared") > 0)
        # the shared passages around a place all overlap
        .select("row_id", (F.col("zero") + F.array_min("shared")).alias("start"), (F.col("zero") + F.array_max("shared") + length).alias("stop"))
    )
    whole = repeated.select("row_id", F.greatest(F.col("place") - reach, F.lit(0)).alias("start"), (F.col("place") + length).alias("stop"))
    spans = whole.unionByName(partly).unionByName(among_many).groupBy("row_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            left, removed = [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                gone = _merged([(s["start"], min(s["stop"], len(data))) for s in found or []])
                edges = [0, *(x for span in gone for x in span), len(data)]
                left.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append([{"start": a, "stop": b} for a, b in gone])
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(left, pa.binary()), pa.array(removed, spans_type)], ["row", "kept", "removed"])

    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    row = docs.schema["row"].dataType.simpleString()
    return docs.select("row_id", "row", F.col("row.text").alias("text")).join(spans, "row_id", "left").mapInArrow(cut, f"row {row}, kept binary, removed array<struct<start: bigint, stop: bigint>>")
