"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns; a conversation passes the nodes of
all its beginnings, from the root, which has no turns, to its own end.  Every
beginning is known by a digest that is made from the one before it.

Conversations are dealt into shards of bounded size by their id, so a very common
first turn is spread over all of them.  A shard numbers its distinct beginnings
with a minimal perfect hash, keeps their facts in flat arrays under these numbers,
and adds values up from the longest beginnings to their parents.  The shards'
tables are then added up by digest.  This is done twice: first for the members of
each node, and then, when all members are known, for what lies below it; there
each node is counted in the one shard that holds its smallest member.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeward.llm.bytehash import mix
from lakeward.llm.storage import kept

#: Turns in a shard, about; a turn takes some 200 bytes of a task's memory.
SHARD_TURNS = 1_000_000

_ROOT = bytes(16)
_SHARD = "shard int, slot int, parent int, digest binary, depth long, text_bytes long, n_convs long, ended array<long>, conv_id long"


class SlotTable:
    """A minimal perfect hash: gives ``n`` distinct digests the numbers 0 to ``n`` - 1.

    Each level hashes the digests that are left into twice as many places and
    settles those that are alone in theirs.  A digest's slot is the count of
    settled places before its own.  Slots hold their digests, so that one which is
    not in the table is found out.
    """

    def __init__(self, digests: np.ndarray):
        self._levels: list[np.ndarray] = []
        left, settled = digests, []
        while len(left):
            places = self._places(left, len(self._levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self._levels.append(alone)
            settled.append((places[alone[places]], left[alone[places]]))
            left = left[~alone[places]]
        self._before = np.cumsum([0] + [int(alone.sum()) for alone in self._levels])
        self._ranks = [np.cumsum(alone) - 1 for alone in self._levels]
        self.digests = np.zeros_like(digests)
        for level, (places, keys) in enumerate(settled):
            self.digests[self._before[level] + self._ranks[level][places]] = keys

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level * 0x9E3779B97F4A7C15 + 1) % 2**64)
        return (mix(digests[:, 0] ^ mix(digests[:, 1] ^ seed)) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for one that the table does not hold."""
        found, open_ = np.full(len(digests), -1), np.arange(len(digests))
        for level, alone in enumerate(self._levels):
            places = self._places(digests[open_], level, len(alone))
            here = alone[places]
            found[open_[here]] = self._before[level] + self._ranks[level][places[here]]
            open_ = open_[~here]
        known = found >= 0
        known[known] = (self.digests[found[known]] == digests[known]).all(axis=1)
        return np.where(known, found, -1)


def _as_numbers(digests: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _upward(values: np.ndarray, parents: np.ndarray, depths: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
    """``values`` with those of all nodes below combined into each, one depth after the other from the deepest."""
    order = np.argsort(-depths, kind="stable")
    bounds = np.flatnonzero(np.diff(depths[order], prepend=np.inf, append=-np.inf))
    for start, stop in zip(bounds, bounds[1:]):
        level = order[start:stop]
        if depths[level[0]] > 0:
            combine.at(values, parents[level], values[level])
    return values


def _beginnings(turns: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest, digest before it, conversation, depth and last text's bytes of every beginning, conversation by conversation."""
    keys = [("conv_id", "ascending"), ("turn", "ascending"), ("content", "ascending")]
    turns = turns.take(pc.sort_indices(turns, keys, null_placement="at_start"))
    rows, last = [], None
    for conv, content, size in zip(*(turns.column(c).to_pylist() for c in ("conv_id", "content", "text_bytes")), strict=True):
        if conv != last:
            last, running, depth = conv, _ROOT, 0
            rows.append((_ROOT, _ROOT, conv, 0, 0))
        if content is not None:
            before, depth = running, depth + 1
            running = hashlib.blake2b(before + content, digest_size=16).digest()
            rows.append((running, before, conv, depth, size))
    digests, before, *numbers = zip(*rows, strict=True)
    return _as_numbers(digests), _as_numbers(before), *(np.array(n, np.int64) for n in numbers)


def _shard_tree(key: tuple, turns: pa.Table) -> pa.Table:
    """The distinct beginnings of one shard's conversations, with the members that the shard knows of."""
    digests, before, convs, depths, sizes = _beginnings(turns)
    order = np.lexsort((digests[:, 1], digests[:, 0]))
    first = order[np.r_[True, (digests[order][1:] != digests[order][:-1]).any(axis=1)]]
    table, n = SlotTable(digests[first]), len(first)
    slots = table.slots(digests)
    at = first[np.argsort(slots[first])]  # where each slot's digest stands first
    parents = table.slots(before[at])
    ends = np.flatnonzero(np.append(convs[1:] != convs[:-1], True))
    ended = np.bincount(slots[ends], minlength=n)
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slots, convs)
    in_order = convs[ends][np.argsort(slots[ends], kind="stable")]
    columns = {
        "shard": pa.array(np.full(n, key[0].as_py(), np.int32)),
        "slot": pa.array(np.arange(n, dtype=np.int32)),
        "parent": pa.array(parents.astype(np.int32)),
        "digest": pa.array([d.tobytes() for d in table.digests], pa.binary()),
        "depth": pa.array(depths[at]),
        "text_bytes": pa.array(sizes[at]),
        "n_convs": pa.array(_upward(ended.copy(), parents, depths[at])),
        "ended": pa.ListArray.from_arrays(np.r_[0, np.cumsum(ended)].astype(np.int32), in_order),
        "conv_id": pa.array(smallest),
    }
    return pa.table(columns)


def _shard_sums(nodes: pa.Table) -> pa.Table:
    """What the nodes that a shard accounts for add to themselves and to all nodes above them."""
    nodes = nodes.sort_by("slot")
    get = {name: nodes.column(name).to_numpy() for name in ("parent", "depth", "text_bytes", "conv_id", "all_convs", "all_ends", "first_conv")}
    own = get["conv_id"] == get["first_conv"]
    leaves = _upward((own & (get["all_ends"] == get["all_convs"])).astype(np.int64), get["parent"], get["depth"])
    saved = _upward(np.where(own, (get["all_convs"] - 1) * get["text_bytes"], 0), get["parent"], get["depth"])
    inner = own & (get["depth"] > 0)
    children = np.bincount(get["parent"][inner], minlength=len(own))
    above = get["first_conv"][get["parent"]]
    return pa.table(
        [nodes.column("digest"), pa.array(get["depth"]), pa.array(get["first_conv"]), pa.array(above, mask=get["depth"] == 0), pa.array(get["all_convs"]), pa.array(children), pa.array(leaves), pa.array(saved)],
        ["digest", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"],
    )


@dataclass
class PrefixTree:
    """``nodes`` has a row for each node, ``ends`` has ``conv_id`` and the ``digest`` of the node it ends at."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame, without_turns: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> PrefixTree:
    """The tree of the conversations in ``turns`` (``conv_id`` long, ``turn`` long, ``role``, ``text``).

    Turns are ordered by ``turn``, null first; of turns with one number, the order
    is fixed but arbitrary.  A null role or text counts as an empty one.
    Conversations that have no turns can be named in ``without_turns``
    (``conv_id``); they end at the root.  Rows without a ``conv_id`` are left out.
    Empty tables give no nodes.

    For each node: ``digest``; ``conv_id``, the smallest of its members, which are
    the conversations that begin with it; ``depth``; ``parent_conv_id``, the
    parent's ``conv_id`` (null for the root); ``n_convs``, its members;
    ``n_children``; ``n_leaves``, the childless nodes among it and all below; and
    ``saved_tokens``: over the same nodes, the bytes of their last texts for all
    members but one, which is what storing each node once saves.

    A conversation's digests must fit in a task; its texts need not.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), content.alias("content"), F.octet_length(text).cast("long").alias("text_bytes"))
    if without_turns is not None:
        none = F.lit(None)
        rows = rows.unionByName(without_turns.select("conv_id", none.cast("long").alias("turn"), none.cast("binary").alias("content"), none.cast("long").alias("text_bytes")))
    rows = kept(rows.where("conv_id is not null"), "turns")
    shards = max(1, math.ceil(rows.count() / shard_turns))
    trees = kept(rows.withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(_shard_tree, _SHARD), "shard-trees")

    alike = Window.partitionBy("digest")  # one row for each shard at most
    known = trees.withColumn("n_ends", F.size("ended").cast("long")).drop("ended").select(
        "*", F.sum("n_convs").over(alike).alias("all_convs"), F.sum("n_ends").over(alike).alias("all_ends"), F.min("conv_id").over(alike).alias("first_conv")
    )
    facts = ["digest", "conv_id", "depth", "parent_conv_id", "n_convs"]
    sums = known.groupBy("shard").applyInArrow(_shard_sums, "digest binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    nodes = sums.groupBy(*facts).agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    return PrefixTree(nodes, trees.select(F.explode("ended").alias("conv_id"), "digest"))
