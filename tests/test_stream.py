"""The continuous reconcile: restart from its checkpoint, replays, and the rule for old snapshots."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeward.jobs.state import StateStore
from lakeward.sources.landed import load_landed
from lakeward.streaming.stream import StreamReconciler, decide, reconcile_stream


def _decisions(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_neither_repeats_nor_skips(spark, sf0001, scratch):
    marks = pq.read_table(f"{sf0001}/landing_marks.parquet").sort_by("landed_at")
    half = marks.num_rows // 2
    inbox = os.path.join(scratch, "marks")
    os.makedirs(inbox)
    landed = load_landed(spark, sf0001)

    pq.write_table(marks.slice(0, half), os.path.join(inbox, "part-0.parquet"))
    split_dir = os.path.join(scratch, "split")
    first = _decisions(reconcile_stream(landed, inbox, split_dir))
    pq.write_table(marks.slice(half), os.path.join(inbox, "part-1.parquet"))
    both = _decisions(reconcile_stream(landed, inbox, split_dir))
    again = _decisions(reconcile_stream(landed, inbox, split_dir))

    assert set(first) <= set(both)
    assert both == again  # nothing new arrived, nothing changes
    assert len({(r[0], r[1]) for r in both}) == len(both)  # each ready pair decided once

    whole_dir = os.path.join(scratch, "whole")
    inbox2 = os.path.join(scratch, "marks2")
    os.makedirs(inbox2)
    pq.write_table(marks, os.path.join(inbox2, "all.parquet"))
    once = _decisions(reconcile_stream(landed, inbox2, whole_dir))
    assert {r[:4] for r in once} == {r[:4] for r in both}

    # The state the stream ends with is identical either way.
    def final_tags(state_dir):
        st = StreamReconciler(landed, state_dir).state_before()
        return sorted(tuple(r) for r in st.table_tags.collect())

    assert final_tags(split_dir) == final_tags(whole_dir)
    assert StateStore(spark, split_dir).commits().filter(F.col("label") == "epoch").count() >= 2


def test_older_or_incomplete_snapshots_are_ignored(spark):
    pairs = spark.createDataFrame([
        ("c1", 30, "2026-12-07 00:30:00"), ("c1", 20, "2026-12-07 00:40:00"),
        ("c1", 40, "2026-12-07 00:50:00"), ("c1", 50, "2026-12-07 01:00:00"),
        ("c2", 10, "2026-12-07 00:10:00"),
    ], "cluster_id string, snapshot_id bigint, ready_at string").withColumn("ready_at", F.to_timestamp("ready_at"))
    whole = spark.createDataFrame([("c1", 30), ("c1", 20), ("c1", 50), ("c2", 10)], "cluster_id string, snapshot_id bigint")
    before = spark.createDataFrame([("c2", 15)], "cluster_id string, max_applied bigint")
    got = {(r.cluster_id, r.snapshot_id): r.applied for r in decide(pairs, whole, before).collect()}
    assert got == {("c1", 30): True, ("c1", 20): False, ("c1", 40): False, ("c1", 50): True, ("c2", 10): False}
