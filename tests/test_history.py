"""A short made-up history with failed statements: what ran, where tables lay, and which tags they had."""

from __future__ import annotations

import tempfile

import pytest

from lakeward.jobs import history as H
from lakeward.jobs.state import StateStore
from lakeward.plans.apply import STATE_KEYS
from lakeward.plans.snapshot import SnapshotPlan
from tests.builders import S, LandedBuilder, entity, topic

S2, S3, S4 = S + 900, S + 1800, S + 2700
OLD, NEW = "s3://lake/old", "s3://lake/new"


@pytest.fixture(scope="module")
def landed(spark):
    b = LandedBuilder(spark)
    for name in ("moves", "returns"):
        b.table("cat", "ns_a", name, OLD)
        b.tag("cat", "ns_a", name, "team", "x")
    b.tag("cat", "ns_a", "fresh", "stale", "left by an earlier table")
    b.owned("cat", "ns_a", "fresh", "stale")
    moves, fresh, returns = topic("moves", NEW), topic("fresh", NEW), topic("returns", OLD)
    for snapshot, items in ((S, [moves, fresh]), (S2, [moves, fresh, returns]), (S3, [moves, fresh]), (S4, [topic("moves", OLD), fresh, returns])):
        b.topics("lkc-a", items, snapshot)
        b.entities("reg-1", [entity("reg-1:lkc-a:moves", ["PII"]), entity("reg-1:lkc-a:fresh", ["PII"] if snapshot < S3 else ["GDPR"])], snapshot)
    for name, step, snapshot in (("moves", "create_table", S), ("moves", "set_tags", S), ("fresh", "create_table", S), ("moves", "unset_tags", S),
                                 ("moves", "unset_tags", S), ("fresh", "unset_tags", S3), ("elsewhere", "drop_table", S4 + 900)):
        b.failure("cat", "ns_a", name, step, snapshot)
    return b.build()


@pytest.fixture(scope="module")
def runs(landed):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    H.run_history(landed, folder)
    return folder


def test_outcomes_tell_real_failures_from_idle_ones(landed, runs):
    found = {(r.snapshot_id, r.name, r.step): (r.planned, r.ran, r.succeeded, r.failures) for r in H.statement_outcomes(landed, runs).collect()}
    done, failed, idle, blocked = (True, True, True, 0), (True, True, False, 1), (False, False, False, 1), (True, False, False, 0)
    assert found == {
        (S, "moves", "create_table"): failed, (S, "moves", "set_tags"): failed, (S, "moves", "unset_tags"): idle,
        (S, "fresh", "create_table"): failed, (S, "fresh", "set_tags"): blocked, (S, "fresh", "set_manifest"): blocked,
        (S, "returns", "drop_table"): done,
        (S2, "moves", "create_table"): done, (S2, "moves", "set_tags"): done, (S2, "moves", "set_manifest"): done,
        (S2, "fresh", "create_table"): done, (S2, "fresh", "set_tags"): done, (S2, "fresh", "set_manifest"): done,
        (S2, "returns", "create_table"): done,
        (S3, "returns", "drop_table"): done, (S3, "fresh", "set_tags"): done, (S3, "fresh", "unset_tags"): failed, (S3, "fresh", "set_manifest"): done,
        (S4, "moves", "create_table"): done, (S4, "returns", "create_table"): done, (S4, "fresh", "unset_tags"): done, (S4, "fresh", "set_manifest"): done,
        (S4 + 900, "elsewhere", "drop_table"): idle,
    }


def test_locations_since_and_until(landed, runs):
    assert {tuple(r)[1:] for r in H.relocation_history(landed, runs).collect()} == {
        ("moves", None, OLD, S2, "moved"), ("moves", S2, NEW, S4, "moved"), ("moves", S4, OLD, None, None),
        ("returns", None, OLD, S, "dropped"), ("returns", S2, OLD, S3, "dropped"), ("returns", S4, OLD, None, None),
        ("fresh", S2, NEW, None, None),
    }


def test_tags_since_and_until(landed, runs):
    assert {tuple(r)[1:] for r in H.tag_history(landed, runs).collect()} == {
        ("moves", "team", None, "x", None), ("moves", "PII", S2, "true", None), ("returns", "team", None, "x", S),
        ("fresh", "PII", S2, "true", S4), ("fresh", "GDPR", S3, "true", None),
    }


def test_every_version_reads_back_as_the_whole_next_state(landed, runs, spark):
    store, state = StateStore(spark, runs), landed
    for version, snapshot in H.run_history(landed, runs).items():
        expected = SnapshotPlan(state, snapshot).next_state()
        state = store.state_of(version, landed)
        for name, table in expected.items():
            assert sorted(map(str, getattr(state, name).collect())) == sorted(map(str, table.collect())), (name, snapshot)


def test_a_run_writes_what_it_changes(landed, runs, spark):
    store = StateStore(spark, runs)
    commits = sorted(store.commits().collect(), key=lambda c: c.snapshot_id)
    assert [c.parent for c in commits] == [None, *(c.attempt for c in commits[:-1])]
    logs = [r.table_name for r in store.change_log({commits[2].attempt: S3}, "catalog_tables").collect()]
    assert logs == ["returns"]
    assert H.run_history(landed, runs) == {c.attempt: c.snapshot_id for c in commits}  # nothing is planned again
    assert store.commits().count() == len(commits)


def test_a_new_copy_begins_once_changes_outgrow_the_last(landed, runs, spark):
    commits = sorted(StateStore(spark, runs).commits().collect(), key=lambda c: c.snapshot_id)
    assert all(len(c.layers) == 1 or b.changed_rows <= b.copied_rows / 2 for b, c in zip(commits, commits[1:]))
    assert set(STATE_KEYS) == {"catalog_tables", "table_tags", "table_properties", "manifest_docs"}


def test_tag_runs_in_a_row_equal_an_interrupted_chain(landed):
    whole, parted = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    expected = {tuple(r) for r in H.reconcile_tags_history(landed, whole).collect()}
    some = landed.replace(entity_pages=landed.entity_pages.where(f"snapshot_id <= {S2}"))
    H.reconcile_tags_history(some, parted)
    assert {tuple(r) for r in H.reconcile_tags_history(landed, parted).collect()} == expected
    assert expected == {
        ("lkc-a", S, True, 2, 1, 0, 0), ("lkc-a", S2, True, 2, 1, 0, 1), ("lkc-a", S3, True, 2, 0, 0, 1), ("lkc-a", S4, True, 2, 0, 0, 1),
    }
