"""Laws of the reconcile: idempotence and independence from row order and partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeward.jobs.reconcile import verify_converged
from lakeward.operators import diff as D
from lakeward.plans import tagplan as P
from lakeward.plans.snapshot import SnapshotPlan
from lakeward.sources.landed import TABLE_SCHEMAS, load_landed


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_replanning_after_apply_is_empty(spark, request, folder):
    landed = load_landed(spark, request.getfixturevalue(folder))
    rows = verify_converged(landed).collect()
    assert rows
    assert all(r.residual_table_changes == 0 and r.residual_tag_changes == 0 for r in rows)


def test_results_do_not_depend_on_partitioning_or_order(spark, odd):
    base = load_landed(spark, odd)
    shuffled = base.replace(**{
        name: getattr(base, name).repartition(5).orderBy(F.rand(seed=7)) for name in TABLE_SCHEMAS
    })
    a, b = SnapshotPlan(base), SnapshotPlan(shuffled)
    for fn in (lambda p: D.diff_tables(p.plan), lambda p: P.tag_plan(p.facts), lambda p: P.next_manifest(p.facts),
               lambda p: p.run_ddl()):
        assert sorted(map(tuple, fn(a).collect())) == sorted(map(tuple, fn(b).collect()))
