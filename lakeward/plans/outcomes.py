"""Which statements of a run had work to do, ran and succeeded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.plans.ddl import needs_refresh

STEP_KEY = ["snapshot_id", "catalog_name", "namespace", "name", "step"]


def failure_counts(statement_failures: DataFrame) -> DataFrame:
    """Distinct failures of every snapshot, table and step."""
    f = statement_failures.withColumn("row", F.struct(*statement_failures.columns))
    return f.groupBy(
        "snapshot_id", "catalog_name", F.col("schema_name").alias("namespace"), F.col("table_name").alias("name"), "step"
    ).agg(F.count_distinct("row").alias("failures"))


def _steps(**work: Column) -> Column:
    return F.explode(F.filter(F.array(*[F.when(done, F.lit(step)) for step, done in work.items()]), lambda step: step.isNotNull()))


def run_outcomes(plan: DataFrame, summary: DataFrame | None, statement_failures: DataFrame, scopes: DataFrame,
                 snapshot_id: int, refreshed: bool = False) -> DataFrame:
    """One row for each table and step that the run had work for.

    ``ran`` is false for the tag and owned-key steps of a table whose
    registration failed, and for the refresh of a table that failed to be created;
    ``succeeded`` means that it ran and no failure is known.
    """
    action = F.col("action")
    steps = plan.select("namespace", "name", _steps(create_table=action.isin("add", "update"), drop_table=action == "remove", refresh_table=needs_refresh()).alias("step"), F.lit(True).alias("ran"))
    if summary is not None:
        blocked = F.coalesce((F.col("table_action") == "add") & F.col("create_failed"), F.lit(False))
        steps = steps.unionByName(summary.filter("in_scope").select("namespace", "name", _steps(
            set_tags=F.size("sets") > 0, unset_tags=F.size("unsets") > 0, set_manifest=F.col("owned_changed"),
        ).alias("step"), (~blocked).alias("ran")))
    failed = failure_counts(statement_failures.filter(F.col("snapshot_id") == snapshot_id)).drop("snapshot_id")
    rows = steps.join(scopes.select("catalog_name", "namespace"), "namespace").join(failed, STEP_KEY[1:], "left")
    if refreshed:
        missing = plan.filter(action == "add").join(scopes.select("catalog_name", "namespace"), "namespace").join(
            failed.filter("step = 'create_table'"), STEP_KEY[1:4], "left_semi"
        ).select("namespace", "name", F.lit("refresh_table").alias("step"), F.lit(True).alias("missing"))
        rows = rows.join(missing, ["namespace", "name", "step"], "left").withColumn("ran", F.col("ran") & F.col("missing").isNull())
    failures = F.coalesce("failures", F.lit(0)).cast("bigint")
    return rows.select(
        F.lit(snapshot_id).cast("bigint").alias("snapshot_id"), *STEP_KEY[1:], F.lit(True).alias("planned"), "ran",
        (F.col("ran") & (failures == 0)).alias("succeeded"), failures.alias("failures"),
    )


def all_outcomes(committed: DataFrame, statement_failures: DataFrame) -> DataFrame:
    """The outcomes that runs have committed, and the failures of steps that no run had work for."""
    no = F.lit(False)
    others = failure_counts(statement_failures).join(committed.select(*STEP_KEY), STEP_KEY, "left_anti").select(
        *STEP_KEY, no.alias("planned"), no.alias("ran"), no.alias("succeeded"), F.col("failures").cast("bigint").alias("failures")
    )
    return committed.unionByName(others)
