"""Spark SQL statements that carry out the plans.

Statements are plain Apache Spark SQL: tags become ``tag.``-prefixed table
properties and the owned keys live in the ``managed_tag_keys`` property.
Literals double ``'`` and ``\\``.  Each renderer returns
(seq, namespace, name, kind, statement) with ``seq`` giving the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.functions.expressions import sql_ident, sql_string, table_ident
from lakeward.plans.ordering import with_seq
from lakeward.sources.catalog import MANIFEST_PROPERTY

TAG_PROPERTY_PREFIX = "tag."

#: Formats whose files other writers replace, so that what the catalog has cached of them goes stale.
REFRESHED_FORMATS = ("ICEBERG",)

_PHASE = {"schema": 0, "add": 1, "update": 2, "remove": 3}
_KIND_ORDER = {"set": 0, "unset": 1, "manifest": 2}


def _stmt(ns, name, kind, phase, step, statement):
    return F.struct(
        ns.alias("namespace"), name.alias("name"), F.lit(kind).alias("kind"),
        F.lit(phase).alias("phase"), F.lit(step).alias("step"), statement.alias("statement"),
    )


def table_statements(plan: DataFrame, scopes: DataFrame) -> DataFrame:
    """Unnumbered table statements with their ordering columns (phase, namespace, name, step)."""
    sc = scopes.select("catalog_name", "namespace")
    p = plan.join(sc, "namespace")
    t = table_ident(F.col("catalog_name"), F.col("namespace"), F.col("name"))
    loc = sql_string(F.col("location"))
    cols = F.array_join(
        F.transform(F.coalesce(F.col("columns"), F.array()), lambda c: F.concat_ws(" ", sql_ident(c["name"]), c["type"])),
        ", ",
    )
    col_list = F.when(F.size(F.coalesce(F.col("columns"), F.array())) > 0, F.concat(F.lit(" ("), cols, F.lit(")"))).otherwise(F.lit(""))
    create = F.concat(
        F.lit("CREATE TABLE IF NOT EXISTS "), t, col_list, F.lit(" USING "), F.col("table_format"),
        F.lit(" LOCATION "), loc, F.lit(" COMMENT "), loc,
    )
    drop = F.concat(F.lit("DROP TABLE IF EXISTS "), t)
    ns, name = F.col("namespace"), F.col("name")
    relocate_only = F.col("drift") == "location"
    stmts = (
        F.when(F.col("action") == "add", F.array(_stmt(ns, name, "add", 1, 0, create)))
        .when((F.col("action") == "update") & relocate_only, F.array(
            _stmt(ns, name, "update", 2, 0, F.concat(F.lit("ALTER TABLE "), t, F.lit(" SET LOCATION "), loc)),
            _stmt(ns, name, "update", 2, 1, F.concat(F.lit("COMMENT ON TABLE "), t, F.lit(" IS "), loc)),
        ))
        .when(F.col("action") == "update", F.array(
            _stmt(ns, name, "update", 2, 0, drop),
            _stmt(ns, name, "update", 2, 1, create),
        ))
        .when(F.col("action") == "remove", F.array(_stmt(ns, name, "remove", 3, 0, drop)))
    )
    body = p.filter(F.col("action").isin("add", "update", "remove")).select(F.explode(stmts).alias("s")).select("s.*")
    schemas = plan.select("namespace").distinct().join(sc, "namespace").select(
        "namespace", F.lit(None).cast("string").alias("name"), F.lit("schema").alias("kind"),
        F.lit(0).alias("phase"), F.lit(0).alias("step"),
        F.concat(F.lit("CREATE SCHEMA IF NOT EXISTS "), sql_ident(F.col("catalog_name")), F.lit("."),
                 sql_ident(F.col("namespace"))).alias("statement"),
    )
    return schemas.unionByName(body)


def needs_refresh() -> Column:
    """Whether a row of the table plan is a table that every run refreshes."""
    return F.coalesce(F.col("action").isin("add", "update", "unchanged") & F.col("table_format").isin(*REFRESHED_FORMATS), F.lit(False))


def refresh_statements(plan: DataFrame, scopes: DataFrame) -> DataFrame:
    """A refresh of each table whose format needs it, also of unchanged ones; ordered after all other statements."""
    t = table_ident(F.col("catalog_name"), F.col("namespace"), F.col("name"))
    rows = plan.filter(needs_refresh()).join(scopes.select("catalog_name", "namespace"), "namespace")
    return rows.select(_stmt(F.col("namespace"), F.col("name"), "refresh", 4, 0, F.concat(F.lit("REFRESH TABLE "), t)).alias("s")).select("s.*")


def statements_by_table(plan: DataFrame, scopes: DataFrame) -> DataFrame:
    """One row for each table that a run has statements for, with these in order, refreshes included."""
    steps = table_statements(plan, scopes).filter("kind <> 'schema'").unionByName(refresh_statements(plan, scopes))
    steps = steps.groupBy("namespace", "name").agg(F.array_sort(F.collect_list(F.struct("phase", "step", "statement"))).alias("steps"))
    return plan.join(steps, ["namespace", "name"]).select("namespace", "name", "action", "table_format", F.col("steps.statement").alias("statements"))


def render_table_ddl(plan: DataFrame, scopes: DataFrame, refresh: bool = False) -> DataFrame:
    """Schema statements, then adds, updates and removes, each by (namespace, name), and refreshes if asked for."""
    s = table_statements(plan, scopes)
    if refresh:
        s = s.unionByName(refresh_statements(plan, scopes))
    return with_seq(s, ["phase", "namespace", "name", "step"]).select(
        "seq", "namespace", "name", "kind", "statement"
    )


def drift_statements(plan: DataFrame, scopes: DataFrame) -> DataFrame:
    """Per drifted table: what differs, both column lists, and its statements in order.

    A moved table is relocated; one whose column list changed is dropped and
    created again over the same files.
    """
    drifted = plan.filter(F.col("drift").isNotNull())
    steps = table_statements(drifted, scopes).filter(F.col("kind") == "update").groupBy("namespace", "name").agg(
        F.array_sort(F.collect_list(F.struct("step", "statement"))).alias("steps")
    )
    return drifted.join(steps, ["namespace", "name"]).select(
        "namespace", "name", "drift", "old_columns", "columns", F.col("steps.statement").alias("statements")
    )


def hand_over_statements(registered: DataFrame, current: DataFrame, owned: DataFrame) -> DataFrame:
    """Per registered table: the statement that drops it, the one that restores its tags, and its owned keys.

    ``restore_statement`` is null for a table without tags.
    """
    tag = F.struct(F.col("tag_key").alias("key"), F.col("tag_value").alias("value"))
    tags = current.groupBy("namespace", "name").agg(F.array_sort(F.collect_list(tag)).alias("tags"))
    keys = owned.groupBy("namespace", "name").agg(F.array_sort(F.collect_list("tag_key")).alias("owned_keys"))
    t = table_ident(F.col("catalog_name"), F.col("namespace"), F.col("name"))
    pairs = F.array_join(F.transform("tags", lambda e: F.concat(
        sql_string(F.concat(F.lit(TAG_PROPERTY_PREFIX), e["key"])), F.lit(" = "), sql_string(e["value"]))), ", ")
    rows = registered.join(tags, ["namespace", "name"], "left").join(keys, ["namespace", "name"], "left")
    return rows.select(
        "namespace", "name", F.concat(F.lit("DROP TABLE IF EXISTS "), t).alias("drop_statement"),
        F.when(F.size("tags") > 0, F.concat(F.lit("ALTER TABLE "), t, F.lit(" SET TBLPROPERTIES ("), pairs, F.lit(")"))).alias("restore_statement"),
        F.coalesce("owned_keys", F.array().cast("array<string>")).alias("owned_keys"),
    )


def table_tag_summary(facts: DataFrame) -> DataFrame:
    """Per table with tag facts: what to set and unset, owned keys before and after.

    The aggregation runs on the facts' own ``(namespace, name)`` partitioning.
    """
    act = F.col("action")
    kv = F.struct(F.col("tag_key").alias("key"), F.col("tag_value").alias("value"))
    return facts.groupBy("namespace", "name").agg(
        F.max("in_scope").alias("in_scope"),
        F.first("table_action").alias("table_action"),
        F.array_sort(F.collect_list(F.when(act.isin("set_new", "set_changed"), kv))).alias("sets"),
        F.array_sort(F.collect_list(F.when(act == "unset", F.col("tag_key")))).alias("unsets"),
        F.array_sort(F.collect_list(F.when(F.col("desired"), kv))).alias("desired_tags"),
        F.array_sort(F.collect_list(F.when(F.col("owned"), F.col("tag_key")))).alias("owned_before"),
        F.array_sort(F.collect_list(F.when(F.col("next_owned"), F.col("tag_key")))).alias("owned_after"),
        F.coalesce(F.max(F.col("owned") != F.col("next_owned")), F.lit(False)).alias("owned_changed"),
        F.max("set_failed").alias("set_failed"),
        F.max("unset_failed").alias("unset_failed"),
        F.max("failed_set_manifest").alias("manifest_failed"),
        F.max("failed_create_table").alias("create_failed"),
        F.max("failed_drop_table").alias("drop_failed"),
    )


def tag_statements(summary: DataFrame, scopes: DataFrame) -> DataFrame:
    """Unnumbered tag statements of the tables in tag scope, with (namespace, name, kind_order)."""
    sc = scopes.select("catalog_name", "namespace")
    s = summary.filter("in_scope").join(sc, "namespace")
    t = table_ident(F.col("catalog_name"), F.col("namespace"), F.col("name"))
    set_list = F.array_join(F.transform("sets", lambda e: F.concat(
        sql_string(F.concat(F.lit(TAG_PROPERTY_PREFIX), e["key"])), F.lit(" = "), sql_string(e["value"]))), ", ")
    unset_list = F.array_join(F.transform("unsets", lambda k: sql_string(F.concat(F.lit(TAG_PROPERTY_PREFIX), k))), ", ")
    manifest_value = sql_string(F.array_join("owned_after", ","))

    def one(kind, cond, text):
        return F.when(cond, F.struct(F.lit(kind).alias("kind"), F.lit(_KIND_ORDER[kind]).alias("kind_order"), text.alias("statement")))

    stmts = F.filter(F.array(
        one("set", F.size("sets") > 0, F.concat(F.lit("ALTER TABLE "), t, F.lit(" SET TBLPROPERTIES ("), set_list, F.lit(")"))),
        one("unset", F.size("unsets") > 0, F.concat(F.lit("ALTER TABLE "), t, F.lit(" UNSET TBLPROPERTIES IF EXISTS ("), unset_list, F.lit(")"))),
        one("manifest", F.col("owned_changed"), F.concat(
            F.lit("ALTER TABLE "), t, F.lit(f" SET TBLPROPERTIES ('{MANIFEST_PROPERTY}' = "), manifest_value, F.lit(")"))),
    ), lambda x: x.isNotNull())
    return s.select("namespace", "name", F.explode(stmts).alias("s")).select("namespace", "name", "s.*")


def render_tag_ddl(summary: DataFrame, scopes: DataFrame) -> DataFrame:
    """At most three statements per table — set, unset, manifest — by (namespace, name)."""
    s = tag_statements(summary, scopes)
    return with_seq(s, ["namespace", "name", "kind_order"]).select("seq", "namespace", "name", "kind", "statement")


def render_run_ddl(table_ddl: DataFrame, tag_ddl: DataFrame) -> DataFrame:
    """Every table statement, then every tag statement, numbered from 1 across both."""
    n_table = table_ddl.count()
    return table_ddl.unionByName(
        tag_ddl.withColumn("seq", (F.col("seq") + F.lit(n_table)).cast("bigint"))
    )
