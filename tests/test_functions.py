"""Column expressions: key folding, value text, SQL literals, names."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeward.functions.expressions import (
    has_allowed_scheme,
    is_safe_name,
    json_field_text,
    normalize_tag_key,
    sql_string,
    tag_value_text,
)

#: All characters that a run of separators may hold, white space beyond ASCII included.
SEPARATORS = ".,-=/:';()`" + "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


def plain_key(raw: str) -> str | None:
    """The tag key of a name, one character at a time."""
    key = ""
    for at, char in enumerate(raw):
        if char not in SEPARATORS:
            key += char
        elif at == 0 or raw[at - 1] not in SEPARATORS:
            key += "_"
    key = key.strip("_")
    return key if key and all(c == "_" or (c.isascii() and c.isalnum()) for c in key) else None


def test_keys_match_a_plain_version(spark):
    rng = random.Random(11)
    raws = [f"{x}{c}{c}{y}" for c in SEPARATORS for x, y in (("", ""), ("", "K9"), ("k", "Z"), ("_", "q_"))]
    raws += ["".join(rng.choices(SEPARATORS + "aZ0_" * 9 + "ß[]{}@", k=rng.randint(0, 9))) for _ in range(2000)]
    found = spark.createDataFrame([(r,) for r in raws], "raw string").select("raw", normalize_tag_key("raw").alias("key")).collect()
    assert [(r.raw, r.key) for r in found] == [(raw, plain_key(raw)) for raw in raws]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=12), min_size=1, max_size=20))
def test_normalizing_a_key_again_returns_it(spark, raws):
    df = spark.createDataFrame([(r,) for r in raws], "v string").select(normalize_tag_key("v").alias("k"))
    again = df.filter(F.col("k").isNotNull()).select("k", normalize_tag_key("k").alias("k2")).collect()
    assert all(r.k == r.k2 for r in again)


@pytest.mark.parametrize("body,json_text,tag_text", [
    ('{"v": 1}', "1", "1"),
    ('{"v": true}', "true", "True"),
    ('{"v": false}', "false", "False"),
    ('{"v": 98.5}', "98.5", "98.5"),
    ('{"v": 51.0}', "51.0", "51.0"),
    ('{"v": 10000000.5}', "10000000.5", "10000000.5"),
    ('{"v": 1e-5}', "0.00001", "0.00001"),
    ('{"v": "true"}', '"true"', "true"),
    ('{"v": ""}', '""', ""),
    ('{"v": 0}', "0", "0"),
    ('{"v": "caf\\u00e9"}', '"café"', "café"),
    ('{"v": null}', None, None),
    ('{}', None, None),
    ('{"v": 9223372036854775808}', "9223372036854775808", "9223372036854775808"),
    ('{"v": {"b": 1, "a": "x  y"}}', '{"b":1,"a":"x  y"}', '{"b":1,"a":"x  y"}'),
])
def test_value_text(spark, body, json_text, tag_text):
    df = spark.createDataFrame([(f'{{"items": [{body}]}}',)], "b string").select(F.from_json("b", "items array<string>").alias("p"))
    row = df.select(json_field_text(F.col("p.items")[0], "v").alias("j")).select("j", tag_value_text("j").alias("t")).first()
    assert row.j == json_text
    assert row.t == tag_text


def test_sql_string_escapes_quotes_and_backslashes(spark):
    assert _one(spark, sql_string, "it's a\\b") == "'it''s a\\\\b'"


@pytest.mark.parametrize("name,ok", [
    ("orders", True), ("orders-v2_1", True), ("orders.v3", False), ("", False), ("a\n", False), (None, False),
])
def test_safe_names(spark, name, ok):
    assert _one(spark, is_safe_name, name) is ok


@pytest.mark.parametrize("loc,ok", [
    ("s3://b/p", True), ("s3a://b/p", True), ("abfss://c@a/p", True), ("gs://b/p", True),
    ("S3://b/p", False), ("hdfs://n/p", False), ("file:///p", False), ("", False), (None, False),
])
def test_location_schemes(spark, loc, ok):
    assert _one(spark, has_allowed_scheme, loc) is ok
