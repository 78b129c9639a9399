"""Operators on small hand-made frames: exact results, laws and partition independence."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicpulse.operators.aggregates import align_metrics, first_seen_count, rescale_to_total
from civicpulse.operators.reshape import decode, explode_with_ordinal, flatten_structs, rule_violations, unpivot_columns
from civicpulse.operators.types import apply_column_types, infer_column_types


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=8),
    st.integers(min_value=1, max_value=10_000_000),
)
def test_rescaled_shares_add_up_to_the_target(spark, values, target):
    groups = spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "code INT, s BIGINT")
    denom = sum(values)
    if denom == 0:
        return
    out = rescale_to_total(groups, "code", "s", spark.createDataFrame([(target,)], "target BIGINT")).collect()
    assert abs(sum(r["totale"] for r in out) - target) < 1e-6 * max(1, target)
    by_code = {r["code"]: r["totale"] for r in out}
    for i, v in enumerate(values[:-1]):
        assert abs(by_code[i + 1] - v * target / denom) < 1e-6 * max(1, target)


def test_rescale_gives_the_remainder_of_unknown_rows_to_the_highest_code(spark):
    groups = spark.createDataFrame([(1, 20), (3, 60), (None, 20)], "code INT, s BIGINT")
    out = rescale_to_total(groups, "code", "s", spark.createDataFrame([(1000,)], "target BIGINT"))
    got = {r["code"]: r["totale"] for r in out.collect()}
    assert got == {1: 200.0, 3: 800.0}


def test_first_seen_follows_the_ordering_column_not_the_day(spark):
    df = spark.createDataFrame(
        [(1, "A", dt.date(2020, 5, 1)), (2, "a", dt.date(2020, 1, 1)), (3, "b", dt.date(2020, 1, 1)), (4, None, dt.date(2020, 2, 1))],
        "pos BIGINT, code STRING, day DATE",
    )
    out = first_seen_count(df, F.lower("code"), F.col("day"), F.col("pos"), "n", "day").collect()
    assert sorted((r["day"], r["n"]) for r in out) == [(dt.date(2020, 1, 1), 1), (dt.date(2020, 5, 1), 1)]


def test_first_seen_is_independent_of_partitioning(spark):
    rows = [(i, f"c{i % 37}", dt.date(2020, 1, 1) + dt.timedelta(days=(i * 7) % 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "pos BIGINT, code STRING, day DATE")
    a = first_seen_count(df, F.col("code"), F.col("day"), F.col("pos"), "n", "day")
    b = first_seen_count(df.repartition(13, "day"), F.col("code"), F.col("day"), F.col("pos"), "n", "day")
    assert sorted(a.collect()) == sorted(b.collect())
    assert sum(r["n"] for r in a.collect()) == 37


def test_align_metrics_keeps_every_key_once_with_zeros(spark):
    a = spark.createDataFrame([(1, 5)], "k INT, x BIGINT")
    b = spark.createDataFrame([(1, 2), (2, 3)], "k INT, y BIGINT")
    got = sorted(tuple(r) for r in align_metrics([a, b], "k", ["x", "y"]).collect())
    assert got == [(1, 5, 2), (2, 0, 3)]


def test_explode_with_ordinal_latest_row_wins_a_key(spark):
    df = spark.createDataFrame(
        [(1, "app", ["a", "b"]), (2, "app", ["c"]), (3, "lib", []), (4, "tool", None), (5, "many", [str(i) for i in range(11)])],
        "pos BIGINT, slug STRING, cats ARRAY<STRING>",
    )
    got = dict(tuple(r) for r in explode_with_ordinal(df, F.col("slug"), F.col("cats"), "pos", "key", "value").collect())
    assert got["app_1"] == "c" and got["app_2"] == "b"
    assert "lib_1" not in got and "tool_1" not in got
    assert got["many_10"] == "9" and got["many_11"] == "10"


def test_unpivot_keeps_zeros_and_nulls_and_ignores_unlisted(spark):
    df = spark.createDataFrame([(2019, 0, None, 7)], "year INT, p1 BIGINT, p2 BIGINT, other BIGINT")
    got = sorted(tuple(r) for r in unpivot_columns(df, ["year"], ["p1", "p2", "p3"], "provider", "count").collect())
    assert got == [(2019, "p1", 0), (2019, "p2", None)]


def test_flatten_structs_joins_names(spark):
    df = spark.createDataFrame([(1, (2, (3,)), [4])], "a INT, b STRUCT<c: INT, d: STRUCT<e: INT>>, l ARRAY<INT>")
    out = flatten_structs(df)
    assert out.columns == ["a", "b_c", "b_d_e", "l"]
    assert tuple(out.first()) == (1, 2, 3, [4])


def test_rule_violations_emit_one_row_per_broken_rule(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, -1)], "id INT, x INT")
    rules = [("missing", F.col("x").isNull(), F.col("x")), ("negative", F.col("x") < 0, F.col("x"))]
    got = sorted(tuple(r) for r in rule_violations(df, ["id"], rules).collect())
    assert got == [(1, "missing", None), (3, "negative", "-1")]


def test_column_types_are_decided_per_column(spark):
    df = spark.createDataFrame(
        [("true", "007", "1.5", "2022-01-01T00:00:00Z", "x", ""), ("false", "-3", "2", "2022-01-02T00:00:00Z", "1", "")],
        "a STRING, b STRING, c STRING, d STRING, e STRING, f STRING",
    )
    types = infer_column_types(df)
    assert types == {"a": "boolean", "b": "bigint", "c": "double", "d": "timestamp", "e": "string", "f": "string"}
    row = apply_column_types(df, types).orderBy("b").first()
    assert row["b"] == -3 and row["a"] is False and row["f"] is None


def test_long_numbers_keep_their_digits(spark):
    rows = [("9" * 20, "9" * 40, "0.1", "12345678901234567.5", "-9223372036854775808"), ("-7", "1", "1e300", "2", "0")]
    df = spark.createDataFrame(rows, "a STRING, b STRING, c STRING, d STRING, e STRING")
    types = infer_column_types(df)
    assert types == {"a": "decimal(38,0)", "b": "string", "c": "double", "d": "string", "e": "bigint"}
    back = apply_column_types(df, types).collect()
    assert {str(r["a"]) for r in back} == {"9" * 20, "-7"} and {r["b"] for r in back} == {"9" * 40, "1"}


def test_strict_decode_fails_on_unlisted_codes(spark):
    df = spark.createDataFrame([(1,), (None,)], "c INT")
    assert [r[0] for r in df.select(decode(F.col("c"), {1: "one"}, strict=True)).collect()] == ["one", None]
    with pytest.raises(Exception):
        spark.createDataFrame([(7,)], "c INT").select(decode(F.col("c"), {1: "one"}, strict=True)).collect()
