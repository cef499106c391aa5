"""Scalar column functions on edge values."""

from __future__ import annotations

import pytest

from vaxatlas.functions import scalar as fx


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first().v


@pytest.mark.parametrize(
    "state, county, key",
    [("06", "037", "06037"), ("6", "037", "6037"), (None, "001", None), ("01", None, None), ("", "", "")],
)
def test_concat_key_never_skips_a_missing_part(spark, state, county, key):
    assert one(spark, fx.concat_key("a", "b"), "a string, b string", (state, county)) == key


@pytest.mark.parametrize(
    "num, den, want", [(1.0, 4, 0.25), (0.0, 0, None), (5.0, 0, None), (None, 3, None), (2.0, None, None)]
)
def test_safe_ratio_gives_null_instead_of_failing(spark, num, den, want):
    assert one(spark, fx.safe_ratio("n", "d"), "n double, d bigint", (num, den)) == want


def test_per_capita_divides_first(spark):
    assert one(spark, fx.per_capita("n", "p"), "n int, p int", (1, 8000)) == 1 / 8000 * 100000
    assert one(spark, fx.per_capita("n", "p"), "n int, p int", (5, 0)) is None


def test_difference_overflow_is_null(spark):
    assert one(spark, fx.difference("h", "l"), "h int, l int", (41, 40)) == 1
    assert one(spark, fx.difference("h", "l"), "h int, l int", (2**31 - 1, -5)) is None
    assert one(spark, fx.difference("h", "l"), "h int, l int", (None, 1)) is None


@pytest.mark.parametrize(
    "fraction, one_decimal, whole",
    [
        (0.15625, 15.6, 16.0),
        (0.125, 12.5, 13.0),
        (0.0185, 1.8, 2.0),  # 0.0185 * 100 is 1.8499999999999999 as a double
        (0.0235, 2.4, 2.0),  # 2.35 as a double rounds half away from zero
        (-0.125, -12.5, -13.0),
        (None, None, None),
    ],
)
def test_percentages_round_half_away_from_zero(spark, fraction, one_decimal, whole):
    schema = "f double"
    assert one(spark, fx.to_percent("f"), schema, (fraction,)) == one_decimal
    assert one(spark, fx.to_whole_percent("f"), schema, (fraction,)) == whole


def test_round_whole_keeps_doubles(spark):
    df = spark.createDataFrame([(12.5,), (-12.5,), (0.49999999999999994,)], "v double")
    out = df.select(fx.round_whole("v").alias("r"))
    assert dict(out.dtypes)["r"] == "double"
    assert [r.r for r in out.collect()] == [13.0, -13.0, 0.0]


def test_rate_to_count_is_null_when_either_factor_is(spark):
    rows = spark.createDataFrame([(0.25, 1000), (None, 10), (0.5, None)], "r double, p int")
    assert [r.v for r in rows.select(fx.rate_to_count("r", "p").alias("v")).collect()] == [250.0, None, None]
