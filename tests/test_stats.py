"""Exact means and percentages against brute-force decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trailhouse.functions.stats import exact_mean, percentage, rounded_mean

speeds = st.lists(st.integers(min_value=500, max_value=20000), min_size=0, max_size=40)


@settings(max_examples=15, deadline=None)
@given(thousandths=speeds, places=st.sampled_from([1, 2, 3]))
def test_rounded_mean_is_exact_half_up(spark, thousandths, places):
    values = [t / 1000 for t in thousandths]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = df.agg(rounded_mean(F.col("x"), places).alias("m")).collect()[0].m
    if not values:
        assert got is None
        return
    exact = Decimal(sum(thousandths)) / Decimal(1000) / Decimal(len(values))
    want = float(exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))
    assert got == want


def test_half_way_mean_rounds_up(spark):
    df = spark.createDataFrame([(1.0,), (1.005,)], "x double")
    assert df.agg(rounded_mean(F.col("x"), 3).alias("m")).collect()[0].m == 1.003


def test_exact_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(1.5,), (None,), (2.5,)], "x double")
    assert df.agg(exact_mean(F.col("x")).alias("m")).collect()[0].m == 2.0


@settings(max_examples=15, deadline=None)
@given(part=st.integers(min_value=0, max_value=10**9), extra=st.integers(min_value=1, max_value=10**9))
def test_percentage_is_exact_half_up(spark, part, extra):
    whole = part + extra
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    got = df.select(percentage(F.col("p"), F.col("w")).alias("v")).collect()[0].v
    want = (Decimal(100 * part) / Decimal(whole)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    assert got == want
