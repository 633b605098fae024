"""Column functions on values at their edges."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ordermart.functions import (
    calculate_profit,
    cents_to_dollars,
    churn_status,
    clamp_min,
    day_of_week,
    growth_pct,
    month_diff,
    month_start,
    profit_margin_pct,
    revenue_per_customer,
    round_money,
    tenure_months,
    unit_price,
    value_segment,
)


def one(spark, col, schema, value):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first().r


@pytest.mark.parametrize(
    "value, expected",
    [(0.125, 0.12), (0.375, 0.38), (2.375, 2.38), (1.014, 1.01), (-210.324, -210.32), (2.5, 2.5), (1.005, 1.0)],
)
def test_round_money_halves_to_even_on_binary_value(spark, value, expected):
    assert one(spark, round_money(F.col("x")), "x double", value) == expected


def test_round_money_scale(spark):
    assert one(spark, round_money(F.col("x"), 0), "x double", 2.5) == 2.0
    assert one(spark, round_money(F.col("x"), 3), "x double", 1.0005) == 1.0


def test_cents_to_dollars(spark):
    assert one(spark, cents_to_dollars(F.col("x")), "x double", 12345.0) == 123.45
    assert one(spark, cents_to_dollars(F.col("x")), "x double", -250.0) == -2.5


def test_calculate_profit_multiplies_first(spark):
    assert one(spark, calculate_profit(F.col("x")), "x double", 1.13) == 0.34
    assert one(spark, calculate_profit(F.col("x"), 50), "x double", 3.0) == 1.5


def test_unit_price_of_rounded_amount(spark):
    df = spark.createDataFrame([(1.01, 2)], "a double, q bigint")
    assert df.select(unit_price("a", "q")).first()[0] == 0.5


@pytest.mark.parametrize(
    "value, floor, expected",
    [(None, 1, 1), (-3, 1, 1), (0, 1, 1), (5, 1, 5)],
)
def test_clamp_min_integers(spark, value, floor, expected):
    assert one(spark, clamp_min("x", floor), "x bigint", value) == expected


@pytest.mark.parametrize(
    "value, expected", [(None, 0.0), (float("nan"), 0.0), (-7.0, 0.0), (3.5, 3.5)]
)
def test_clamp_min_treats_nan_as_missing(spark, value, expected):
    assert one(spark, clamp_min("x", 0.0), "x double", value) == expected


@pytest.mark.parametrize(
    "day, iso",
    [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 6), 6), (dt.date(2024, 1, 7), 7)],
)
def test_day_of_week_is_iso(spark, day, iso):
    assert one(spark, day_of_week("d"), "d date", day) == iso


def test_month_start(spark):
    assert one(spark, month_start("d"), "d date", dt.date(2024, 2, 29)) == dt.date(2024, 2, 1)


@pytest.mark.parametrize(
    "a, b, months",
    [
        (dt.date(2024, 1, 31), dt.date(2024, 2, 1), 1),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 28), 0),
        (dt.date(2023, 12, 1), dt.date(2024, 1, 1), 1),
        (dt.date(2019, 6, 1), dt.date(2024, 12, 1), 66),
    ],
)
def test_month_diff_counts_boundaries(spark, a, b, months):
    df = spark.createDataFrame([(a, b)], "a date, b date")
    assert df.select(month_diff("a", "b")).first()[0] == months


def test_tenure_is_inclusive(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 8, 1))], "a date, b date")
    assert df.select(tenure_months("a", "b")).first()[0] == 8


@pytest.mark.parametrize(
    "revenue, segment",
    [(10000.0, "VIP"), (9999.99, "High Value"), (5000.0, "High Value"), (1000.0, "Medium Value"),
     (999.99, "Low Value"), (0.0, "Low Value")],
)
def test_value_segment_bounds_are_inclusive(spark, revenue, segment):
    assert one(spark, value_segment("x"), "x double", revenue) == segment


def test_value_segment_custom_bands(spark):
    assert one(spark, value_segment("x", (("Gold", 50),), "Other"), "x double", 50.0) == "Gold"


@pytest.mark.parametrize(
    "months, status", [(0, "Active"), (3, "Active"), (4, "At Risk"), (6, "At Risk"), (7, "Churned")]
)
def test_churn_status_bounds(spark, months, status):
    assert one(spark, churn_status("m"), "m int", months) == status


def test_ratios_are_null_at_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0)], "p double, r double, n bigint")
    row = df.select(
        profit_margin_pct("p", "r").alias("m"), revenue_per_customer("r", "n").alias("c")
    ).first()
    assert row.m is None and row.c is None


def test_growth_pct(spark):
    df = spark.createDataFrame(
        [(4000.0, 1.13), (1.13, 0.0), (1.0, None)], "x double, prev double"
    )
    got = [r[0] for r in df.select(growth_pct("x", "prev")).collect()]
    assert got == [353882.3, None, None]


def test_growth_of_counts_is_signed(spark):
    df = spark.createDataFrame([(1, 2)], "x bigint, prev bigint")
    assert df.select(growth_pct("x", "prev")).first()[0] == -50.0


def test_nan_input_is_not_rounded_to_number(spark):
    assert math.isnan(one(spark, round_money("x"), "x double", float("nan")))
