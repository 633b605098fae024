"""Approximate distinct counts with mergeable theta sketches.

Exact distinct counts need every value of a group in one place.  A theta
sketch keeps at most 2^lg_nom_entries hashes per group, is exact below that
many distinct values and has a relative standard error near
1/sqrt(2^lg_nom_entries) above it (0.4% at the default 16).  Sketches of
partial groups union into the sketch of the whole group, so daily or
per-batch sketches can be stored and merged later without the raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.plans.marts import MONTHLY_COLUMNS, customer_monthly_totals
from ordermart.functions.money import round_money

LG_NOM_ENTRIES = 16


def approx_distinct(col: str, lg_nom_entries: int = LG_NOM_ENTRIES) -> Column:
    """Estimated distinct count of `col` in the group."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nom_entries))


def sketch(col: str, lg_nom_entries: int = LG_NOM_ENTRIES) -> Column:
    """A theta sketch of the distinct values of `col` in the group."""
    return F.theta_sketch_agg(col, lg_nom_entries)


def merged_estimate(sketch_col: str, lg_nom_entries: int = LG_NOM_ENTRIES) -> Column:
    """Estimated distinct count of the union of stored sketches in the group."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_col, lg_nom_entries))


def daily_unique_buyers_approx(enriched: DataFrame, lg_nom_entries: int = LG_NOM_ENTRIES) -> DataFrame:
    """Rows and estimated distinct buyers per day, product and state."""
    return enriched.groupBy(
        F.to_date("order_date").alias("order_date"), "product_id", "customer_state"
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        approx_distinct("customer_id", lg_nom_entries).alias("unique_customers_approx"),
    )


def daily_buyer_sketches(enriched: DataFrame, lg_nom_entries: int = LG_NOM_ENTRIES) -> DataFrame:
    """Rows and a buyer sketch per day, product and state, for later merging."""
    return enriched.groupBy(
        F.to_date("order_date").alias("order_date"), "product_id", "customer_state"
    ).agg(
        F.count(F.lit(1)).alias("order_count"),
        sketch("customer_id", lg_nom_entries).alias("buyer_sketch"),
    )


def merge_buyer_sketches(sketches: DataFrame, keys, lg_nom_entries: int = LG_NOM_ENTRIES) -> DataFrame:
    """Union stored buyer sketches on `keys` and estimate the merged groups."""
    return sketches.groupBy(*keys).agg(
        F.sum("order_count").alias("order_count"),
        merged_estimate("buyer_sketch", lg_nom_entries).alias("unique_customers_approx"),
    )


def monthly_unique_customers_approx(enriched: DataFrame, lg_nom_entries: int = LG_NOM_ENTRIES) -> DataFrame:
    """Rows and estimated distinct buying customers per calendar month."""
    return enriched.groupBy(F.col("month_start_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        approx_distinct("customer_id", lg_nom_entries).alias("unique_customers_approx"),
    )


def customer_monthly_metrics_approx(enriched: DataFrame, lg_nom_entries: int = LG_NOM_ENTRIES) -> DataFrame:
    """Monthly customer metrics with estimated distinct products and categories.

    Every other column is exact and equal to `customer_monthly_metrics`.
    The plan has no distinct aggregate, so Spark needs no expansion of the
    rows per distinct column and aggregates in a single pass.
    """
    grouped = enriched.groupBy(
        F.col("month_start_date").alias("year_month"), "customer_id"
    ).agg(
        *customer_monthly_totals(enriched),
        approx_distinct("product_id", lg_nom_entries).alias("unique_products_purchased"),
        approx_distinct("product_category", lg_nom_entries).alias("unique_categories_purchased"),
    )
    return grouped.withColumn(
        "avg_order_value", round_money(F.col("total_revenue") / F.col("order_count"))
    ).select(*MONTHLY_COLUMNS)
