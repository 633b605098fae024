"""The daily sales and monthly customer summaries kept incrementally.

Both are `IncrementalSummary` configurations over enriched order rows.  The
exact daily summary stores its buyers as distinct (day, product, state,
customer) rows; the sketch variant stores one theta sketch of buyers per
key instead, for feeds too large to keep every buyer id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import calculate_profit, round_money
from ordermart.plans.marts import (
    DAILY_COLUMNS,
    DAILY_KEY,
    MONTHLY_COLUMNS,
    MONTHLY_KEY,
    finish_daily_sales,
)
from ordermart.streaming.state import IncrementalSummary


def daily_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows keyed by order day, as the daily summary groups them."""
    return enriched.withColumn("order_date", F.to_date("order_date"))


def daily_sales_state(spark: SparkSession, root: str) -> IncrementalSummary:
    return IncrementalSummary(
        spark,
        root,
        DAILY_KEY,
        counts=["order_count"],
        sums=["total_quantity"],
        money=["total_revenue"],
        distinct={"unique_customers": "customer_id"},
    )


def daily_sales_sketch_state(spark: SparkSession, root: str) -> IncrementalSummary:
    return IncrementalSummary(
        spark,
        root,
        DAILY_KEY,
        counts=["order_count"],
        sums=["total_quantity"],
        money=["total_revenue"],
        sketched={"unique_customers_approx": "customer_id"},
    )


def _with_summary_columns(enriched: DataFrame) -> DataFrame:
    return daily_rows(enriched).withColumns(
        {"total_quantity": F.col("quantity"), "total_revenue": F.col("total_amount")}
    )


def fold_daily_sales(state: IncrementalSummary, enriched: DataFrame, label) -> None:
    """Fold enriched orders into a daily summary state as batch `label`."""
    state.apply(_with_summary_columns(enriched), label)


def update_daily_sales(state: IncrementalSummary, new_orders: DataFrame, label) -> DataFrame:
    """Fold enriched `new_orders` into the stored summary; return the summary.

    An empty state makes this the backfill; re-applying a label replaces it.
    """
    fold_daily_sales(state, new_orders, label)
    return daily_sales_summary(state)


def daily_sales_summary(state: IncrementalSummary) -> DataFrame:
    """The daily sales table from the merged state (exact buyers)."""
    return finish_daily_sales(state.merged()).select(*DAILY_COLUMNS)


def daily_sales_sketch_summary(state: IncrementalSummary) -> DataFrame:
    """The daily sales table from the merged state, buyers estimated."""
    return state.merged().withColumns(
        {
            "total_profit": calculate_profit("total_revenue"),
            "avg_order_value": round_money(F.col("total_revenue") / F.col("order_count")),
        }
    ).select(*DAILY_COLUMNS[:-1], "unique_customers_approx")


def monthly_metrics_state(spark: SparkSession, root: str) -> IncrementalSummary:
    return IncrementalSummary(
        spark,
        root,
        MONTHLY_KEY,
        counts=["order_count"],
        sums=["total_quantity"],
        money=["total_revenue", "total_profit"],
        mins=["customer_name", "customer_state"],
        distinct={
            "unique_products_purchased": "product_id",
            "unique_categories_purchased": "product_category",
        },
    )


def fold_monthly_metrics(state: IncrementalSummary, enriched: DataFrame, label) -> None:
    """Fold enriched orders into the monthly customer metrics as batch `label`."""
    rows = enriched.withColumns(
        {
            "year_month": F.col("month_start_date"),
            "total_quantity": F.col("quantity"),
            "total_revenue": F.col("total_amount"),
            "total_profit": F.col("profit_amount"),
        }
    )
    state.apply(rows, label)


def monthly_metrics_summary(state: IncrementalSummary) -> DataFrame:
    """customer_monthly_metrics from the merged state: means from merged totals."""
    merged = state.merged()
    return merged.withColumn(
        "avg_order_value", round_money(F.col("total_revenue") / F.col("order_count"))
    ).select(*MONTHLY_COLUMNS)
