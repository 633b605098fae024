"""Runnable jobs: each takes a Spark session and a folder of raw exports.

A job reads the exports it needs from `source_dir` (one `<name>.parquet`
per table, read with declared schemas), builds its result as a Spark plan
and returns it as a DataFrame.  Jobs that publish a table write it sorted by
its key into a fresh folder under the session's shared checkpoint directory
(`spark.checkpoint.dir`) and return the table read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import approx, audit, columns, enrich, growth, marts, products, quality, reports, staging
from ordermart.plans.enrich import ENRICHED_CTES
from ordermart.plans.refresh import Warehouse
from ordermart.plans.sql import with_ctes
from ordermart.sources import readers
from ordermart.sources.tables import new_run_folder, write_sorted

# Tables rebuilt by the selective refresh job.
SELECTIVE_TABLES = ("stg_products", "orders_enriched", "customer_monthly_metrics")


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse over `source_dir` writing into a new shared folder."""
    return Warehouse(spark, source_dir, new_run_folder(spark, "tables"))


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return readers.read_sources(spark, source_dir, (name,))[name]


def _plan(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table's plan from the raw exports, without writing anything."""
    return Warehouse(spark, source_dir, new_run_folder(spark, "plan")).build(name)


# What reports are built on. Stored first, the enriched orders are read in even
# parts, whatever share of them one customer has, and are computed only once.
# The monthly metrics deal them out evenly by themselves and read them once, so
# there the enriched orders are not stored, and only the columns used are moved.
ENRICHED = ("orders_enriched",)
MONTHLY = ("customer_monthly_metrics",)


def _built(spark: SparkSession, source_dir: str, names) -> Warehouse:
    """A new warehouse in which the named tables are stored, built in this order."""
    tables = warehouse(spark, source_dir)
    for name in names:
        tables.publish(name)
    return tables


# Reading sources.


def read_sources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the four raw exports read with declared schemas."""
    return readers.source_row_counts(readers.read_sources(spark, source_dir))


# Staged tables.


def stg_regions_job(spark, source_dir):
    """Staged regions (non-empty ids, missing names as ''), written sorted by region_id."""
    return warehouse(spark, source_dir).publish("stg_regions")


def stg_customers_job(spark, source_dir):
    """Staged customers with defaults and full name, repeats kept, written sorted by customer_id."""
    return warehouse(spark, source_dir).publish("stg_customers")


def stg_products_job(spark, source_dir):
    """Staged product catalogue, one cleaned row per id, written sorted by product_id."""
    return warehouse(spark, source_dir).publish("stg_products")


def stg_orders_job(spark, source_dir):
    """Staged orders: keys required, amounts repaired, re-sent rows collapsed; written sorted."""
    return warehouse(spark, source_dir).publish("stg_orders")


def latest_customer_rows_job(spark, source_dir):
    """One staged row per customer id, for callers that do not want repeated customers."""
    return staging.latest_customer_rows(_plan(spark, source_dir, "stg_customers"))


# Single cleaning rules over raw rows.


def require_keys_job(spark, source_dir):
    """Raw order rows whose order, customer and product ids and date are all present."""
    return columns.orders_with_keys(_raw(spark, source_dir, "raw_orders"))


def fill_defaults_job(spark, source_dir):
    """Every raw customer row with missing attributes replaced by the defaults."""
    return columns.customers_with_defaults(_raw(spark, source_dir, "raw_customers"))


def clamp_min_job(spark, source_dir):
    """Every raw order row with quantity and amount raised to their floors, unrounded."""
    return columns.repaired_amounts(_raw(spark, source_dir, "raw_orders"))


def latest_by_key_job(spark, source_dir):
    """One raw row per order key, the greatest in (product_id, quantity, amount)."""
    return columns.latest_raw_orders(_raw(spark, source_dir, "raw_orders"))


def round_money_job(spark, source_dir):
    """Each present raw amount rounded to cents, halves to even on the binary value."""
    return columns.rounded_amounts(_raw(spark, source_dir, "raw_orders"))


def cents_to_dollars_job(spark, source_dir):
    """Each present raw amount read as cents and converted to dollars."""
    return columns.dollars_from_cents(_raw(spark, source_dir, "raw_orders"))


def unit_price_job(spark, source_dir):
    """Each raw row's unit price from its repaired, rounded amount and repaired quantity."""
    return columns.unit_prices(_raw(spark, source_dir, "raw_orders"))


def date_parts_job(spark, source_dir):
    """Calendar parts of every distinct raw order date, stray dates included."""
    return columns.order_date_parts(_raw(spark, source_dir, "raw_orders"))


def calculate_profit_job(spark, source_dir):
    """Flat-margin profit of every staged order."""
    return columns.order_profit(_plan(spark, source_dir, "stg_orders"))


def month_diff_job(spark, source_dir):
    """Month boundaries from each staged order date to the latest one."""
    return columns.months_to_latest(_plan(spark, source_dir, "stg_orders"))


# Enrichment.


def orders_enriched_job(spark, source_dir):
    """Staged orders with customer and product attributes and profit, written sorted."""
    return warehouse(spark, source_dir).publish("orders_enriched")


def join_customers_job(spark, source_dir):
    """Staged orders with their customer's attributes; unknown customers give ''."""
    w = Warehouse(spark, source_dir, new_run_folder(spark, "plan"))
    return enrich.join_customers(w.build("stg_orders"), w.build("stg_customers"))


def join_products_job(spark, source_dir):
    """Staged orders with their product's attributes; unknown products give ''."""
    w = Warehouse(spark, source_dir, new_run_folder(spark, "plan"))
    return enrich.join_products(w.build("stg_orders"), w.build("stg_products"))


def sorted_table_roundtrip_job(spark, source_dir):
    """Write the enriched orders clustered by (order_date, order_id); read back."""
    target = new_run_folder(spark, "orders_enriched_sorted")
    write_sorted(_plan(spark, source_dir, "orders_enriched"), target, enrich.ENRICHED_SORT_KEY)
    return spark.read.parquet(target).select(
        "order_id", "order_date", "customer_id", "product_id",
        "quantity", "total_amount", "profit_amount",
    )


# Aggregates and marts.


def customer_monthly_metrics_job(spark, source_dir):
    """Per month and customer: orders, quantity, money, distinct items; written sorted."""
    return warehouse(spark, source_dir).publish("customer_monthly_metrics")


def daily_sales_job(spark, source_dir):
    """Per day, product and state: orders, quantity, money and distinct buyers; written sorted."""
    return _built(spark, source_dir, ENRICHED).publish("daily_sales")


def daily_sales_collapsed_job(spark, source_dir):
    """Daily sales folded over states on day and product, additive columns only."""
    return marts.daily_sales_collapsed(_built(spark, source_dir, ENRICHED).build("daily_sales"))


def daily_sales_engine_merge_job(spark, source_dir):
    """Daily sales as a summing merge on day and product would leave them."""
    return marts.daily_sales_engine_merge(_built(spark, source_dir, ENRICHED).build("daily_sales"))


def customer_lifetime_value_job(spark, source_dir):
    """The flagship: lifetime value, segment and churn status per customer."""
    return _built(spark, source_dir, MONTHLY).publish("customer_lifetime_value")


def monthly_sales_summary_job(spark, source_dir):
    """Monthly totals, margin, revenue per customer and growth, newest first."""
    stored = _built(spark, source_dir, MONTHLY).publish("monthly_sales_summary")
    return stored.orderBy(F.col("year_month").desc())


def distinct_counts_job(spark, source_dir):
    """Exact distinct products, categories and buyers per month."""
    return reports.distinct_counts(_built(spark, source_dir, ENRICHED).table("orders_enriched"))


def revenue_reconciliation_job(spark, source_dir):
    """Order rows and revenue per layer, to show the layers agree."""
    w = warehouse(spark, source_dir)
    w.refresh(["orders_enriched", "customer_monthly_metrics"])
    layers = {
        name: w.table(name)
        for name in (
            "stg_orders",
            "orders_enriched",
            "customer_monthly_metrics",
            "daily_sales",
            "customer_lifetime_value",
            "monthly_sales_summary",
        )
    }
    return reports.revenue_reconciliation(layers)


# Reports.


def customer_lifetime_value_deduplicated_job(spark, source_dir):
    """Lifetime value with repeated customers collapsed to one row each."""
    w = Warehouse(spark, source_dir, new_run_folder(spark, "plan"))
    return reports.customer_lifetime_value_deduplicated(
        w.build("stg_orders"), w.build("stg_customers"), w.build("stg_products")
    )


def repeat_customer_impact_job(spark, source_dir):
    """Revenue that repeated customer registrations add to the marts."""
    w = Warehouse(spark, source_dir, new_run_folder(spark, "plan"))
    return reports.repeat_customer_impact(
        w.build("stg_orders"), w.build("stg_customers"), w.build("stg_products")
    )


def segment_status_matrix_job(spark, source_dir):
    """Customers and revenue per value segment and churn status."""
    return reports.segment_status_matrix(_built(spark, source_dir, MONTHLY).build("customer_lifetime_value"))


def at_risk_valuable_customers_job(spark, source_dir):
    """VIP and High Value customers who are At Risk or Churned: the win-back list."""
    return reports.at_risk_valuable_customers(_built(spark, source_dir, MONTHLY).build("customer_lifetime_value"))


def state_monthly_revenue_job(spark, source_dir):
    """Monthly orders, revenue and buyers per customer state."""
    return reports.state_monthly_revenue(_built(spark, source_dir, ENRICHED).table("orders_enriched"))


def category_monthly_revenue_job(spark, source_dir):
    """Monthly orders, quantity, revenue and profit per product category."""
    return reports.category_monthly_revenue(_built(spark, source_dir, ENRICHED).table("orders_enriched"))


def customer_segment_job(spark, source_dir):
    """Value segment of each buying customer."""
    return reports.customer_segment(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def customer_tenure_job(spark, source_dir):
    """Inclusive month span between each customer's first and last purchase."""
    return reports.customer_tenure(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def customer_recency_job(spark, source_dir):
    """Months from each customer's last purchase to the latest month in the data."""
    return reports.customer_recency(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def churn_status_job(spark, source_dir):
    """Active, At Risk or Churned for each buying customer."""
    return reports.churn_status_report(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def profit_margin_job(spark, source_dir):
    """Monthly profit margin percent."""
    return reports.profit_margin(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def revenue_per_customer_job(spark, source_dir):
    """Monthly revenue per buying customer."""
    return reports.revenue_per_customer_report(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def revenue_growth_job(spark, source_dir):
    """Month-over-month revenue growth against the previous month with orders."""
    return reports.revenue_growth(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def customer_growth_job(spark, source_dir):
    """Month-over-month growth in buying customers against the previous month with orders."""
    return reports.customer_growth(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


# Approximate distinct counts.


def daily_unique_buyers_approx_job(spark, source_dir):
    """Estimated distinct buyers per day, product and state."""
    return approx.daily_unique_buyers_approx(_built(spark, source_dir, ENRICHED).table("orders_enriched"))


def monthly_unique_customers_approx_job(spark, source_dir):
    """Estimated buying customers per month."""
    return approx.monthly_unique_customers_approx(_built(spark, source_dir, ENRICHED).table("orders_enriched"))


def customer_monthly_metrics_approx_job(spark, source_dir):
    """Monthly customer metrics with estimated distinct products and categories."""
    return approx.customer_monthly_metrics_approx(_built(spark, source_dir, ENRICHED).table("orders_enriched"))


# Data checks.


def check_not_null_job(spark, source_dir):
    """NULL count of each checked raw order column."""
    return quality.raw_not_null_counts(_raw(spark, source_dir, "raw_orders"))


def check_unique_job(spark, source_dir):
    """Staged order ids held by more than one row."""
    return quality.repeated_order_ids(_plan(spark, source_dir, "stg_orders"))


def check_unique_customers_job(spark, source_dir):
    """Staged customer ids held by more than one row."""
    return quality.repeated_customer_ids(_plan(spark, source_dir, "stg_customers"))


def check_accepted_values_job(spark, source_dir):
    """Staged customer states outside the accepted list."""
    return quality.unaccepted_states(_plan(spark, source_dir, "stg_customers"))


def check_relationships_job(spark, source_dir):
    """Staged orders whose customer or product has no staged row."""
    w = Warehouse(spark, source_dir, new_run_folder(spark, "plan"))
    return quality.orphan_orders(w.build("stg_orders"), w.build("stg_customers"), w.build("stg_products"))


def check_positive_values_job(spark, source_dir):
    """Staged order quantities, amounts and unit prices at or below zero."""
    return quality.non_positive_order_values(_plan(spark, source_dir, "stg_orders"))


def check_valid_email_job(spark, source_dir):
    """Staged customer emails that fail the pattern."""
    return quality.invalid_emails(_plan(spark, source_dir, "stg_customers"))


def quality_report_job(spark, source_dir):
    """All 30 declared checks over freshly built tables."""
    return warehouse(spark, source_dir).refresh()


def quality_report_table_job(spark, source_dir):
    """Only the staged orders' 12 checks, over a fresh build of that table."""
    w = warehouse(spark, source_dir)
    w.publish("stg_orders")
    return w.quality_report(["stg_orders"])


# Refresh.


def full_refresh_job(spark, source_dir):
    """Rebuild the nine tables in order, then grade them with the 30 checks."""
    return warehouse(spark, source_dir).refresh()


def selective_refresh_job(spark, source_dir):
    """Rebuild three named tables and report their checks."""
    return warehouse(spark, source_dir).refresh(SELECTIVE_TABLES)


def product_reloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nightly product reloads, read with their declared schema."""
    return _raw(spark, source_dir, "product_loads")


def scd1_upsert_from(spark: SparkSession, source_dir: str, current: DataFrame) -> DataFrame:
    """Store `current`, apply every nightly reload and replace the stored table by the result."""
    store = warehouse(spark, source_dir).store
    stored = store.publish("stg_products", current, ["product_id"])
    merged = products.apply_product_reloads(stored, product_reloads(spark, source_dir))
    return store.publish("stg_products", merged, ["product_id"])


def catalogue_reload_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Past sales that change category when the reloads replace the exported catalogue."""
    before = staging.stg_products(_raw(spark, source_dir, "raw_products"), loaded_at=products.EXPORTED)
    after = products.apply_product_reloads(before, product_reloads(spark, source_dir))
    return products.catalogue_reload_impact(_plan(spark, source_dir, "stg_orders"), before, after)


# Growth and audit.


def monthly_growth_drivers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and buyers gained, kept and lost each month."""
    return growth.monthly_growth_drivers(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month still buy, month by month."""
    return growth.customer_cohort_retention(_built(spark, source_dir, MONTHLY).table("customer_monthly_metrics"))


def source_cleaning_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What staging drops, repairs and supersedes; dropped rows are kept in quarantine tables."""
    return audit.source_cleaning_audit(readers.read_sources(spark, source_dir), new_run_folder(spark, "audit"))


# Reference SQL of the selective refresh's report.
SELECTIVE_REFRESH_SQL = (
    "SELECT * FROM (" + quality.QUALITY_REPORT_SQL + ") WHERE table_name IN ("
    + ", ".join(f"'{t}'" for t in SELECTIVE_TABLES) + ")"
)

# Reference SQL of the sorted round trip: the enriched orders' listed columns.
SORTED_TABLE_ROUNDTRIP_SQL = with_ctes(
    ENRICHED_CTES,
    """SELECT order_id, order_date, customer_id, product_id, quantity, total_amount, profit_amount
FROM orders_enriched""",
)
