"""Runnable feed jobs: each takes a Spark session and a source folder.

The feed (`order_feed.parquet` under the source folder, a file or a folder
of files) is read as a stream and processed with an available-now trigger:
every delivered file is consumed, then the query stops.  Run on a schedule,
each run resumes from its checkpoint.  Tables, state and checkpoints live in
a fresh folder under the session's shared checkpoint directory.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.operators.checks import run_checks
from ordermart.plans import enrich, quality
from ordermart.plans.enrich import ENRICHED_CTES, orders_enriched_cte
from ordermart.plans.marts import (
    CUSTOMER_BASE_CTE,
    MONTHLY_SUMMARY_CTE,
    customer_monthly_metrics_cte,
    daily_sales_cte,
)
from ordermart.plans.products import RELOADED_PRODUCTS_CTES
from ordermart.plans.refresh import Warehouse
from ordermart.plans.sql import round_money_sql, with_ctes
from ordermart.plans.staging import stg_orders_cte
from ordermart.sources.days import DayTable
from ordermart.sources.readers import read_source, source_path
from ordermart.sources.tables import new_run_folder
from ordermart.streaming import feed, summaries
from ordermart.streaming.grades import BatchGrades
from ordermart.streaming.history import BY_ARRIVAL, SalesHistory, fold_arrivals, staged_again
from ordermart.streaming.nightly import NightlyWarehouse
from ordermart.streaming.state import IncrementalSummary, fold_stream


# The live order feed, and with it the stream of later corrections.
FEED = ("order_feed",)
DELIVERIES = ("order_feed", "order_corrections")


class FeedRun:
    """One run of the feed jobs over a source folder, in its own folder.

    `max_files_per_trigger` bounds a micro-batch; with `buckets` the dimension
    copies are written in so many buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str | None = None,
        max_files_per_trigger: int | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root or new_run_folder(spark, "feed")
        self.max_files_per_trigger = max_files_per_trigger
        self.buckets = buckets
        self._dimensions: tuple[DataFrame, DataFrame] | None = None
        self.warehouse = Warehouse(spark, source_dir, f"{self.root}/tables")

    def feed_stream(self) -> DataFrame:
        return feed.read_feed_stream(
            self.spark, source_path(self.source_dir, "order_feed"), self.max_files_per_trigger
        )

    def dimensions(self) -> tuple[DataFrame, DataFrame]:
        """Staged customers and products, built once; every micro-batch joins them.

        A join is split as finely as the session's shuffles, and more finely for
        a customer with many orders.  For many small batches, `buckets` saves the
        shuffle of the dimension: only the micro-batch is dealt into the buckets.
        But then a batch is joined in as many tasks as there are buckets.
        """
        if self._dimensions is None:
            names = {"stg_customers": "customer_id", "stg_products": "product_id"}
            self._dimensions = tuple(
                self._bucketed(name, key) if self.buckets else self.warehouse.publish(name) for name, key in names.items()
            )
        return self._dimensions

    def _bucketed(self, name: str, key: str) -> DataFrame:
        table = f"{name}_{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/dimensions/{table}"
        (
            self.warehouse.build(name)
            .write.bucketBy(self.buckets, key)
            .sortBy(key)
            .option("path", path)
            .saveAsTable(table)
        )
        return self.spark.table(table)

    def enrich(self, batch: DataFrame) -> DataFrame:
        customers, products = self.dimensions()
        return feed.enrich_feed_orders(batch, customers, products)

    def run(self, summary: IncrementalSummary, fold, name: str) -> None:
        """Fold the whole feed into `summary` through a checkpointed stream.

        Without any delivery the summary gets one batch without rows.
        """
        self.dimensions()
        query = fold_stream(
            self.feed_stream(),
            lambda rows, label: fold(summary, rows, label),
            f"{self.root}/checkpoints/{name}",
            lambda rows, batch: self.enrich(feed.land_batch(rows, batch, f"{self.root}/landed/{name}")),
        )
        query.awaitTermination()
        if not summary.labels():
            fold(summary, self.enrich(self.spark.createDataFrame([], schemas.ORDER_FEED)), "empty")

    def backfill(self, fold, summary: IncrementalSummary) -> None:
        """Fold the raw orders in as the summary's base batch."""
        fold(summary, self.warehouse.build("orders_enriched"), "base")


def deliveries(spark: SparkSession, source_dir: str, names=DELIVERIES, max_files: int | None = None) -> DataFrame:
    """The named feeds as one stream, of at most `max_files` new files each at a time."""
    streams = [feed.read_feed_stream(spark, source_path(source_dir, name), max_files) for name in names]
    return reduce(DataFrame.unionByName, streams)


def update_sales_history(
    spark: SparkSession, source_dir: str, root: str, names=DELIVERIES, exports: bool = True, max_files: int | None = None
) -> SalesHistory:
    """Bring the daily sales under `root` up to date with all that arrived since the last run.

    With `exports` the first run begins with the raw orders. Corrections replace
    what arrived before them; the order feed alone has none, so there the
    survivor of one order is that of staging.
    """
    tables = Warehouse(spark, source_dir, f"{root}/tables")
    if not tables.store.exists("stg_customers"):
        tables.publish("stg_customers")
    history = SalesHistory(spark, root, tables.table("stg_customers"), BY_ARRIVAL if "order_corrections" in names else ())
    if exports:
        history.backfill(tables.build("stg_orders"))
    fold_arrivals(deliveries(spark, source_dir, names, max_files), history.fold, f"{root}/checkpoints/{'-'.join(names)}")
    return history


def stream_daily_sales(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Fold the delivered feed into the daily summary kept under `root`.

    Resumes from the checkpoint under `root`, so a scheduled run consumes
    only what arrived since the previous one.  Returns the current summary.
    """
    return update_sales_history(spark, source_dir, root, FEED, exports=False).daily_sales()


def feed_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged orders' twelve declared checks over the staged feed orders.

    Feed rows are staged as the raw orders are (copies collapse on the order
    key) and checked against the staged customers and products, so bad feed
    data is graded before it reaches the summaries.
    """
    run = FeedRun(spark, source_dir)
    customers, products = run.dimensions()
    rows = read_source(spark, source_path(source_dir, "order_feed"), schemas.ORDER_FEED)
    tables = {
        "stg_feed_orders": feed.stage_feed_orders(rows),
        "stg_customers": customers,
        "stg_products": products,
    }
    return run_checks(quality.order_checks("stg_feed_orders"), tables)


def grade_feed_batches(spark: SparkSession, source_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Grade the batches that arrived since the last run; return the whole report under `root`."""
    tables = Warehouse(spark, source_dir, f"{root}/tables")
    names = ("stg_customers", "stg_products")
    grades = BatchGrades(spark, root, {n: tables.table(n) if tables.store.exists(n) else tables.publish(n) for n in names})
    fold_arrivals(deliveries(spark, source_dir, FEED, max_files), grades.fold, f"{root}/checkpoints/grades")
    return grades.read()


def feed_quality_report_per_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve graded checks for every delivered batch of feed orders."""
    return grade_feed_batches(spark, source_dir, new_run_folder(spark, "grades"))


def order_feed_landing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land distinct feed rows in an append-only table; return the table."""
    run = FeedRun(spark, source_dir)
    target = f"{run.root}/landed_orders"
    stream = feed.read_feed_stream(spark, source_path(source_dir, "order_feed"))
    feed.land_order_feed(stream, target, f"{run.root}/checkpoints/landing").awaitTermination()
    return feed.read_landed(spark, target)


def orders_enriched_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and enrich feed orders as they arrive; return the enriched table.

    An order that comes again with other values is enriched again with its day.
    """
    root = new_run_folder(spark, "enriched")
    tables = Warehouse(spark, source_dir, f"{root}/tables")
    customers, products = (tables.publish(name) for name in ("stg_customers", "stg_products"))
    history = SalesHistory(spark, root, customers, version=())

    def enriched_orders(days=None) -> DataFrame:
        orders = staged_again(history.orders.read(days))
        return enrich.orders_enriched(orders, customers, products).select(*feed.ENRICHED_STREAM_COLUMNS)

    table = DayTable(spark, f"{root}/orders_enriched_by_day", enriched_orders().schema, ["order_date", "order_id"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        if days := history.fold_orders(batch):
            table.replace(enriched_orders(days))

    fold_arrivals(deliveries(spark, source_dir, FEED), fold, f"{root}/checkpoints/enriched")
    return table.read()


def daily_sales_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sales summary kept from the feed alone; late orders count."""
    return stream_daily_sales(spark, source_dir, new_run_folder(spark, "sales"))


def daily_sales_stream_sketch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """As the daily sales stream, with buyers kept as mergeable sketches."""
    run = FeedRun(spark, source_dir)
    state = summaries.daily_sales_sketch_state(spark, f"{run.root}/daily_sales_sketch_state")
    run.run(state, summaries.fold_daily_sales, "daily_sales_sketch")
    return summaries.daily_sales_sketch_summary(state)


def daily_sales_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales over the raw orders, then the feed folded in batch by batch."""
    return update_sales_history(spark, source_dir, new_run_folder(spark, "sales"), FEED).daily_sales()


def daily_sales_incremental_compacted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The incremental daily summary after all its days were written into one version.

    Readers then open one set of files; the table is unchanged.
    """
    history = update_sales_history(spark, source_dir, new_run_folder(spark, "sales"), FEED)
    history.daily.compact()
    return history.daily_sales()


def daily_sales_corrected_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales in which every order counts once, with the values of its latest delivery."""
    return update_sales_history(spark, source_dir, new_run_folder(spark, "sales")).daily_sales()


def incremental_refresh(
    spark: SparkSession, source_dir: str, root: str, max_files: int | None = None
) -> NightlyWarehouse:
    """Bring the warehouse under `root` up to date with all that arrived since the last run.

    The first run builds it from the raw exports. Catalogue reloads go first,
    so that new orders find the new products; then orders and corrections.
    """
    warehouse = NightlyWarehouse(spark, source_dir, root)
    warehouse.begin()
    loads = feed.read_feed_stream(spark, source_path(source_dir, "product_loads"), max_files, schemas.PRODUCT_LOADS)
    fold_arrivals(loads, warehouse.fold_reloads, f"{root}/checkpoints/product_loads")
    fold_arrivals(deliveries(spark, source_dir, max_files=max_files), warehouse.fold_deliveries, f"{root}/checkpoints/deliveries")
    warehouse.finish()
    return warehouse


def incremental_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer metrics as stored after a nightly run over all deliveries."""
    return incremental_refresh(spark, source_dir, new_run_folder(spark, "nightly")).monthly.read()


def warehouse_with_feed(spark: SparkSession, source_dir: str) -> NightlyWarehouse:
    """The stored warehouse over the raw exports after it took in the feed."""
    root = new_run_folder(spark, "warehouse")
    warehouse = NightlyWarehouse(spark, source_dir, root, version=())
    warehouse.begin()
    fold_arrivals(deliveries(spark, source_dir, FEED), warehouse.fold_deliveries, f"{root}/checkpoints/feed")
    return warehouse


def customer_monthly_metrics_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customer metrics over raw and feed orders, distinct counts exact."""
    return warehouse_with_feed(spark, source_dir).monthly.read()


def customer_lifetime_value_with_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime value over raw and feed orders; the table is written after the update."""
    return warehouse_with_feed(spark, source_dir).publish_mart("customer_lifetime_value")


def monthly_sales_summary_with_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales trend over raw and feed orders, newest month first."""
    stored = warehouse_with_feed(spark, source_dir).publish_mart("monthly_sales_summary")
    return stored.orderBy(F.col("year_month").desc())


# Reference SQL of the feed jobs, over the raw tables and the feed.


_FEED_CTES = [
    stg_orders_cte("order_feed", "stg_feed_orders", day="CAST(timezone('UTC', order_date) AS DATE)"),
    orders_enriched_cte("stg_feed_orders", "feed_enriched"),
]
_ALL_ENRICHED = ENRICHED_CTES + _FEED_CTES + [
    "all_enriched AS (SELECT * FROM orders_enriched UNION ALL SELECT * FROM feed_enriched)"
]

ORDER_FEED_LANDING_SQL = "SELECT DISTINCT * FROM order_feed"

ORDERS_ENRICHED_STREAM_SQL = with_ctes(
    ENRICHED_CTES[1:3] + _FEED_CTES,
    "SELECT " + ", ".join(feed.ENRICHED_STREAM_COLUMNS) + " FROM feed_enriched",
)

DAILY_SALES_STREAM_SQL = with_ctes(
    ENRICHED_CTES[1:3] + _FEED_CTES + [daily_sales_cte("feed_enriched")],
    "SELECT * FROM daily_sales",
)

DAILY_SALES_INCREMENTAL_SQL = with_ctes(
    _ALL_ENRICHED + [daily_sales_cte("all_enriched")], "SELECT * FROM daily_sales"
)

def delivered_orders_cte(name: str = "delivered", sources=("order_feed", "order_corrections")) -> str:
    """SQL of the delivered orders, each with the values of its latest delivery."""
    rows = " UNION ALL ".join(f"SELECT * FROM {s}" for s in sources)
    return f"""{name}_clean AS (
  SELECT order_id, customer_id, product_id, order_date, arrived_at,
         greatest(coalesce(quantity, 1), 1) AS quantity,
         {round_money_sql("greatest(CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END, 0.0)")} AS total_amount
  FROM ({rows})
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND product_id IS NOT NULL AND order_date IS NOT NULL),
{name} AS (
  SELECT order_id, customer_id, product_id, CAST(timezone('UTC', order_date) AS DATE) AS order_date, quantity, total_amount,
         {round_money_sql("total_amount / quantity")} AS unit_price,
         CAST(year(timezone('UTC', order_date)) AS INTEGER) AS year,
         CAST(quarter(timezone('UTC', order_date)) AS INTEGER) AS quarter,
         CAST(month(timezone('UTC', order_date)) AS INTEGER) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, order_date, order_id
          ORDER BY arrived_at DESC, product_id DESC, quantity DESC, total_amount DESC) AS rn
        FROM {name}_clean) WHERE rn = 1)"""


_CORRECTED_CTES = [
    delivered_orders_cte(),
    "all_orders AS (SELECT * FROM stg_orders UNION ALL SELECT * FROM delivered)",
]

DAILY_SALES_CORRECTED_SQL = with_ctes(
    ENRICHED_CTES[:3] + _CORRECTED_CTES + [orders_enriched_cte("all_orders", "all_enriched"), daily_sales_cte("all_enriched")],
    "SELECT * FROM daily_sales",
)

INCREMENTAL_REFRESH_SQL = with_ctes(
    [*ENRICHED_CTES[:2], *RELOADED_PRODUCTS_CTES]
    + _CORRECTED_CTES
    + [orders_enriched_cte("all_orders", "all_enriched"), customer_monthly_metrics_cte("all_enriched")],
    "SELECT * FROM customer_monthly_metrics",
)

CUSTOMER_MONTHLY_METRICS_INCREMENTAL_SQL = with_ctes(
    _ALL_ENRICHED + [customer_monthly_metrics_cte("all_enriched")],
    "SELECT * FROM customer_monthly_metrics",
)

CUSTOMER_LIFETIME_VALUE_WITH_FEED_SQL = with_ctes(
    _ALL_ENRICHED + [customer_monthly_metrics_cte("all_enriched"), CUSTOMER_BASE_CTE],
    "SELECT * FROM customer_lifetime_value",
)

MONTHLY_SALES_SUMMARY_WITH_FEED_SQL = with_ctes(
    _ALL_ENRICHED + [customer_monthly_metrics_cte("all_enriched"), MONTHLY_SUMMARY_CTE],
    """SELECT year_month, total_orders, total_quantity, total_revenue, total_profit,
       profit_margin_pct, unique_customers, revenue_per_customer, total_products_sold,
       revenue_growth_pct, customer_growth_pct
FROM monthly_sales_summary ORDER BY year_month DESC""",
)

FEED_QUALITY_REPORT_SQL = with_ctes(
    ENRICHED_CTES[1:3] + _FEED_CTES[:1],
    "SELECT *, " + quality.GRADE_SQL + " FROM ("
    + "\nUNION ALL ".join(quality.order_check_rows("stg_feed_orders")) + ")",
)
