"""Stored orders and summaries under late, repeated and corrected deliveries."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.streaming import jobs as feed_jobs
from ordermart.streaming.history import SalesHistory
from tests.frames import difference, duck

CUSTOMERS = [(1, "CA"), (2, "TX"), (3, "CA")]


def at(day, hour=12):
    return datetime(2025, 1, day, hour)


def orders(spark, *rows):
    """(order, customer, product, ordered at, quantity, amount, arrived at); made up for the test."""
    return spark.createDataFrame([(*r, 0) for r in rows], schemas.ORDER_FEED)


def summary(history):
    columns = ("order_date", "product_id", "customer_state", "order_count", "total_quantity", "total_revenue", "unique_customers")
    return sorted(tuple(r[c] for c in columns) for r in history.daily_sales().collect())


@pytest.fixture
def history(spark, tmp_path):
    staged = spark.createDataFrame(
        [(50, 3, 7, date(2025, 1, 2), 1, 5.0)],
        "order_id long, customer_id long, product_id long, order_date date, quantity long, total_amount double",
    )
    found = SalesHistory(spark, str(tmp_path / "history"), spark.createDataFrame(CUSTOMERS, "customer_id long, state string"))
    found.backfill(staged)
    return found


ORDER = (10, 1, 7, at(2), 2, 20.0, at(2, 13))
MOVED = (10, 1, 8, at(2), 3, 33.0, at(5))
SECOND = (11, 1, 7, at(2, 9), 1, 4.0, at(3))
EXPORTED = (date(2025, 1, 2), 7, "CA", 1, 1, 5.0, 1)


def test_a_correction_takes_back_what_its_order_counted(spark, history):
    assert history.fold(orders(spark, ORDER, SECOND)) == [date(2025, 1, 2)]
    assert summary(history) == [(date(2025, 1, 2), 7, "CA", 3, 4, 29.0, 2)]
    history.fold(orders(spark, MOVED))
    assert summary(history) == [(date(2025, 1, 2), 7, "CA", 2, 2, 9.0, 2), (date(2025, 1, 2), 8, "CA", 1, 3, 33.0, 1)]
    # The last order of the buyer leaves the product: row and buyer go with it.
    history.fold(orders(spark, (11, 1, 8, at(2, 9), 1, 4.0, at(6))))
    assert summary(history) == [EXPORTED, (date(2025, 1, 2), 8, "CA", 2, 4, 37.0, 1)]


@pytest.mark.parametrize("batches", [[[ORDER], [MOVED]], [[MOVED], [ORDER]], [[ORDER, MOVED]], [[ORDER], [MOVED], [ORDER], [MOVED]]])
def test_deliveries_in_any_order_and_again_count_once(spark, history, batches):
    for rows in batches:
        history.fold(orders(spark, *rows))
    assert summary(history) == [EXPORTED, (date(2025, 1, 2), 8, "CA", 1, 3, 33.0, 1)]


def test_equal_stamps_keep_the_greatest_values(spark, history):
    tied = (10, 1, 8, at(2), 3, 34.0, at(5))
    history.fold(orders(spark, tied))
    history.fold(orders(spark, MOVED, (12, None, 8, at(2), 1, 1.0, at(5))))
    assert summary(history)[1] == (date(2025, 1, 2), 8, "CA", 1, 3, 34.0, 1)


def test_days_that_a_batch_does_not_touch_are_neither_read_nor_written(spark, history):
    history.fold(orders(spark, (20, 2, 7, at(20), 1, 1.0, at(21))))
    history.fold(orders(spark, (21, 2, 7, at(21), 1, 1.0, at(21))))
    newest = history.daily.versions()[0]
    assert [r.order_date for r in spark.read.parquet(newest).collect()] == [date(2025, 1, 21)]
    files = history.orders.read([date(2025, 1, 20)]).inputFiles()
    versions = history.orders.versions()
    assert files and not any(versions[0] in f for f in files)
    assert history.fold(orders(spark)) == [] and history.daily.versions()[0] == newest


def deliver(spark, src, dst, name, part, parts):
    """Add one of `parts` pieces of a delivered table to the folder `dst`."""
    rows = spark.read.parquet(f"{src}/{name}.parquet")
    picked = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part)
    picked.coalesce(1).write.mode("append").parquet(f"{dst}/{name}.parquet")


@pytest.fixture(scope="module")
def exports(spark, sf0001, tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("exports"))
    for name in ("raw_regions", "raw_customers", "raw_products", "raw_orders"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")
    return dst


def test_nightly_runs_equal_one_rebuild(spark, sf0001, exports, tmp_path):
    root = str(tmp_path / "warehouse")
    con = duck(sf0001)
    for night, parts in enumerate([(2, 0), (1, 1)]):
        # Corrections come a night before their orders, and one file comes twice.
        deliver(spark, sf0001, exports, "order_corrections", parts[1], 2)
        deliver(spark, sf0001, exports, "order_feed", parts[0], 3)
        deliver(spark, sf0001, exports, "order_feed", 0, 3)
        deliver(spark, sf0001, exports, "product_loads", 1 - night, 2)
        warehouse = feed_jobs.incremental_refresh(spark, exports, root, max_files=1 if night else None)
    monthly = warehouse.monthly.read().toPandas()
    assert difference(monthly, con.sql(feed_jobs.INCREMENTAL_REFRESH_SQL).df()) is None
    assert difference(warehouse.history.daily_sales().toPandas(), con.sql(feed_jobs.DAILY_SALES_CORRECTED_SQL).df()) is None
    assert warehouse.tables.store.read("quality_report").count() == 30
    versions = warehouse.monthly.versions()
    again = feed_jobs.incremental_refresh(spark, exports, root)
    assert again.monthly.versions() == versions
