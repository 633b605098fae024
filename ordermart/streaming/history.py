"""Orders and their daily summary, stored by order day and kept right as deliveries arrive.

A delivery is an order on its way in: the first time, again, late, or corrected.
Every order is stored once, with the values of its latest delivery, under the
UTC day of its own time, so a delivery only concerns that day. Folding a batch in
merges it with the stored orders of its days and sums these days up anew. An
order that moves to another product leaves the old product's row, which goes
when it has no orders left; a buyer is counted as long as an order names them.

The latest delivery is a maximum, so batches may come in any order, in any
split and more than once. A run that stops between the two tables folds the
same batch again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.calendar import date_part_columns
from ordermart.operators.cleaning import require_keys
from ordermart.operators.dedupe import latest_by_key
from ordermart.operators.lookup import lookup
from ordermart.plans import marts
from ordermart.plans.staging import ORDER_PAYLOAD, REQUIRED_ORDER_COLUMNS, repair_order_columns, with_unit_price
from ordermart.sources.days import DayTable, days_of
from ordermart.streaming.feed import MICROS_PER_DAY, utc_day

#: An order as stored. Exported and delivered orders never replace each other.
STORED_ORDER = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("exported", T.BooleanType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)
STORED_KEY = ["exported", "customer_id", "ordered_at", "order_id", "order_date"]

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("total_profit", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("unique_customers", T.LongType()),
    ]
)

#: Which of an order's deliveries counts: the latest, or with none of these the greatest in its values alone.
BY_ARRIVAL = ("arrived_at",)


def exported_orders(staged_orders: DataFrame) -> DataFrame:
    """Staged orders of the raw exports in the stored form; their order time is the start of the day."""
    start = F.timestamp_micros(F.unix_date("order_date").cast("bigint") * MICROS_PER_DAY)
    return staged_orders.withColumns(
        {"exported": F.lit(True), "ordered_at": start, "arrived_at": F.lit(None).cast("timestamp")}
    ).select(*STORED_ORDER.names)


def delivered_orders(deliveries: DataFrame) -> DataFrame:
    """Delivered rows in the stored form: required columns present, values repaired as in staging."""
    repaired = repair_order_columns(require_keys(deliveries, REQUIRED_ORDER_COLUMNS))
    return repaired.withColumns(
        {"exported": F.lit(False), "ordered_at": F.col("order_date"), "order_date": utc_day("order_date")}
    ).select(*STORED_ORDER.names)


def latest_deliveries(orders: DataFrame, version: Sequence[str] = BY_ARRIVAL) -> DataFrame:
    """One row per order: the greatest in `version`, then in its values."""
    return latest_by_key(orders, STORED_KEY, [*version, *ORDER_PAYLOAD]).select(*STORED_ORDER.names)


def staged_again(orders: DataFrame) -> DataFrame:
    """Stored orders with the columns that enrichment reads from staged orders."""
    parts = date_part_columns("order_date")
    return with_unit_price(orders).withColumns({c: parts[c] for c in ("year", "quarter", "month")})


def sum_up_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The daily sales rows of stored orders."""
    return marts.daily_sales(lookup(orders, customers, "customer_id", {"customer_state": "state"}))


def fold_arrivals(rows: DataFrame, fold: Callable[[DataFrame, int], object], checkpoint: str) -> None:
    """Give every batch that newly arrived on the stream `rows` to `fold`, with its number, then stop.

    `checkpoint` records what was folded; a batch that a stopped run left half
    done comes again.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        fold(batch, batch_id)

    writer = rows.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


class SalesHistory:
    """Stored orders and daily sales under `root`, for the staged `customers`."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame, version: Sequence[str] = BY_ARRIVAL):
        self.customers = customers
        self.version = tuple(version)
        self.orders = DayTable(spark, f"{root}/orders_by_day", STORED_ORDER, ["order_date", "customer_id", "order_id"])
        self.daily = DayTable(spark, f"{root}/daily_sales_by_day", DAILY_SCHEMA, marts.DAILY_KEY)

    def backfill(self, staged_orders: DataFrame) -> None:
        """Begin with the exported orders, unless a run has done so before."""
        if not self.orders.exists():
            self.orders.begin(exported_orders(staged_orders))
        if not self.daily.exists():
            self.daily.begin(sum_up_days(self.orders.read(), self.customers), in_ranges=True)

    def fold_orders(self, deliveries: DataFrame) -> list[date]:
        """Merge a batch of deliveries into the stored orders; the days that it touches."""
        new = latest_deliveries(delivered_orders(deliveries), self.version).persist()
        try:
            days = days_of(new, "order_date")
            if days:
                stored = self.orders.read(days)
                self.orders.replace(latest_deliveries(stored.unionByName(new), self.version))
        finally:
            new.unpersist()
        return days

    def fold(self, deliveries: DataFrame, batch_id: int | None = None) -> list[date]:
        """Merge a batch of deliveries, whatever its number, and sum up the days that it touches."""
        days = self.fold_orders(deliveries)
        if days:
            self.daily.replace(sum_up_days(self.orders.read(days), self.customers), in_ranges=True)
        return days

    def daily_sales(self) -> DataFrame:
        """The stored summary as it is now."""
        return self.daily.read()
