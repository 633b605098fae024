"""Reading, landing, staging and enriching the live order feed.

The feed repeats the raw order columns with `order_date` as a timestamp,
plus `arrived_at` (delivery time) and `batch_id` (the 15-minute delivery
window).  Some rows are delivered twice as exact copies; some orders, and
some whole files, arrive weeks late.  Each micro-batch is landed first: its
distinct rows that are not yet in the landed table, which is partitioned by
day of delivery, are appended to it.  No time limit applies, so files may be
delivered in any order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ordermart import schemas
from ordermart.functions.calendar import date_part_columns
from ordermart.plans import enrich
from ordermart.plans.staging import latest_repaired_orders, load_time
from ordermart.sources.tables import hadoop_path, path_exists

MICROS_PER_DAY = 86_400_000_000

ENRICHED_STREAM_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "customer_name",
    "customer_state",
    "product_id",
    "product_name",
    "product_category",
    "quantity",
    "unit_price",
    "total_amount",
    "profit_amount",
]


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source lists a folder (or a glob); a single Parquet file is turned
    into a glob matching only that file.
    """
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = schemas.ORDER_FEED
) -> DataFrame:
    """The order feed, or another delivered table, as a stream with its declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_landed(spark: SparkSession, target: str, batch: int | None = None) -> DataFrame:
    """The landed feed rows, of one micro-batch or of all; empty before the first."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schemas.ORDER_FEED)
    rows = _landed(spark, target)
    if batch is not None:
        rows = rows.where(F.col("landed_batch") == batch)
    return rows.select(*schemas.ORDER_FEED.names)


def _landed(spark: SparkSession, target: str) -> DataFrame:
    schema = StructType([*schemas.ORDER_FEED, StructField("landed_batch", LongType()), StructField("arrival_day", DateType())])
    return spark.read.schema(schema).parquet(target)


def land_batch(rows: DataFrame, batch: int, target: str) -> DataFrame:
    """Append the rows of a micro-batch that were never delivered before; return them.

    Rows count as the same when every column agrees, NULLs included.  Only the
    landed rows of the same delivery days are compared.  A batch that runs
    again replaces what it wrote itself.
    """
    spark = rows.sparkSession
    fresh = rows.select(*schemas.ORDER_FEED.names).distinct().withColumn("arrival_day", utc_day("arrived_at"))
    if path_exists(spark, target):
        days = [r.arrival_day for r in fresh.select("arrival_day").distinct().collect()]
        same_days = F.col("arrival_day").isin([d for d in days if d]) | F.col("arrival_day").isNull()
        earlier = _landed(spark, target).where((F.col("landed_batch") != batch) & same_days)
        same = reduce(and_, (fresh[c].eqNullSafe(earlier[c]) for c in schemas.ORDER_FEED.names))
        fresh = fresh.join(earlier, same, "left_anti")
    fresh.write.mode("overwrite").partitionBy("arrival_day").parquet(f"{target}/landed_batch={batch}")
    return read_landed(spark, target, batch)


def land_order_feed(
    feed: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append distinct feed rows to the landed Parquet table at `target`.

    The checkpoint records the files consumed and a repeated batch replaces
    its own rows, so a stop at any point neither loses nor repeats a row.
    """

    def land(rows: DataFrame, batch: int) -> None:
        land_batch(rows, batch, target)

    writer = feed.writeStream.foreachBatch(land)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def stage_feed_orders(feed: DataFrame, loaded_at=None) -> DataFrame:
    """Feed rows staged as the raw orders are.

    Required ids and time, repaired quantity and amount, unit price, one
    row per (customer_id, order time, order_id) with the staging survivor
    rule; then order_date becomes the UTC day of the order time.
    """
    best = latest_repaired_orders(feed)
    day = best.withColumn("order_date", utc_day("order_date"))
    parts = date_part_columns("order_date")
    return day.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "total_amount",
        "unit_price",
        parts["year"].alias("year"),
        parts["quarter"].alias("quarter"),
        parts["month"].alias("month"),
        load_time(loaded_at).alias("inserted_at"),
    )


def enrich_feed_orders(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Feed rows staged and enriched exactly as raw orders are."""
    return enrich.orders_enriched(stage_feed_orders(feed), customers, products)
