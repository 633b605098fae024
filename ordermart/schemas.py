"""Declared schemas of the raw exports and the live order feed.

Sources are read with these schemas instead of inferring them, so a file
whose columns drift is rejected instead of turning into NULL columns.
"""

from pyspark.sql import types as T

RAW_REGIONS = T.StructType(
    [
        T.StructField("region_id", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

PRODUCT_LOADS = T.StructType(
    RAW_PRODUCTS.fields + [T.StructField("loaded_at", T.TimestampType())]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

ORDER_FEED = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Raw table name -> declared schema.
SOURCES = {
    "raw_regions": RAW_REGIONS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "product_loads": PRODUCT_LOADS,
    "order_feed": ORDER_FEED,
    "order_corrections": ORDER_FEED,
}
