"""Staged tables: the raw exports cleaned, defaulted and deduplicated.

Staging never trims or case-folds text: ' TX' and 'tx' stay distinct and
the data checks report them.  Every staged row carries the run's load time,
one value for the whole run, which also serves as the row version when rows
of one key collapse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import date_part_columns
from ordermart.functions.money import clamp_min, round_money, unit_price
from ordermart.operators.cleaning import fill_defaults, require_keys
from ordermart.operators.dedupe import latest_by_key
from ordermart.plans.sql import round_money_sql

# NULL replacements of the staged customer columns.
CUSTOMER_DEFAULTS = {
    "first_name": "",
    "last_name": "",
    "email": "",
    "city": "Unknown",
    "state": "Unknown",
}

# NULL replacements of the staged product columns.
PRODUCT_DEFAULTS = {
    "product_name": "",
    "category": "Uncategorized",
    "brand": "Generic",
}

# Lowest staged price and lowest staged quantity.
PRICE_FLOOR = 0.01
QUANTITY_FLOOR = 1
AMOUNT_FLOOR = 0.0

ORDER_KEY = ["customer_id", "order_date", "order_id"]
ORDER_PAYLOAD = ["product_id", "quantity", "total_amount"]
PRODUCT_PAYLOAD = ["product_name", "category", "brand", "price"]
CUSTOMER_PAYLOAD = ["first_name", "last_name", "email", "city", "state"]
REQUIRED_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date"]

# Sort keys of the staged tables when written.
SORT_KEYS = {
    "stg_regions": ["region_id"],
    "stg_customers": ["customer_id"],
    "stg_products": ["product_id"],
    "stg_orders": ORDER_KEY,
}


def load_time(loaded_at=None) -> Column:
    """The run's load time: a given timestamp, or the query start time."""
    if loaded_at is None:
        return F.current_timestamp()
    if isinstance(loaded_at, Column):
        return loaded_at
    return F.lit(loaded_at).cast("timestamp")


def stg_regions(raw: DataFrame) -> DataFrame:
    """Regions with a non-empty id; a missing name becomes ''.  No dedupe."""
    return require_keys(raw, ["region_id"], non_empty=["region_id"]).select(
        "region_id", F.coalesce(F.col("region"), F.lit("")).alias("region")
    )


def full_name(first="first_name", last="last_name") -> Column:
    """First name, one space, last name, untrimmed (two blanks give ' ')."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def stg_customers(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Customers with an id, defaults filled, full name added.

    Repeated ids are kept: a customer registered twice matches each of its
    orders twice downstream, and the uniqueness check reports it.
    """
    filled = fill_defaults(require_keys(raw, ["customer_id"]), CUSTOMER_DEFAULTS)
    return filled.select(
        "customer_id",
        *CUSTOMER_DEFAULTS,
        full_name().alias("full_name"),
        load_time(loaded_at).alias("inserted_at"),
    )


def latest_customer_rows(staged_customers: DataFrame) -> DataFrame:
    """One staged row per customer id, greatest in the contact columns.

    Optional: staging keeps repeated customers on purpose.  Applying this
    stops them from multiplying their orders.
    """
    best = latest_by_key(staged_customers, ["customer_id"], CUSTOMER_PAYLOAD)
    return best.withColumn("full_name", full_name()).select(*staged_customers.columns)


def clean_product_columns(df: DataFrame) -> DataFrame:
    """Product defaults and the price rule: NULL/NaN as 0, floor 0.01, rounded."""
    return fill_defaults(df, PRODUCT_DEFAULTS).withColumn(
        "price", round_money(clamp_min("price", PRICE_FLOOR))
    )


def stg_products(raw: DataFrame, loaded_at=None) -> DataFrame:
    """One cleaned row per product id.

    All rows of a load share one version, so the survivor is the row
    greatest in (product_name, category, brand, price) on cleaned values.
    """
    cleaned = clean_product_columns(require_keys(raw, ["product_id"])).select(
        "product_id", *PRODUCT_PAYLOAD
    )
    best = latest_by_key(cleaned, ["product_id"], PRODUCT_PAYLOAD)
    return best.withColumn("updated_at", load_time(loaded_at))


def repair_quantity(c="quantity") -> Column:
    return clamp_min(c, QUANTITY_FLOOR)


def repair_amount(c="total_amount") -> Column:
    """NULL or NaN as 0, negatives as 0; not rounded."""
    return clamp_min(c, AMOUNT_FLOOR)


def repair_order_columns(df: DataFrame) -> DataFrame:
    """Repaired quantity and the rounded repaired amount."""
    return df.withColumns(
        {
            "quantity": repair_quantity(),
            "total_amount": round_money(repair_amount()),
        }
    )


def clean_order_columns(df: DataFrame) -> DataFrame:
    """Repaired quantity, rounded repaired amount and the unit price.

    Two steps on purpose: unit price divides the already rounded amount.
    """
    return with_unit_price(repair_order_columns(df))


def with_unit_price(df: DataFrame) -> DataFrame:
    return df.withColumn("unit_price", unit_price("total_amount", "quantity"))


def latest_repaired_orders(raw: DataFrame) -> DataFrame:
    """Orders with all required columns, repaired, one row per order key.

    Among rows of a key, the one greatest in (product_id, quantity,
    total_amount) after repair survives; the unit price, a function of that
    payload, is added after the collapse so the shuffle carries less.
    """
    required = require_keys(raw, REQUIRED_ORDER_COLUMNS).select(
        *REQUIRED_ORDER_COLUMNS, "quantity", "total_amount"
    )
    best = latest_by_key(repair_order_columns(required), ORDER_KEY, ORDER_PAYLOAD)
    return with_unit_price(best)


def stg_orders(raw: DataFrame, loaded_at=None) -> DataFrame:
    """Orders with both ids and a date, repaired, one row per order key.

    The key is (customer_id, order_date, order_id): an order id staged on two
    dates stays twice.
    """
    best = latest_repaired_orders(raw)
    parts = date_part_columns("order_date")
    return best.select(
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


# Reference SQL of the staged tables, without the load time column, as
# common table expressions for the queries built on them.
STG_REGIONS_SQL = """SELECT region_id, coalesce(region, '') AS region
FROM raw_regions WHERE region_id IS NOT NULL AND region_id <> ''"""

STG_CUSTOMERS_CTE = """stg_customers AS (
  SELECT customer_id,
         coalesce(first_name, '') AS first_name,
         coalesce(last_name, '') AS last_name,
         coalesce(email, '') AS email,
         coalesce(city, 'Unknown') AS city,
         coalesce(state, 'Unknown') AS state,
         coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name
  FROM raw_customers WHERE customer_id IS NOT NULL)"""

STG_PRODUCTS_CTE = f"""clean_products AS (
  SELECT product_id,
         coalesce(product_name, '') AS product_name,
         coalesce(category, 'Uncategorized') AS category,
         coalesce(brand, 'Generic') AS brand,
         {round_money_sql("greatest(CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END, 0.01)")} AS price
  FROM raw_products WHERE product_id IS NOT NULL),
stg_products AS (
  SELECT product_id, product_name, category, brand, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY product_name DESC, category DESC, brand DESC, price DESC) AS rn
    FROM clean_products) WHERE rn = 1)"""

def stg_orders_cte(source: str = "raw_orders", name: str = "stg_orders", day: str = "order_date") -> str:
    """SQL of the staged orders over `source`; `day` gives the order date."""
    return f"""{name}_clean AS (
  SELECT order_id, customer_id, product_id, order_date,
         greatest(coalesce(quantity, 1), 1) AS quantity,
         {round_money_sql("greatest(CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END, 0.0)")} AS total_amount
  FROM {source}
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND product_id IS NOT NULL AND order_date IS NOT NULL),
{name} AS (
  SELECT order_id, customer_id, product_id, {day} AS order_date, quantity, total_amount,
         {round_money_sql("total_amount / quantity")} AS unit_price,
         CAST(year({day}) AS INTEGER) AS year,
         CAST(quarter({day}) AS INTEGER) AS quarter,
         CAST(month({day}) AS INTEGER) AS month
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, order_date, order_id
          ORDER BY product_id DESC, quantity DESC, total_amount DESC) AS rn
        FROM {name}_clean) WHERE rn = 1)"""


STG_ORDERS_CTE = stg_orders_cte()
