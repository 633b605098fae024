"""Row-level views of the raw exports: each cleaning rule on its own.

These tables expose one rule of staging at a time over the raw rows, so a
data team can see what a rule changes before it is folded into the staged
tables.  None of them aggregates; most keep every raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import date_part_columns, month_diff
from ordermart.functions.money import (
    DEFAULT_MARGIN_PCT,
    calculate_profit,
    cents_to_dollars,
    round_money,
    unit_price,
)
from ordermart.operators.cleaning import fill_defaults, require_keys
from ordermart.operators.dedupe import latest_by_key
from ordermart.plans.sql import round_money_sql, with_ctes
from ordermart.plans.staging import (
    CUSTOMER_DEFAULTS,
    ORDER_KEY,
    ORDER_PAYLOAD,
    REQUIRED_ORDER_COLUMNS,
    STG_ORDERS_CTE,
    repair_amount,
    repair_quantity,
)


def _with_amount(raw_orders: DataFrame) -> DataFrame:
    amount = F.col("total_amount")
    return raw_orders.where(amount.isNotNull() & ~F.isnan(amount))


def rounded_amounts(raw_orders: DataFrame, scale: int = 2) -> DataFrame:
    """Each present, non-NaN raw amount rounded to cents, negatives included."""
    return _with_amount(raw_orders).select(
        "order_id", "total_amount", round_money("total_amount", scale).alias("amount_rounded")
    )


def dollars_from_cents(raw_orders: DataFrame, scale: int = 2) -> DataFrame:
    """Each present, non-NaN raw amount read as cents and converted to dollars."""
    return _with_amount(raw_orders).select(
        "order_id", "total_amount", cents_to_dollars("total_amount", scale).alias("dollars")
    )


def order_profit(staged_orders: DataFrame, margin_pct=DEFAULT_MARGIN_PCT) -> DataFrame:
    """Flat-margin profit of each staged order."""
    return staged_orders.select(
        "customer_id",
        "order_date",
        "order_id",
        "total_amount",
        calculate_profit("total_amount", margin_pct).alias("profit_amount"),
    )


def repaired_amounts(raw_orders: DataFrame) -> DataFrame:
    """Every raw row with quantity and amount raised to their floors, unrounded."""
    return raw_orders.select(
        "order_id",
        repair_quantity().alias("quantity_fixed"),
        repair_amount().alias("amount_fixed"),
    )


def unit_prices(raw_orders: DataFrame) -> DataFrame:
    """Every raw row's unit price from the repaired, rounded amount."""
    fixed = raw_orders.select(
        "order_id",
        repair_quantity().alias("quantity_fixed"),
        round_money(repair_amount()).alias("amount_fixed"),
    )
    return fixed.withColumn("unit_price", unit_price("amount_fixed", "quantity_fixed"))


def order_date_parts(raw_orders: DataFrame) -> DataFrame:
    """Calendar parts of each distinct order date, stray dates included."""
    dates = raw_orders.select("order_date").where(F.col("order_date").isNotNull()).distinct()
    return dates.withColumns(date_part_columns("order_date"))


def months_to_latest(staged_orders: DataFrame) -> DataFrame:
    """Month boundaries from each distinct staged order date to the latest one."""
    latest = staged_orders.select(F.max("order_date")).scalar()
    dates = staged_orders.select("order_date").distinct()
    return dates.select("order_date", month_diff("order_date", latest).alias("months_to_latest"))


def orders_with_keys(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows whose four required columns are all present, unchanged."""
    return require_keys(raw_orders, REQUIRED_ORDER_COLUMNS)


def customers_with_defaults(raw_customers: DataFrame) -> DataFrame:
    """Every raw customer row with missing attributes replaced by defaults."""
    return fill_defaults(raw_customers, CUSTOMER_DEFAULTS).select(
        "customer_id", *CUSTOMER_DEFAULTS
    )


def latest_raw_orders(raw_orders: DataFrame) -> DataFrame:
    """One raw row per order key: the greatest in (product_id, quantity, amount).

    Compared on raw values: NULL lowest, NaN above every amount.  Rows with a
    NULL key column are dropped; the surviving row is returned unchanged.
    """
    return latest_by_key(raw_orders, ORDER_KEY, ORDER_PAYLOAD)


# Reference SQL.

_AMOUNT_PRESENT = "total_amount IS NOT NULL AND NOT isnan(total_amount)"

ROUND_MONEY_SQL = f"""SELECT order_id, total_amount, {round_money_sql("total_amount")} AS amount_rounded
FROM raw_orders WHERE {_AMOUNT_PRESENT}"""

CENTS_TO_DOLLARS_SQL = f"""SELECT order_id, total_amount, {round_money_sql("total_amount / 100")} AS dollars
FROM raw_orders WHERE {_AMOUNT_PRESENT}"""

CALCULATE_PROFIT_SQL = with_ctes(
    [STG_ORDERS_CTE],
    f"""SELECT customer_id, order_date, order_id, total_amount,
       {round_money_sql("total_amount * 30 / 100")} AS profit_amount FROM stg_orders""",
)

_FIXED_AMOUNT = "greatest(CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END, 0.0)"

CLAMP_MIN_SQL = f"""SELECT order_id, greatest(coalesce(quantity, 1), 1) AS quantity_fixed,
       {_FIXED_AMOUNT} AS amount_fixed FROM raw_orders"""

UNIT_PRICE_SQL = f"""SELECT order_id, quantity_fixed, amount_fixed,
       {round_money_sql("amount_fixed / quantity_fixed")} AS unit_price
FROM (SELECT order_id, greatest(coalesce(quantity, 1), 1) AS quantity_fixed,
             {round_money_sql(_FIXED_AMOUNT)} AS amount_fixed FROM raw_orders)"""

DATE_PARTS_SQL = """SELECT order_date, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month,
       CAST(isodow(order_date) AS INTEGER) AS day_of_week,
       CAST(date_trunc('month', order_date) AS DATE) AS month_start_date
FROM (SELECT DISTINCT order_date FROM raw_orders WHERE order_date IS NOT NULL)"""

MONTH_DIFF_SQL = with_ctes(
    [STG_ORDERS_CTE],
    """SELECT order_date,
       CAST((year(l) - year(order_date)) * 12 + month(l) - month(order_date) AS INTEGER) AS months_to_latest
FROM (SELECT DISTINCT order_date FROM stg_orders),
     (SELECT max(order_date) AS l FROM stg_orders)""",
)

REQUIRE_KEYS_SQL = """SELECT * FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL"""

FILL_DEFAULTS_SQL = """SELECT customer_id, coalesce(first_name, '') AS first_name,
       coalesce(last_name, '') AS last_name, coalesce(email, '') AS email,
       coalesce(city, 'Unknown') AS city, coalesce(state, 'Unknown') AS state
FROM raw_customers"""

LATEST_BY_KEY_SQL = """SELECT order_id, customer_id, product_id, order_date, quantity, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, order_date, order_id
    ORDER BY product_id DESC NULLS LAST, quantity DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
  FROM raw_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_id IS NOT NULL)
WHERE rn = 1"""
