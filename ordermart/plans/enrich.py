"""Orders enriched with customer and product attributes.

Both joins are left joins: orders of unknown customers or products are kept
with '' in the looked-up text columns (neither NULL nor 'Unknown'), and a
customer id staged twice repeats each of its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.functions.calendar import date_part_columns
from ordermart.functions.money import DEFAULT_MARGIN_PCT, calculate_profit
from ordermart.operators.lookup import lookup
from ordermart.plans.sql import round_money_sql, with_ctes
from ordermart.plans.staging import STG_CUSTOMERS_CTE, STG_ORDERS_CTE, STG_PRODUCTS_CTE

CUSTOMER_ATTRIBUTES = {
    "customer_name": "full_name",
    "customer_email": "email",
    "customer_city": "city",
    "customer_state": "state",
}
PRODUCT_ATTRIBUTES = {
    "product_name": "product_name",
    "product_category": "category",
    "product_brand": "brand",
}

ENRICHED_COLUMNS = [
    "order_id",
    "order_date",
    "year",
    "quarter",
    "month",
    "day_of_week",
    "month_start_date",
    "customer_id",
    "customer_name",
    "customer_email",
    "customer_city",
    "customer_state",
    "product_id",
    "product_name",
    "product_category",
    "product_brand",
    "quantity",
    "unit_price",
    "total_amount",
    "profit_amount",
]
ENRICHED_SORT_KEY = ["order_date", "order_id"]


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged orders with their customer's name, email, city and state."""
    base = orders.select("order_id", "customer_id", "order_date", "total_amount")
    return lookup(base, customers, "customer_id", CUSTOMER_ATTRIBUTES)


def join_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Staged orders with their product's name, category and brand."""
    base = orders.select("order_id", "customer_id", "order_date", "product_id")
    return lookup(base, products, "product_id", PRODUCT_ATTRIBUTES)


def orders_enriched(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    margin_pct=DEFAULT_MARGIN_PCT,
    in_ranges: bool = False,
) -> DataFrame:
    """One row per staged order and matching customer row.

    Adds calendar parts of the order date and the flat-margin profit of the
    order.  The product lookup runs first: products are one row per id, so
    the row count grows only at the customer lookup.

    With `in_ranges` the rows are dealt out in ranges of the sort key, ready to
    be written.  Columns that follow from others are added after that, so no
    shuffle carries them.
    """
    base = orders.select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_amount",
    )
    with_products = lookup(base, products, "product_id", PRODUCT_ATTRIBUTES)
    with_customers = lookup(with_products, customers, "customer_id", CUSTOMER_ATTRIBUTES)
    if in_ranges:
        with_customers = with_customers.repartitionByRange(*ENRICHED_SORT_KEY)
    return with_customers.withColumns(
        {
            **date_part_columns("order_date"),
            "profit_amount": calculate_profit("total_amount", margin_pct),
        }
    ).select(*ENRICHED_COLUMNS)


def orders_enriched_cte(
    orders: str = "stg_orders", name: str = "orders_enriched", customers: str = "stg_customers"
) -> str:
    """SQL of the enriched orders over the staged orders `orders`."""
    return f"""{name} AS (
  SELECT o.order_id, o.order_date, o.year, o.quarter, o.month,
         CAST(isodow(o.order_date) AS INTEGER) AS day_of_week,
         CAST(date_trunc('month', o.order_date) AS DATE) AS month_start_date,
         o.customer_id,
         coalesce(c.full_name, '') AS customer_name,
         coalesce(c.email, '') AS customer_email,
         coalesce(c.city, '') AS customer_city,
         coalesce(c.state, '') AS customer_state,
         o.product_id,
         coalesce(p.product_name, '') AS product_name,
         coalesce(p.category, '') AS product_category,
         coalesce(p.brand, '') AS product_brand,
         o.quantity, o.unit_price, o.total_amount,
         {round_money_sql("o.total_amount * 30 / 100")} AS profit_amount
  FROM {orders} o
  LEFT JOIN {customers} c ON o.customer_id = c.customer_id
  LEFT JOIN stg_products p ON o.product_id = p.product_id)"""


ORDERS_ENRICHED_CTE = orders_enriched_cte()

# CTEs from the raw tables up to the enriched orders.
ENRICHED_CTES = [STG_ORDERS_CTE, STG_CUSTOMERS_CTE, STG_PRODUCTS_CTE, ORDERS_ENRICHED_CTE]

ORDERS_ENRICHED_SQL = with_ctes(ENRICHED_CTES, "SELECT * FROM orders_enriched")

JOIN_CUSTOMERS_SQL = with_ctes(
    [STG_ORDERS_CTE, STG_CUSTOMERS_CTE],
    """SELECT o.order_id, o.customer_id, o.order_date, o.total_amount,
       coalesce(c.full_name, '') AS customer_name,
       coalesce(c.email, '') AS customer_email,
       coalesce(c.city, '') AS customer_city,
       coalesce(c.state, '') AS customer_state
FROM stg_orders o LEFT JOIN stg_customers c ON o.customer_id = c.customer_id""",
)

JOIN_PRODUCTS_SQL = with_ctes(
    [STG_ORDERS_CTE, STG_PRODUCTS_CTE],
    """SELECT o.order_id, o.customer_id, o.order_date, o.product_id,
       coalesce(p.product_name, '') AS product_name,
       coalesce(p.category, '') AS product_category,
       coalesce(p.brand, '') AS product_brand
FROM stg_orders o LEFT JOIN stg_products p ON o.product_id = p.product_id""",
)
