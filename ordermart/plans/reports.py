"""Reports over the marts: segments, churn, trends by state and category.

Each report is a small aggregate or filter on top of a built table, so it
reads the table (or its plan) instead of the orders again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.measures import (
    ACTIVE_MONTHS,
    AT_RISK_MONTHS,
    SEGMENT_BANDS,
    churn_status,
    growth_pct,
    profit_margin_pct,
    revenue_per_customer,
    tenure_months,
    value_segment,
)
from ordermart.functions.money import MONEY_DECIMAL, money_sum
from ordermart.plans.enrich import ENRICHED_CTES, orders_enriched, orders_enriched_cte
from ordermart.plans.marts import (
    CUSTOMER_BASE_CTE,
    DAILY_SALES_CTE,
    LIFETIME_CTES,
    MONTHLY_SUMMARY_CTE,
    MONTHLY_CTES,
    SUMMARY_CTES,
    CUSTOMER_BASE_CTE as _BASE,
    customer_base,
    customer_lifetime_value,
    customer_monthly_metrics,
    customer_monthly_metrics_cte,
    latest_purchase_month,
    monthly_base,
    with_previous_month,
    with_recency,
)
from ordermart.plans.sql import money_sum_sql, with_ctes
from ordermart.plans.staging import (
    STG_CUSTOMERS_CTE,
    STG_ORDERS_CTE,
    STG_PRODUCTS_CTE,
    latest_customer_rows,
)

VALUABLE_SEGMENTS = ("VIP", "High Value")
AT_RISK_STATUSES = ("At Risk", "Churned")


def customer_segment(monthly: DataFrame, bands=SEGMENT_BANDS) -> DataFrame:
    """Value segment of each buying customer from lifetime revenue."""
    return customer_base(monthly).select(
        "customer_id",
        "total_revenue",
        value_segment("total_revenue", bands).alias("customer_segment"),
    )


def customer_tenure(monthly: DataFrame) -> DataFrame:
    """First and last purchase month and the inclusive span between them."""
    return customer_base(monthly).select(
        "customer_id",
        "first_purchase_date",
        "last_purchase_date",
        tenure_months("first_purchase_date", "last_purchase_date").alias(
            "customer_tenure_months"
        ),
    )


def customer_recency(monthly: DataFrame) -> DataFrame:
    """Months from each customer's last purchase month to the latest one."""
    base = customer_base(monthly).select("customer_id", "last_purchase_date")
    return with_recency(base, latest_purchase_month(monthly)).select(
        "customer_id", "last_purchase_date", "latest_month", "months_since_last_purchase"
    )


def churn_status_report(
    monthly: DataFrame, active: int = ACTIVE_MONTHS, at_risk: int = AT_RISK_MONTHS
) -> DataFrame:
    """Churn status of each buying customer from purchase recency."""
    return customer_recency(monthly).select(
        "customer_id",
        "months_since_last_purchase",
        churn_status("months_since_last_purchase", active, at_risk).alias(
            "customer_status"
        ),
    )


def segment_status_matrix(lifetime: DataFrame) -> DataFrame:
    """Customers and revenue per (value segment, churn status) pair present."""
    return lifetime.groupBy("customer_segment", "customer_status").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def at_risk_valuable_customers(
    lifetime: DataFrame,
    segments=VALUABLE_SEGMENTS,
    statuses=AT_RISK_STATUSES,
) -> DataFrame:
    """Valuable customers who are at risk or churned: the win-back list."""
    return lifetime.where(
        F.col("customer_segment").isin(*segments)
        & F.col("customer_status").isin(*statuses)
    ).select(
        "customer_id",
        "customer_name",
        "customer_state",
        "total_revenue",
        "last_purchase_date",
        "months_since_last_purchase",
        "customer_segment",
        "customer_status",
    )


def state_monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Monthly orders, revenue and buyers per customer state, states as stored."""
    return enriched.groupBy("month_start_date", "customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        money_sum("total_amount").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def category_monthly_revenue(enriched: DataFrame) -> DataFrame:
    """Monthly orders, quantity, revenue and profit per product category."""
    return enriched.groupBy("month_start_date", "product_category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit_amount").alias("total_profit"),
    )


def distinct_counts(enriched: DataFrame) -> DataFrame:
    """Exact distinct products, categories and buyers per calendar month."""
    return enriched.groupBy(F.col("month_start_date").alias("year_month")).agg(
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("product_category").alias("distinct_categories"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def profit_margin(monthly: DataFrame) -> DataFrame:
    """Monthly profit margin percent; NULL in months without revenue."""
    return monthly_base(monthly).select(
        "year_month",
        "total_revenue",
        "total_profit",
        profit_margin_pct("total_profit", "total_revenue").alias("profit_margin_pct"),
    )


def revenue_per_customer_report(monthly: DataFrame) -> DataFrame:
    """Monthly revenue per buying customer."""
    return monthly_base(monthly).select(
        "year_month",
        "total_revenue",
        "unique_customers",
        revenue_per_customer("total_revenue", "unique_customers").alias(
            "revenue_per_customer"
        ),
    )


def revenue_growth(monthly: DataFrame) -> DataFrame:
    """Revenue growth percent against the previous month that has orders."""
    return with_previous_month(monthly_base(monthly)).select(
        "year_month",
        "total_revenue",
        "previous_revenue",
        growth_pct("total_revenue", "previous_revenue").alias("revenue_growth_pct"),
    )


def customer_growth(monthly: DataFrame) -> DataFrame:
    """Buying-customer growth percent against the previous month with orders."""
    return with_previous_month(monthly_base(monthly)).select(
        "year_month",
        "unique_customers",
        "previous_customers",
        growth_pct("unique_customers", "previous_customers").alias(
            "customer_growth_pct"
        ),
    )


def revenue_reconciliation(layers: dict[str, DataFrame]) -> DataFrame:
    """Order rows and exact revenue per layer, to check they agree.

    `layers` maps layer names to tables.  Row-level layers (with a
    total_amount column) count rows; aggregate layers sum their order count
    column.  Every layer after orders_enriched should equal it; stg_orders
    differs only by orders of customers staged more than once.
    """
    count_columns = ("order_count", "lifetime_orders", "total_orders")
    parts = []
    for name, df in layers.items():
        if "total_amount" in df.columns:
            rows, revenue = F.count(F.lit(1)), money_sum("total_amount")
        else:
            col = next(c for c in count_columns if c in df.columns)
            rows, revenue = F.sum(col), money_sum("total_revenue")
        parts.append(
            df.agg(rows.cast("bigint").alias("order_rows"), revenue.alias("revenue"))
            .select(F.lit(name).alias("layer"), "order_rows", "revenue")
        )
    return reduce(DataFrame.unionByName, parts)


def customer_lifetime_value_deduplicated(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Lifetime value with one staged row per customer id.

    Staging keeps a customer registered twice, which repeats each of their
    orders.  This variant looks orders up against `latest_customer_rows`
    instead, so revenue and segments count every order once; compared with
    `customer_lifetime_value` it shows how much repeated customers inflate
    the figures.
    """
    deduplicated = latest_customer_rows(customers)
    enriched = orders_enriched(orders, deduplicated, products)
    return customer_lifetime_value(customer_monthly_metrics(enriched))


def repeat_customer_impact(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """How much each customer id staged more than once inflates the marts.

    One row per repeated customer id with orders: its staged rows, lifetime
    orders and revenue as `customer_lifetime_value` counts them (each order
    once per staged row) and as counted with one row per id, and the
    difference.  Both lifetime tables come from the same staged inputs.
    """
    repeats = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("staged_rows")).where(
        F.col("staged_rows") > 1
    )
    counted = customer_lifetime_value(customer_monthly_metrics(orders_enriched(orders, customers, products)))
    once = customer_lifetime_value_deduplicated(orders, customers, products)
    return (
        repeats.join(counted.select("customer_id", "lifetime_orders", "total_revenue"), "customer_id")
        .join(
            once.select(
                "customer_id",
                F.col("lifetime_orders").alias("deduplicated_orders"),
                F.col("total_revenue").alias("deduplicated_revenue"),
            ),
            "customer_id",
        )
        .withColumn(
            "inflated_revenue",
            (F.col("total_revenue").cast(MONEY_DECIMAL) - F.col("deduplicated_revenue").cast(MONEY_DECIMAL)).cast("double"),
        )
    )


# Reference SQL.

SEGMENT_STATUS_MATRIX_SQL = with_ctes(
    LIFETIME_CTES,
    f"""SELECT customer_segment, customer_status, count(*) AS customers,
       {money_sum_sql("total_revenue")} AS total_revenue
FROM customer_lifetime_value GROUP BY customer_segment, customer_status""",
)

AT_RISK_VALUABLE_CUSTOMERS_SQL = with_ctes(
    LIFETIME_CTES,
    """SELECT customer_id, customer_name, customer_state, total_revenue, last_purchase_date,
       months_since_last_purchase, customer_segment, customer_status
FROM customer_lifetime_value
WHERE customer_segment IN ('VIP', 'High Value') AND customer_status IN ('At Risk', 'Churned')""",
)

STATE_MONTHLY_REVENUE_SQL = with_ctes(
    ENRICHED_CTES,
    f"""SELECT month_start_date, customer_state, count(*) AS order_count,
       {money_sum_sql("total_amount")} AS total_revenue,
       count(DISTINCT customer_id) AS unique_customers
FROM orders_enriched GROUP BY month_start_date, customer_state""",
)

CATEGORY_MONTHLY_REVENUE_SQL = with_ctes(
    ENRICHED_CTES,
    f"""SELECT month_start_date, product_category, count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {money_sum_sql("total_amount")} AS total_revenue,
       {money_sum_sql("profit_amount")} AS total_profit
FROM orders_enriched GROUP BY month_start_date, product_category""",
)

DISTINCT_COUNTS_SQL = with_ctes(
    ENRICHED_CTES,
    """SELECT month_start_date AS year_month,
       count(DISTINCT product_id) AS distinct_products,
       count(DISTINCT product_category) AS distinct_categories,
       count(DISTINCT customer_id) AS distinct_customers
FROM orders_enriched GROUP BY month_start_date""",
)

CUSTOMER_SEGMENT_SQL = with_ctes(
    LIFETIME_CTES, "SELECT customer_id, total_revenue, customer_segment FROM customer_lifetime_value"
)

CUSTOMER_TENURE_SQL = with_ctes(
    LIFETIME_CTES,
    """SELECT customer_id, first_purchase_date, last_purchase_date, customer_tenure_months
FROM customer_lifetime_value""",
)

CUSTOMER_RECENCY_SQL = with_ctes(
    LIFETIME_CTES,
    """SELECT customer_id, last_purchase_date, latest_month,
       CAST((year(latest_month) - year(last_purchase_date)) * 12
            + month(latest_month) - month(last_purchase_date) AS INTEGER) AS months_since_last_purchase
FROM customer_recency""",
)

CHURN_STATUS_SQL = with_ctes(
    LIFETIME_CTES,
    "SELECT customer_id, months_since_last_purchase, customer_status FROM customer_lifetime_value",
)

PROFIT_MARGIN_SQL = with_ctes(
    SUMMARY_CTES,
    "SELECT year_month, total_revenue, total_profit, profit_margin_pct FROM monthly_sales_summary",
)

REVENUE_PER_CUSTOMER_SQL = with_ctes(
    SUMMARY_CTES,
    """SELECT year_month, total_revenue, unique_customers, revenue_per_customer
FROM monthly_sales_summary""",
)

REVENUE_GROWTH_SQL = with_ctes(
    SUMMARY_CTES,
    """SELECT year_month, total_revenue, previous_revenue, revenue_growth_pct
FROM monthly_sales_summary""",
)

CUSTOMER_GROWTH_SQL = with_ctes(
    SUMMARY_CTES,
    """SELECT year_month, unique_customers, previous_customers, customer_growth_pct
FROM monthly_sales_summary""",
)

REVENUE_RECONCILIATION_SQL = with_ctes(
    MONTHLY_CTES + [DAILY_SALES_CTE, CUSTOMER_BASE_CTE, MONTHLY_SUMMARY_CTE],
    f"""SELECT 'stg_orders' AS layer, count(*) AS order_rows,
       {money_sum_sql("total_amount")} AS revenue FROM stg_orders
UNION ALL SELECT 'orders_enriched', count(*), {money_sum_sql("total_amount")} FROM orders_enriched
UNION ALL SELECT 'customer_monthly_metrics', CAST(sum(order_count) AS BIGINT),
       {money_sum_sql("total_revenue")} FROM customer_monthly_metrics
UNION ALL SELECT 'daily_sales', CAST(sum(order_count) AS BIGINT),
       {money_sum_sql("total_revenue")} FROM daily_sales
UNION ALL SELECT 'customer_lifetime_value', CAST(sum(lifetime_orders) AS BIGINT),
       {money_sum_sql("total_revenue")} FROM customer_lifetime_value
UNION ALL SELECT 'monthly_sales_summary', CAST(sum(total_orders) AS BIGINT),
       {money_sum_sql("total_revenue")} FROM monthly_sales_summary""",
)

CUSTOMER_LIFETIME_VALUE_DEDUPLICATED_SQL = with_ctes(
    [
        STG_ORDERS_CTE,
        STG_CUSTOMERS_CTE,
        STG_PRODUCTS_CTE,
        """latest_customers AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
    ORDER BY first_name DESC, last_name DESC, email DESC, city DESC, state DESC) AS rn
  FROM stg_customers) WHERE rn = 1)""",
        orders_enriched_cte(customers="latest_customers"),
        customer_monthly_metrics_cte(),
        _BASE,
    ],
    "SELECT * FROM customer_lifetime_value",
)

REPEAT_CUSTOMER_IMPACT_SQL = with_ctes(
    LIFETIME_CTES
    + [
        """repeats AS (
  SELECT customer_id, count(*) AS staged_rows FROM stg_customers
  GROUP BY customer_id HAVING count(*) > 1)""",
        "dedup AS (" + CUSTOMER_LIFETIME_VALUE_DEDUPLICATED_SQL + ")",
    ],
    """SELECT r.customer_id, r.staged_rows, c.lifetime_orders, c.total_revenue,
       d.lifetime_orders AS deduplicated_orders, d.total_revenue AS deduplicated_revenue,
       CAST(CAST(c.total_revenue AS DECIMAL(18,2)) - CAST(d.total_revenue AS DECIMAL(18,2)) AS DOUBLE)
         AS inflated_revenue
FROM repeats r JOIN customer_lifetime_value c ON r.customer_id = c.customer_id
JOIN dedup d ON r.customer_id = d.customer_id""",
)
