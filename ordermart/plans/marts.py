"""Intermediate aggregates and the two marts.

customer_monthly_metrics (one row per month and customer) feeds both marts:
customer_lifetime_value (segments, tenure, recency, churn) and
monthly_sales_summary (trend and growth).  daily_sales is the per day,
product and state summary that the streaming job keeps current.

Money is summed exactly (see `money_sum`).  Distinct counts are exact; the
approximate variants live in `ordermart.plans.approx`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.calendar import month_diff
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
from ordermart.functions.money import (
    DEFAULT_MARGIN_PCT,
    calculate_profit,
    money_mean,
    money_sum,
    round_money,
)
from ordermart.operators.merge import merge_totals
from ordermart.plans.enrich import ENRICHED_CTES
from ordermart.plans.sql import money_sum_sql, round_money_sql, with_ctes

MONTHLY_KEY = ["year_month", "customer_id"]
DAILY_KEY = ["order_date", "product_id", "customer_state"]
SORT_KEYS = {
    "customer_monthly_metrics": MONTHLY_KEY,
    "daily_sales": DAILY_KEY,
    "customer_lifetime_value": ["customer_id"],
    "monthly_sales_summary": ["year_month"],
}

# Tables whose plans leave their rows in ranges of the sort key.
IN_RANGES = ("customer_monthly_metrics", "daily_sales")

MONTHLY_COLUMNS = [
    "year_month",
    "customer_id",
    "customer_name",
    "customer_state",
    "order_count",
    "total_quantity",
    "total_revenue",
    "total_profit",
    "avg_order_value",
    "unique_products_purchased",
    "unique_categories_purchased",
]

DAILY_COLUMNS = [
    "order_date",
    "product_id",
    "customer_state",
    "order_count",
    "total_quantity",
    "total_revenue",
    "total_profit",
    "avg_order_value",
    "unique_customers",
]


def customer_monthly_totals(enriched: DataFrame):
    """Additive monthly aggregates shared by the exact and approximate modes."""
    return [
        F.min("customer_name").alias("customer_name"),
        F.min("customer_state").alias("customer_state"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit_amount").alias("total_profit"),
    ]


def customer_monthly_metrics(enriched: DataFrame) -> DataFrame:
    """Per calendar month and customer: orders, quantity, money and variety.

    order_count counts enriched rows, not distinct orders.  customer_name and
    customer_state are the smallest value of the group, a repeatable choice.
    avg_order_value is the exact revenue over the row count, rounded.

    The rows are dealt out once, in ranges of the key: both distinct counts and
    the sorted write work on these ranges, and the orders of a customer who buys
    much are spread over the months.  Categories are few, so their distinct
    values fit in a set; a second distinct count would triple the rows.
    """
    ranges = enriched.withColumn("year_month", F.col("month_start_date")).repartitionByRange(*MONTHLY_KEY)
    grouped = ranges.groupBy(*MONTHLY_KEY).agg(
        *customer_monthly_totals(enriched),
        F.count_distinct("product_id").alias("unique_products_purchased"),
        F.size(F.collect_set("product_category")).cast("bigint").alias("unique_categories_purchased"),
    )
    return grouped.withColumn(
        "avg_order_value", round_money(F.col("total_revenue") / F.col("order_count"))
    ).select(*MONTHLY_COLUMNS)


def daily_sales(enriched: DataFrame, margin_pct=DEFAULT_MARGIN_PCT) -> DataFrame:
    """Per day, product and customer state: orders, quantity, money, buyers.

    '' is a state of its own (orders of unknown customers).  Profit is taken
    once from the summed revenue, so it can differ from summed row profits.

    The rows are dealt out once, in ranges of the key, for the distinct count and
    the sorted write.  Grouping where the customer lookup left the rows would sum
    up all orders of a customer in one task.
    """
    ranges = enriched.withColumn("order_date", F.to_date("order_date")).repartitionByRange(*DAILY_KEY)
    grouped = ranges.groupBy(*DAILY_KEY).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("total_amount").alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    return finish_daily_sales(grouped, margin_pct)


def finish_daily_sales(grouped: DataFrame, margin_pct=DEFAULT_MARGIN_PCT) -> DataFrame:
    """Profit and mean order value from the additive daily columns."""
    return grouped.withColumns(
        {
            "total_profit": calculate_profit("total_revenue", margin_pct),
            "avg_order_value": round_money(
                F.col("total_revenue") / F.col("order_count")
            ),
        }
    ).select(*DAILY_COLUMNS)


def daily_sales_collapsed(daily: DataFrame) -> DataFrame:
    """Daily sales folded over states on (order_date, product_id).

    Only the additive columns are returned: means and distinct counts do
    not add up across states.
    """
    return daily.groupBy("order_date", "product_id").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_quantity").alias("total_quantity"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("total_profit").alias("total_profit"),
    )


def daily_sales_engine_merge(daily: DataFrame) -> DataFrame:
    """The daily summary as a summing table on (order_date, product_id) leaves it.

    Such a table adds every numeric column of rows sharing its merge key,
    including the averages and the distinct buyer counts, and keeps one
    value of the other columns.  The result shows what those merged rows
    would hold: customer_state is the smallest state of the day and product,
    avg_order_value is a sum of means and unique_customers may count a buyer
    once per state.  It exists to quantify that loss of meaning next to
    `daily_sales`, whose three-key grain and derived columns are exact.
    """
    return daily.groupBy("order_date", "product_id").agg(
        F.min("customer_state").alias("customer_state"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_quantity").alias("total_quantity"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("total_profit").alias("total_profit"),
        money_sum("avg_order_value").alias("avg_order_value"),
        F.sum("unique_customers").alias("unique_customers"),
    ).select(*DAILY_COLUMNS)


def customer_base(monthly: DataFrame) -> DataFrame:
    """Monthly metrics rolled up per customer.

    Some measures are not what their names suggest, by design:
    avg_order_value is the unweighted mean of monthly means; purchase dates
    are month starts; total_unique_* count an item again in every month.
    """
    return monthly.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        F.min("customer_state").alias("customer_state"),
        F.sum("order_count").alias("lifetime_orders"),
        F.sum("total_quantity").alias("lifetime_quantity"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("total_profit").alias("total_profit"),
        round_money(money_mean("avg_order_value")).alias("avg_order_value"),
        F.min("year_month").alias("first_purchase_date"),
        F.max("year_month").alias("last_purchase_date"),
        F.sum("unique_products_purchased").alias("total_unique_products"),
        F.sum("unique_categories_purchased").alias("total_unique_categories"),
    )


def latest_purchase_month(monthly: DataFrame):
    """Latest purchase month in the data, as a scalar subquery.

    The maximum month of the monthly metrics equals the largest
    last_purchase_date over customers, without grouping the customers.  It
    is evaluated once and inlined as a value, so no join or global window
    over the customers is needed.
    """
    return monthly.select(F.max("year_month")).scalar()


def with_recency(base: DataFrame, latest) -> DataFrame:
    """Adds latest_month and months_since_last_purchase.

    Recency is measured to the latest purchase month in the data, not to
    today, so a rebuild of old data gives the same statuses.
    """
    return base.withColumn("latest_month", latest).withColumn(
        "months_since_last_purchase", month_diff("last_purchase_date", "latest_month")
    )


def customer_lifetime_value(
    monthly: DataFrame,
    bands=SEGMENT_BANDS,
    active: int = ACTIVE_MONTHS,
    at_risk: int = AT_RISK_MONTHS,
) -> DataFrame:
    """Lifetime value per customer with segment, tenure, recency and status."""
    base = with_recency(customer_base(monthly), latest_purchase_month(monthly))
    return base.select(
        "customer_id",
        "customer_name",
        "customer_state",
        "lifetime_orders",
        "lifetime_quantity",
        "total_revenue",
        "total_profit",
        "avg_order_value",
        "first_purchase_date",
        "last_purchase_date",
        "total_unique_products",
        "total_unique_categories",
        tenure_months("first_purchase_date", "last_purchase_date").alias(
            "customer_tenure_months"
        ),
        value_segment("total_revenue", bands).alias("customer_segment"),
        "months_since_last_purchase",
        churn_status("months_since_last_purchase", active, at_risk).alias(
            "customer_status"
        ),
    )


def monthly_base(monthly: DataFrame) -> DataFrame:
    """Monthly metrics rolled up per month.

    total_products_sold sums distinct products per customer, so it counts
    customer-product pairs, not units.  The monthly metrics hold one row per
    (year_month, customer_id), so the buyers of a month are its rows: a
    plain count gives the distinct count without a shuffle on the customer.
    """
    return monthly.groupBy("year_month").agg(
        F.sum("order_count").alias("total_orders"),
        F.sum("total_quantity").alias("total_quantity"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("total_profit").alias("total_profit"),
        F.count(F.lit(1)).alias("unique_customers"),
        F.sum("unique_products_purchased").alias("total_products_sold"),
    )


def with_previous_month(base: DataFrame) -> DataFrame:
    """previous_revenue and previous_customers of the nearest earlier month.

    The lag runs over rows, so a month without orders is skipped, never
    filled.  The window has no partition on purpose: it sees one row per
    calendar month after the aggregation, never order-sized data.
    """
    w = Window.orderBy("year_month")
    return base.withColumns(
        {
            "previous_revenue": F.lag("total_revenue").over(w),
            "previous_customers": F.lag("unique_customers").over(w),
        }
    )


def monthly_sales_summary(monthly: DataFrame) -> DataFrame:
    """Monthly trend: totals, margin, revenue per customer, growth; newest first."""
    m = with_previous_month(monthly_base(monthly))
    return m.select(
        "year_month",
        "total_orders",
        "total_quantity",
        "total_revenue",
        "total_profit",
        profit_margin_pct("total_profit", "total_revenue").alias("profit_margin_pct"),
        "unique_customers",
        revenue_per_customer("total_revenue", "unique_customers").alias(
            "revenue_per_customer"
        ),
        "total_products_sold",
        growth_pct("total_revenue", "previous_revenue").alias("revenue_growth_pct"),
        growth_pct("unique_customers", "previous_customers").alias(
            "customer_growth_pct"
        ),
    ).orderBy(F.col("year_month").desc())


MERGED_MONTHLY_COLUMNS = MONTHLY_COLUMNS[:8]


def merge_monthly_totals(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Merge two partial monthly customer totals on (year_month, customer_id).

    Counts and quantities are added, money is added exactly, name and state
    keep the smaller value.  Means and distinct counts are not additive and
    are left out; `ordermart.streaming.incremental` keeps them exact.
    """
    return merge_totals(
        current,
        delta,
        MONTHLY_KEY,
        sum_cols=["order_count", "total_quantity"],
        money_cols=["total_revenue", "total_profit"],
        keep_min=["customer_name", "customer_state"],
    ).select(*MERGED_MONTHLY_COLUMNS)


# Reference SQL.

def customer_monthly_metrics_cte(source: str = "orders_enriched") -> str:
    """SQL of customer_monthly_metrics over the enriched rows `source`."""
    return f"""customer_monthly_metrics AS (
  SELECT month_start_date AS year_month, customer_id,
         min(customer_name) AS customer_name, min(customer_state) AS customer_state,
         count(*) AS order_count,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         {money_sum_sql("total_amount")} AS total_revenue,
         {money_sum_sql("profit_amount")} AS total_profit,
         {round_money_sql(money_sum_sql("total_amount") + " / count(*)")} AS avg_order_value,
         count(DISTINCT product_id) AS unique_products_purchased,
         count(DISTINCT product_category) AS unique_categories_purchased
  FROM {source} GROUP BY month_start_date, customer_id)"""


CUSTOMER_MONTHLY_METRICS_CTE = customer_monthly_metrics_cte()

def daily_sales_cte(source: str = "orders_enriched") -> str:
    """SQL of daily_sales over the enriched rows `source`."""
    return f"""daily_sales AS (
  SELECT order_date, product_id, customer_state,
         count(*) AS order_count,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         {money_sum_sql("total_amount")} AS total_revenue,
         {round_money_sql(money_sum_sql("total_amount") + " * 30 / 100")} AS total_profit,
         {round_money_sql(money_sum_sql("total_amount") + " / count(*)")} AS avg_order_value,
         count(DISTINCT customer_id) AS unique_customers
  FROM {source} GROUP BY order_date, product_id, customer_state)"""


DAILY_SALES_CTE = daily_sales_cte()

CUSTOMER_BASE_CTE = f"""customer_base AS (
  SELECT customer_id,
         min(customer_name) AS customer_name, min(customer_state) AS customer_state,
         CAST(sum(order_count) AS BIGINT) AS lifetime_orders,
         CAST(sum(total_quantity) AS BIGINT) AS lifetime_quantity,
         {money_sum_sql("total_revenue")} AS total_revenue,
         {money_sum_sql("total_profit")} AS total_profit,
         {round_money_sql(money_sum_sql("avg_order_value") + " / count(avg_order_value)")} AS avg_order_value,
         min(year_month) AS first_purchase_date,
         max(year_month) AS last_purchase_date,
         CAST(sum(unique_products_purchased) AS BIGINT) AS total_unique_products,
         CAST(sum(unique_categories_purchased) AS BIGINT) AS total_unique_categories
  FROM customer_monthly_metrics GROUP BY customer_id),
customer_recency AS (
  SELECT *, (SELECT max(last_purchase_date) FROM customer_base) AS latest_month
  FROM customer_base),
customer_lifetime_value AS (
  SELECT customer_id, customer_name, customer_state, lifetime_orders, lifetime_quantity,
         total_revenue, total_profit, avg_order_value, first_purchase_date, last_purchase_date,
         total_unique_products, total_unique_categories,
         CAST((year(last_purchase_date) - year(first_purchase_date)) * 12
              + month(last_purchase_date) - month(first_purchase_date) + 1 AS INTEGER)
           AS customer_tenure_months,
         CASE WHEN total_revenue >= 10000 THEN 'VIP'
              WHEN total_revenue >= 5000 THEN 'High Value'
              WHEN total_revenue >= 1000 THEN 'Medium Value'
              ELSE 'Low Value' END AS customer_segment,
         CAST((year(latest_month) - year(last_purchase_date)) * 12
              + month(latest_month) - month(last_purchase_date) AS INTEGER)
           AS months_since_last_purchase,
         CASE WHEN (year(latest_month) - year(last_purchase_date)) * 12
                   + month(latest_month) - month(last_purchase_date) <= 3 THEN 'Active'
              WHEN (year(latest_month) - year(last_purchase_date)) * 12
                   + month(latest_month) - month(last_purchase_date) <= 6 THEN 'At Risk'
              ELSE 'Churned' END AS customer_status
  FROM customer_recency)"""

MONTHLY_SUMMARY_CTE = f"""monthly_base AS (
  SELECT year_month,
         CAST(sum(order_count) AS BIGINT) AS total_orders,
         CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
         {money_sum_sql("total_revenue")} AS total_revenue,
         {money_sum_sql("total_profit")} AS total_profit,
         count(DISTINCT customer_id) AS unique_customers,
         CAST(sum(unique_products_purchased) AS BIGINT) AS total_products_sold
  FROM customer_monthly_metrics GROUP BY year_month),
monthly_lagged AS (
  SELECT *, lag(total_revenue) OVER (ORDER BY year_month) AS previous_revenue,
         lag(unique_customers) OVER (ORDER BY year_month) AS previous_customers
  FROM monthly_base),
monthly_sales_summary AS (
  SELECT year_month, total_orders, total_quantity, total_revenue, total_profit,
         {round_money_sql("total_profit / nullif(total_revenue, 0) * 100")} AS profit_margin_pct,
         unique_customers,
         {round_money_sql("total_revenue / nullif(unique_customers, 0)")} AS revenue_per_customer,
         total_products_sold,
         {round_money_sql("(total_revenue - previous_revenue) / nullif(previous_revenue, 0) * 100")} AS revenue_growth_pct,
         {round_money_sql("(unique_customers - previous_customers) / nullif(previous_customers, 0) * 100")} AS customer_growth_pct,
         previous_revenue, previous_customers
  FROM monthly_lagged)"""

MONTHLY_CTES = ENRICHED_CTES + [CUSTOMER_MONTHLY_METRICS_CTE]
LIFETIME_CTES = MONTHLY_CTES + [CUSTOMER_BASE_CTE]
SUMMARY_CTES = MONTHLY_CTES + [MONTHLY_SUMMARY_CTE]

CUSTOMER_MONTHLY_METRICS_SQL = with_ctes(MONTHLY_CTES, "SELECT * FROM customer_monthly_metrics")

DAILY_SALES_SQL = with_ctes(ENRICHED_CTES + [DAILY_SALES_CTE], "SELECT * FROM daily_sales")

DAILY_SALES_COLLAPSED_SQL = with_ctes(
    ENRICHED_CTES + [DAILY_SALES_CTE],
    f"""SELECT order_date, product_id,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
       {money_sum_sql("total_revenue")} AS total_revenue,
       {money_sum_sql("total_profit")} AS total_profit
FROM daily_sales GROUP BY order_date, product_id""",
)

CUSTOMER_LIFETIME_VALUE_SQL = with_ctes(LIFETIME_CTES, "SELECT * FROM customer_lifetime_value")

MONTHLY_SALES_SUMMARY_SQL = with_ctes(
    SUMMARY_CTES,
    """SELECT year_month, total_orders, total_quantity, total_revenue, total_profit,
       profit_margin_pct, unique_customers, revenue_per_customer, total_products_sold,
       revenue_growth_pct, customer_growth_pct
FROM monthly_sales_summary ORDER BY year_month DESC""",
)

DAILY_SALES_ENGINE_MERGE_SQL = with_ctes(
    ENRICHED_CTES + [DAILY_SALES_CTE],
    f"""SELECT order_date, product_id, min(customer_state) AS customer_state,
       CAST(sum(order_count) AS BIGINT) AS order_count,
       CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
       {money_sum_sql("total_revenue")} AS total_revenue,
       {money_sum_sql("total_profit")} AS total_profit,
       {money_sum_sql("avg_order_value")} AS avg_order_value,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers
FROM daily_sales GROUP BY order_date, product_id""",
)
