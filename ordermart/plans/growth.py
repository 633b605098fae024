"""Where growth comes from: buyers gained and lost each month, and how long cohorts stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.calendar import month_diff
from ordermart.functions.money import MONEY_DECIMAL, money_sum, round_money
from ordermart.plans.enrich import ENRICHED_CTES
from ordermart.plans.marts import customer_monthly_metrics_cte
from ordermart.plans.sql import money_sum_sql, round_money_sql, with_ctes

DRIVER_COLUMNS = [
    "total_revenue",
    "revenue_change",
    "new_customers",
    "new_revenue",
    "returned_customers",
    "returned_revenue",
    "retained_customers",
    "retained_revenue_change",
    "lost_customers",
    "lost_revenue",
]


def monthly_growth_drivers(monthly: DataFrame) -> DataFrame:
    """Revenue and buyers per month by what buyers did before, from the monthly customer metrics.

    Buyers are new, retained (also bought in the previous month with orders) or
    returned. Lost customers bought in the previous month only; each purchase
    month of a customer therefore also speaks for the next month of the
    calendar, in which the customer may be missing. So
    revenue_change = new_revenue + returned_revenue + retained_revenue_change - lost_revenue.
    """
    rows = monthly.select("year_month", "customer_id", F.col("total_revenue").cast(MONEY_DECIMAL).alias("revenue"))
    # One row per month with orders.
    by_month = Window.orderBy("year_month")
    calendar = rows.groupBy("year_month").agg(F.sum("revenue").alias("month_revenue")).select(
        "year_month",
        "month_revenue",
        F.lag("year_month").over(by_month).alias("previous_month"),
        F.lead("year_month").over(by_month).alias("next_month"),
        (F.col("month_revenue") - F.coalesce(F.lag("month_revenue").over(by_month), F.lit(0))).alias("revenue_change"),
    )
    of_customer = Window.partitionBy("customer_id").orderBy("year_month")
    bought = rows.withColumns(
        {
            "bought_before": F.lag("year_month").over(of_customer),
            "revenue_before": F.lag("revenue").over(of_customer),
            "buys_again": F.lead("year_month").over(of_customer),
        }
    ).join(calendar.select("year_month", "previous_month", "next_month"), "year_month")
    new = F.col("bought_before").isNull()
    retained = F.coalesce(F.col("bought_before") == F.col("previous_month"), F.lit(False))
    returned = ~new & ~retained
    present = bought.groupBy("year_month").agg(
        F.count_if(new).alias("new_customers"),
        F.sum(F.when(new, F.col("revenue"))).alias("new_revenue"),
        F.count_if(returned).alias("returned_customers"),
        F.sum(F.when(returned, F.col("revenue"))).alias("returned_revenue"),
        F.count_if(retained).alias("retained_customers"),
        F.sum(F.when(retained, F.col("revenue") - F.col("revenue_before"))).alias("retained_revenue_change"),
    )
    stays_away = F.col("next_month").isNotNull() & ~F.col("buys_again").eqNullSafe(F.col("next_month"))
    lost = bought.where(stays_away).groupBy(F.col("next_month").alias("year_month")).agg(
        F.count(F.lit(1)).alias("lost_customers"), F.sum("revenue").alias("lost_revenue")
    )
    joined = calendar.withColumnRenamed("month_revenue", "total_revenue").join(present, "year_month").join(lost, "year_month", "left")
    kinds = {c: "bigint" if c.endswith("customers") else "double" for c in DRIVER_COLUMNS}
    return joined.select("year_month", *[F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])


def customer_cohort_retention(monthly: DataFrame) -> DataFrame:
    """Buyers and revenue of each first-purchase month's customers, by months since then.

    Months in which nobody of a cohort bought have no row.
    """
    first = F.min("year_month").over(Window.partitionBy("customer_id"))
    grid = (
        monthly.select("year_month", "total_revenue", first.alias("cohort_month"))
        .groupBy("cohort_month", month_diff("cohort_month", "year_month").cast("int").alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("active_customers"), money_sum("total_revenue").alias("total_revenue"))
    )
    # All customers of a cohort bought in its first month.
    sizes = grid.where("months_since_first = 0").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    return grid.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since_first",
        "cohort_customers",
        "active_customers",
        round_money(F.col("active_customers") / F.col("cohort_customers") * 100).alias("retention_pct"),
        "total_revenue",
    )


# Reference SQL.

_MONTHLY_CTES = [*ENRICHED_CTES, customer_monthly_metrics_cte()]

MONTHLY_GROWTH_DRIVERS_SQL = with_ctes(
    [
        *_MONTHLY_CTES,
        "bought AS (SELECT year_month, customer_id, CAST(total_revenue AS DECIMAL(18,2)) AS revenue FROM customer_monthly_metrics)",
        """months AS (SELECT year_month, lag(year_month) OVER (ORDER BY year_month) AS previous_month
  FROM (SELECT DISTINCT year_month FROM bought))""",
        "first_months AS (SELECT customer_id, min(year_month) AS first_month FROM bought GROUP BY customer_id)",
        """moves AS (
  SELECT m.year_month, coalesce(b.revenue, 0) AS revenue, coalesce(p.revenue, 0) AS before,
         CASE WHEN b.customer_id IS NULL THEN 'lost' WHEN p.customer_id IS NOT NULL THEN 'retained'
              WHEN f.first_month = m.year_month THEN 'new' ELSE 'returned' END AS kind
  FROM months m JOIN first_months f ON f.first_month <= m.year_month
  LEFT JOIN bought b ON b.year_month = m.year_month AND b.customer_id = f.customer_id
  LEFT JOIN bought p ON p.year_month = m.previous_month AND p.customer_id = f.customer_id
  WHERE b.customer_id IS NOT NULL OR p.customer_id IS NOT NULL)""",
    ],
    """SELECT year_month, CAST(sum(revenue) AS DOUBLE) AS total_revenue, CAST(sum(revenue - before) AS DOUBLE) AS revenue_change,
  """
    + ",\n  ".join(
        f"count_if(kind = '{kind}') AS {kind}_customers, "
        f"CAST(coalesce(sum({value}) FILTER (kind = '{kind}'), 0) AS DOUBLE) AS {kind}_revenue{suffix}"
        for kind, value, suffix in (
            ("new", "revenue", ""), ("returned", "revenue", ""), ("retained", "revenue - before", "_change"), ("lost", "before", ""),
        )
    )
    + "\nFROM moves GROUP BY year_month",
)

CUSTOMER_COHORT_RETENTION_SQL = with_ctes(
    [
        *_MONTHLY_CTES,
        "cohorts AS (SELECT customer_id, min(year_month) AS cohort_month FROM customer_monthly_metrics GROUP BY customer_id)",
        "sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)",
    ],
    f"""SELECT cohort_month, CAST(date_diff('month', cohort_month, year_month) AS INTEGER) AS months_since_first,
  cohort_customers, count(*) AS active_customers,
  {round_money_sql("count(*) / cohort_customers * 100")} AS retention_pct, {money_sum_sql("total_revenue")} AS total_revenue
FROM customer_monthly_metrics JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, year_month, cohort_customers""",
)
