"""The column functions as SQL functions, for analysts who write SQL.

`register_sql_functions(spark)` defines session-scoped SQL functions with
SQL bodies.  Spark inlines their bodies into the calling plan, so they run
inside generated code like the `Column` functions; no Python is called per
row.  Defaults are the project's business rules.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ordermart.functions.measures import ACTIVE_MONTHS, AT_RISK_MONTHS, SEGMENT_BANDS
from ordermart.functions.money import DEFAULT_MARGIN_PCT

_VIP, _HIGH, _MEDIUM = (floor for _, floor in SEGMENT_BANDS)

SQL_FUNCTIONS = {
    "round_money": """(x DOUBLE, scale INT DEFAULT 2) RETURNS DOUBLE
        RETURN rint(x * power(10, scale)) / power(10, scale)""",
    "cents_to_dollars": """(cents DOUBLE, scale INT DEFAULT 2) RETURNS DOUBLE
        RETURN round_money(cents / 100, scale)""",
    "calculate_profit": f"""(revenue DOUBLE, margin_pct DOUBLE DEFAULT {DEFAULT_MARGIN_PCT}) RETURNS DOUBLE
        RETURN round_money(revenue * margin_pct / 100)""",
    "unit_price": """(amount DOUBLE, quantity BIGINT) RETURNS DOUBLE
        RETURN round_money(amount / quantity)""",
    "month_diff": """(start_date DATE, end_date DATE) RETURNS INT
        RETURN CAST((year(end_date) - year(start_date)) * 12
                    + month(end_date) - month(start_date) AS INT)""",
    "tenure_months": """(first_month DATE, last_month DATE) RETURNS INT
        RETURN month_diff(first_month, last_month) + 1""",
    "iso_day_of_week": """(d DATE) RETURNS INT RETURN weekday(d) + 1""",
    "value_segment": f"""(revenue DOUBLE, vip DOUBLE DEFAULT {_VIP},
        high DOUBLE DEFAULT {_HIGH}, medium DOUBLE DEFAULT {_MEDIUM}) RETURNS STRING
        RETURN CASE WHEN revenue >= vip THEN 'VIP'
                    WHEN revenue >= high THEN 'High Value'
                    WHEN revenue >= medium THEN 'Medium Value'
                    ELSE 'Low Value' END""",
    "churn_status": f"""(months INT, active INT DEFAULT {ACTIVE_MONTHS},
        at_risk INT DEFAULT {AT_RISK_MONTHS}) RETURNS STRING
        RETURN CASE WHEN months <= active THEN 'Active'
                    WHEN months <= at_risk THEN 'At Risk'
                    ELSE 'Churned' END""",
    "profit_margin_pct": """(profit DOUBLE, revenue DOUBLE) RETURNS DOUBLE
        RETURN round_money(try_divide(profit, revenue) * 100)""",
    "revenue_per_customer": """(revenue DOUBLE, customers BIGINT) RETURNS DOUBLE
        RETURN round_money(try_divide(revenue, customers))""",
    "growth_pct": """(current_value DOUBLE, previous_value DOUBLE) RETURNS DOUBLE
        RETURN round_money(try_divide(current_value - previous_value, previous_value) * 100)""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the functions for this session; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
