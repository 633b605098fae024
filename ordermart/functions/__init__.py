"""Column functions: money, calendar and business measures.

Each function takes and returns `Column`s built from Spark built-ins, so
they stay inside whole-stage code generation and Catalyst can fold constants
through them.
"""

from ordermart.functions.calendar import (
    day_of_week,
    month_diff,
    month_start,
    with_date_parts,
)
from ordermart.functions.measures import (
    churn_status,
    growth_pct,
    profit_margin_pct,
    revenue_per_customer,
    tenure_months,
    value_segment,
)
from ordermart.functions.money import (
    calculate_profit,
    cents_to_dollars,
    clamp_min,
    money_mean,
    money_sum,
    round_money,
    unit_price,
)

__all__ = [
    "calculate_profit",
    "cents_to_dollars",
    "churn_status",
    "clamp_min",
    "day_of_week",
    "growth_pct",
    "money_mean",
    "money_sum",
    "month_diff",
    "month_start",
    "profit_margin_pct",
    "revenue_per_customer",
    "round_money",
    "tenure_months",
    "unit_price",
    "value_segment",
    "with_date_parts",
]
