"""Business measures: value segments, churn status, growth and ratios.

Thresholds are parameters whose defaults are the project's business rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.calendar import month_diff
from ordermart.functions.money import round_money

# Lifetime revenue floors of the value segments, highest first; a customer
# below every floor is 'Low Value'.
SEGMENT_BANDS = (("VIP", 10000), ("High Value", 5000), ("Medium Value", 1000))
LOWEST_SEGMENT = "Low Value"

# Months since the last purchase: at most ACTIVE_MONTHS is 'Active', at most
# AT_RISK_MONTHS is 'At Risk', anything longer is 'Churned'.
ACTIVE_MONTHS = 3
AT_RISK_MONTHS = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_segment(revenue, bands=SEGMENT_BANDS, lowest: str = LOWEST_SEGMENT) -> Column:
    """First band whose inclusive floor the revenue reaches."""
    revenue = _col(revenue)
    expr = None
    for name, floor in bands:
        cond = revenue >= F.lit(floor)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(lowest) if expr is not None else F.lit(lowest)


def churn_status(months, active: int = ACTIVE_MONTHS, at_risk: int = AT_RISK_MONTHS) -> Column:
    """'Active', 'At Risk' or 'Churned' from months since the last purchase."""
    months = _col(months)
    return (
        F.when(months <= active, "Active")
        .when(months <= at_risk, "At Risk")
        .otherwise("Churned")
    )


def tenure_months(first_month, last_month) -> Column:
    """Inclusive month span: a single month is 1, January to August is 8."""
    return (month_diff(first_month, last_month) + 1).cast("int")


def profit_margin_pct(profit, revenue) -> Column:
    """Profit as a percent of revenue, rounded; NULL at zero revenue."""
    return round_money(F.try_divide(_col(profit), _col(revenue)) * F.lit(100))


def revenue_per_customer(revenue, customers) -> Column:
    """Revenue per buying customer, rounded; NULL with no customer."""
    return round_money(F.try_divide(_col(revenue), _col(customers)))


def growth_pct(current, previous) -> Column:
    """Percent change against `previous`, rounded; NULL when it is NULL or 0.

    Counts are subtracted as signed numbers, so declines are negative.
    """
    current, previous = _col(current), _col(previous)
    return round_money(F.try_divide(current - previous, previous) * F.lit(100))
