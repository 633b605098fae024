"""Money arithmetic on double columns.

Amounts are dollars held as doubles.  Rounding follows the project's rule:
scale the double, round half to even on the binary value, scale back.  Sums
of money go through a two-place decimal so the total does not depend on the
order in which rows reach the aggregate (a plain double sum does, and can
flip a value segment at a threshold).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(18,2)"
DEFAULT_MARGIN_PCT = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c, scale: int = 2) -> Column:
    """Round to `scale` places: multiply, round half to even, divide.

    0.125 gives 0.12 (an exact binary half goes to even) while 2.375 gives
    2.38.  `F.round` rounds half up and `F.bround` rounds the decimal
    reading of the double, so neither matches.
    """
    factor = float(10**scale)
    return F.rint(_col(c) * F.lit(factor)) / F.lit(factor)


def money_sum(c) -> Column:
    """Exact sum of two-place money values, returned as double."""
    return F.sum(_col(c).cast(MONEY_DECIMAL)).cast("double")


def money_mean(c) -> Column:
    """Mean of money values: the exact sum over the non-NULL count, as double."""
    return money_sum(c) / F.count(_col(c))


def clamp_min(c, floor) -> Column:
    """Raise NULL, NaN or too-small values to `floor`; other values unchanged.

    NaN is treated as missing: it would otherwise survive `greatest` and turn
    into NULL in a later decimal cast.
    """
    c = _col(c)
    lit = F.lit(floor)
    if isinstance(floor, float):
        c = F.nanvl(c, F.lit(None).cast("double"))
    return F.greatest(F.coalesce(c, lit), lit)


def calculate_profit(revenue, margin_pct=DEFAULT_MARGIN_PCT) -> Column:
    """Flat-margin profit: revenue times margin_pct divided by 100, rounded.

    The multiplication happens before the division, as written.
    """
    return round_money(_col(revenue) * F.lit(margin_pct) / F.lit(100))


def cents_to_dollars(c, scale: int = 2) -> Column:
    """Minor currency units to major units, rounded to `scale` places."""
    return round_money(_col(c) / F.lit(100), scale)


def unit_price(amount, quantity) -> Column:
    """Amount per unit, rounded to cents.

    Callers pass the already repaired and rounded amount: 1.014 over 2 gives
    0.50, not 0.51.
    """
    return round_money(_col(amount) / _col(quantity))
