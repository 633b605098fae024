"""Calendar parts of order dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(c) -> Column:
    """ISO weekday: Monday 1 through Sunday 7.

    Spark's `dayofweek` starts the week on Sunday; `weekday` is Monday 0.
    """
    return (F.weekday(_col(c)) + 1).cast("int")


def month_start(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_diff(start, end) -> Column:
    """Calendar month boundaries crossed from `start` to `end`.

    January 31 to February 1 is 1 and February 1 to February 28 is 0: days
    never count.  `months_between` and `timestampdiff` measure elapsed time
    instead.
    """
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def date_part_columns(c) -> dict[str, Column]:
    c = _col(c)
    return {
        "year": F.year(c).cast("int"),
        "quarter": F.quarter(c).cast("int"),
        "month": F.month(c).cast("int"),
        "day_of_week": day_of_week(c),
        "month_start_date": month_start(c),
    }


def with_date_parts(df: DataFrame, c: str = "order_date") -> DataFrame:
    """Add year, quarter, month, day_of_week and month_start_date of `c`."""
    return df.withColumns(date_part_columns(c))
