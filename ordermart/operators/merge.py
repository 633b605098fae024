"""Summing merge: add the measures of rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money_sum


def merge_totals(
    current: DataFrame,
    delta: DataFrame,
    keys,
    sum_cols,
    money_cols=(),
    keep_min=(),
) -> DataFrame:
    """Merge two partial totals on `keys`.

    `sum_cols` are added, `money_cols` are added exactly through decimals,
    and `keep_min` columns keep the smaller of the values.  Keys present on
    one side only pass through, and rows whose sums are all zero are kept.
    Each side is already one row per key, so the shuffle carries at most two
    rows per key.
    """
    cols = [*keys, *keep_min, *sum_cols, *money_cols]
    both = current.select(*cols).unionByName(delta.select(*cols))
    return both.groupBy(*keys).agg(
        *[F.min(c).alias(c) for c in keep_min],
        *[F.sum(c).alias(c) for c in sum_cols],
        *[money_sum(c).alias(c) for c in money_cols],
    )
