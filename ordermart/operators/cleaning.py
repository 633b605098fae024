"""Row filters and NULL defaults used by staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, cols, non_empty=()) -> DataFrame:
    """Keep rows where every column of `cols` is non-NULL.

    Columns in `non_empty` must also differ from the empty string; white
    space still passes.  The `IS NOT NULL` predicates reach the Parquet scan
    as pushed filters.
    """
    conds = [F.col(c).isNotNull() for c in cols]
    conds += [F.col(c) != F.lit("") for c in non_empty]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def fill_defaults(df: DataFrame, mapping: dict) -> DataFrame:
    """Replace NULL in each mapped column by its default.

    Present values, including '' and white space, are left unchanged.
    """
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in mapping.items()}
    )
