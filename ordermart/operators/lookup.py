"""Left lookup of dimension attributes for fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    attributes: dict[str, str],
    missing: str = "",
) -> DataFrame:
    """Left-join `dim` on `key` and add its attributes to every fact row.

    `attributes` maps output names to dimension columns.  Facts without a
    match are kept once, with `missing` in every attribute; a key repeated in
    the dimension repeats the fact row once per match.

    No broadcast is forced: Spark broadcasts the dimension only when its
    size, checked against `spark.sql.autoBroadcastJoinThreshold` at planning
    time or measured after its shuffle by adaptive execution, is small;
    otherwise it sort-merge joins, and adaptive skew handling splits the
    partitions of a hot key (a wholesale customer) across tasks.
    """
    dim_cols = [F.col(key)] + [
        F.col(src).alias(f"_dim_{name}") for name, src in attributes.items()
    ]
    joined = fact.join(dim.select(*dim_cols), on=key, how="left")
    return joined.select(
        *fact.columns,
        *[
            F.coalesce(F.col(f"_dim_{name}"), F.lit(missing)).alias(name)
            for name in attributes
        ],
    )
