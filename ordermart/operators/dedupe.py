"""Keep one row per key: the row with the highest version, then payload.

This replaces a table engine that collapses rows sharing a sort key in the
background.  Here the collapse is eager and deterministic.

The survivor is chosen with `max(struct(version, payload..., row))` per key,
a plain aggregate.  Spark plans it as a partial aggregate before the shuffle
and a final one after, so a key repeated millions of times (one order re-sent
over and over) is reduced inside each map task instead of landing whole on
one reducer, as a `row_number()` window over the key would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.cleaning import require_keys


def latest_by_key(
    df: DataFrame, keys, order_by, drop_null_keys: bool = True
) -> DataFrame:
    """One row per `keys`: the row greatest in `order_by`, compared in order.

    Comparison follows Spark's ordering: NULL lowest, NaN above every other
    double, strings by code point.  Rows equal in every `order_by` column are
    interchangeable only if they are equal in every column; otherwise the
    remaining columns break the tie, so the result never depends on row order.
    Rows with a NULL key are dropped when `drop_null_keys` is set.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    if drop_null_keys:
        df = require_keys(df, keys)
    ordered = [f"_o{i}" for i in range(len(order_by))] + [
        f"_r{i}" for i in range(len(rest))
    ]
    packed = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
        *[F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    names = dict(zip(ordered, order_by + rest))
    return best.select(
        *[F.col(c) for c in df.columns if c in keys],
        *[F.col(f"_best.{o}").alias(names[o]) for o in ordered],
    ).select(*df.columns)


def upsert_scd1(
    current: DataFrame, updates: DataFrame, keys, version: str, payload
) -> DataFrame:
    """Type 1 dimension merge: newer versions overwrite, new keys are added.

    Nothing is deleted and no history is kept.  Per key the row with the
    latest `version` wins; equal versions keep the row greatest in `payload`.
    Applying update sets one at a time in version order, all at once, or
    twice gives the same table, because the winner is a maximum over rows.
    """
    return latest_by_key(
        current.unionByName(updates), keys, [version, *payload], drop_null_keys=False
    )
