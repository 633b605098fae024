"""What staging does to the raw exports, counted, with the rows it drops kept for their owners."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordermart.plans.staging import AMOUNT_FLOOR, ORDER_KEY, PRICE_FLOOR, QUANTITY_FLOOR, REQUIRED_ORDER_COLUMNS

AUDIT_SCHEMA = "source_table string, column_name string, action string, source_rows bigint, affected_rows bigint"


@dataclass(frozen=True)
class Cleaning:
    """Staging of one source: columns it requires, floors it raises values to, and the key it keeps one row of."""

    required: tuple[str, ...]
    non_empty: bool = False
    floors: dict[str, float] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    key_column: str = ""


CLEANINGS = {
    "raw_regions": Cleaning(("region_id",), non_empty=True),
    "raw_customers": Cleaning(("customer_id",)),
    "raw_products": Cleaning(("product_id",), False, {"price": PRICE_FLOOR}, ("product_id",), "product_id"),
    "raw_orders": Cleaning(
        tuple(REQUIRED_ORDER_COLUMNS), False, {"quantity": QUANTITY_FLOOR, "total_amount": AMOUNT_FLOOR}, tuple(ORDER_KEY), "order_id"
    ),
}


def _missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN in a floating-point column."""
    value = F.col(column)
    return value.isNull() | F.isnan(value) if dict(df.dtypes)[column] == "double" else value.isNull()


def audit_source(name: str, raw: DataFrame, quarantine: str) -> list[tuple]:
    """Audit rows of one source; the rows that staging drops are written unchanged to `quarantine`.

    Counts are observed while the dropped rows are written, in the same scan.
    """
    cleaning = CLEANINGS[name]
    lacks = {c: F.col(c).isNull() | (F.col(c) == "") if cleaning.non_empty else F.col(c).isNull() for c in cleaning.required}
    dropped = F.greatest(*lacks.values(), F.lit(False))
    affected = {(c, "dropped"): condition for c, condition in lacks.items()}
    for c in raw.columns:
        if c not in cleaning.required:
            affected[c, "filled"] = ~dropped & _missing(raw, c)
    for c, floor in cleaning.floors.items():
        affected[c, "raised"] = ~dropped & ~_missing(raw, c) & (F.col(c) < floor)
    counts = Observation()
    metrics = [F.count_if(condition).alias(f"n{i}") for i, condition in enumerate(affected.values())]
    observed = raw.observe(counts, F.count(F.lit(1)).alias("rows"), F.count_if(~dropped).alias("kept"), *metrics)
    observed.where(dropped).write.parquet(quarantine)
    found = counts.get
    rows = [(name, c, action, found["rows"], found[f"n{i}"]) for i, (c, action) in enumerate(affected)]
    if cleaning.key:
        staged = raw.where(~dropped).select(*cleaning.key).distinct().count()
        rows.append((name, cleaning.key_column, "superseded", found["rows"], found["kept"] - staged))
    return rows


def source_cleaning_audit(sources: dict[str, DataFrame], root: str) -> DataFrame:
    """How many rows staging drops, repairs or supersedes, per source, column and action.

    dropped: a required column is missing. filled: a kept row lacks another
    column. raised: a kept value lies below the floor. superseded: kept rows
    that give way to another of their key. Dropped rows go to a table per
    source under `root`/quarantine.
    """
    rows = [row for name, raw in sources.items() for row in audit_source(name, raw, f"{root}/quarantine/{name}")]
    return next(iter(sources.values())).sparkSession.createDataFrame(rows, AUDIT_SCHEMA)


# Reference SQL.


def _audit_sql(name: str, columns: dict[str, str]) -> list[str]:
    cleaning = CLEANINGS[name]
    lacks = {c: f"({c} IS NULL OR {c} = '')" if cleaning.non_empty else f"{c} IS NULL" for c in cleaning.required}
    kept = " AND ".join(f"NOT ({x})" for x in lacks.values())
    missing = {c: f"({c} IS NULL OR isnan({c}))" if kind == "double" else f"({c} IS NULL)" for c, kind in columns.items()}
    counts = [(c, "dropped", f"count_if({x})") for c, x in lacks.items()]
    counts += [(c, "filled", f"count_if({kept} AND {x})") for c, x in missing.items()]
    counts += [(c, "raised", f"count_if({kept} AND NOT {missing[c]} AND {c} < {floor})") for c, floor in cleaning.floors.items()]
    if cleaning.key:
        keys = ", ".join(cleaning.key)
        counts.append((cleaning.key_column, "superseded", f"count_if({kept}) - count(DISTINCT ({keys})) FILTER ({kept})"))
    return [
        f"SELECT '{name}' AS source_table, '{c}' AS column_name, '{action}' AS action, count(*) AS source_rows, {n} AS affected_rows FROM {name}"
        for c, action, n in counts
    ]


SOURCE_CLEANING_AUDIT_SQL = "\nUNION ALL ".join(
    _audit_sql("raw_regions", {"region": "string"})
    + _audit_sql("raw_customers", dict.fromkeys(("first_name", "last_name", "email", "city", "state"), "string"))
    + _audit_sql("raw_products", {"product_name": "string", "category": "string", "brand": "string", "price": "double"})
    + _audit_sql("raw_orders", {"quantity": "bigint", "total_amount": "double"})
)
