"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = (
    "raw_regions",
    "raw_customers",
    "raw_products",
    "raw_orders",
    "product_loads",
    "order_feed",
    "order_corrections",
)


def duck(source_dir: str):
    """A DuckDB connection with each raw table as a view under its name."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def difference(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> str | None:
    """None when both frames hold the same columns and the same row multiset."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    a, b = rows(spark_pdf), rows(duck_pdf)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    if diff:
        return f"{len(diff)} rows differ, first: {diff[0]}"
    return None
