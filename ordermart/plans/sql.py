"""Shared building blocks of the reference SQL kept beside each query.

Each query module states what it computes a second time as plain SQL over
the raw tables (registered as views under their own names).  The tests run
that SQL in DuckDB and compare it with the Spark result.  The staged and
intermediate tables appear there as common table expressions.
"""

from __future__ import annotations


def round_money_sql(expr: str, scale: int = 2) -> str:
    """SQL for round_money: scale, round half to even, scale back."""
    factor = 10**scale
    return f"(round_even(({expr}) * {factor}, 0) / {factor})"


def money_sum_sql(expr: str) -> str:
    """SQL for money_sum: exact two-place sum as double."""
    return f"CAST(sum(CAST({expr} AS DECIMAL(18,2))) AS DOUBLE)"


def with_ctes(ctes: list[str], final: str) -> str:
    """Join named common table expressions and a final SELECT."""
    return "WITH " + ",\n".join(ctes) + "\n" + final
