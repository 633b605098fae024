"""Data checks: each returns the offending rows; no rows means pass.

The checks are Spark jobs over whole tables.  Counting checks use
conditional counts (`count_if`) so that all row-level checks of one table
share a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pattern a valid email must match: any text, '@', any text, '.', any text.
EMAIL_PATTERN = "%@%.%"


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose `col` is NULL (NaN is a value, not NULL)."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value of `col` held by more than one row, with n."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """One row per value of `col` outside `values`, with n; NULL passes.

    Values compare exactly: case and white space matter.
    """
    return (
        df.where(~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL `col` has no `field` in `parent`.

    A left anti join: repeated parents do not repeat children.
    """
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, on=col, how="left_anti")


def relationship_failures(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One-row count of child rows whose non-NULL `col` has no parent.

    Child rows are first counted per key, a partial aggregate taken before
    any shuffle, so only the distinct keys meet the parent in the anti join
    instead of every child row.
    """
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull())
    per_key = child.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    missing = per_key.join(keys, on=col, how="left_anti")
    return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))


def positive_values_failed(col: str) -> Column:
    """True where `col` is at most 0; NULL passes."""
    return F.col(col) <= F.lit(0)


def positive_values(df: DataFrame, col: str) -> DataFrame:
    """Rows whose `col` is at most 0."""
    return df.where(positive_values_failed(col))


def valid_email_failed(col: str) -> Column:
    """True for non-empty values not matching the email pattern; NULL passes."""
    c = F.col(col)
    return (c != F.lit("")) & ~c.like(EMAIL_PATTERN)


def valid_email(df: DataFrame, col: str) -> DataFrame:
    """Rows whose non-empty `col` lacks an '@' followed later by a '.'."""
    return df.where(valid_email_failed(col))


@dataclass(frozen=True)
class Check:
    """One declared check of a table column."""

    table: str
    column: str
    name: str
    severity: str = "error"
    params: dict = field(default_factory=dict, hash=False, compare=False)


ROW_CONDITIONS = {
    "not_null": lambda c, p: F.col(c).isNull(),
    "positive_values": lambda c, p: positive_values_failed(c),
    "valid_email": lambda c, p: valid_email_failed(c),
}


def _count_failures(check: Check, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """A one-row frame with the failure count of a set-level check."""
    if check.name == "unique":
        found = unique(df, check.column)
    elif check.name == "accepted_values":
        found = accepted_values(df, check.column, check.params["values"])
    elif check.name == "relationships":
        parent = tables[check.params["to"]]
        return relationship_failures(df, check.column, parent, check.params["field"])
    else:
        raise ValueError(f"unknown check {check.name}")
    return found.agg(F.count(F.lit(1)).alias("failures"))


def _labelled(checks_and_counts, counts: DataFrame) -> DataFrame:
    """Report rows of several checks from one aggregate row of `counts`.

    `checks_and_counts` pairs each check with its position and the column of
    `counts` holding its failures.  Exploding one array keeps the aggregate a
    single branch of the report's plan, computed once.
    """
    rows = [
        F.struct(
            F.lit(position).alias("_position"),
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
            F.col(failures).cast("bigint").alias("failures"),
        )
        for check, position, failures in checks_and_counts
    ]
    return counts.select(F.inline(F.array(*rows)))


def status_of(failures: str, severity: str) -> Column:
    """'pass' without failures, else 'warn' or 'fail' by severity."""
    return F.when(F.col(failures) == 0, "pass").when(F.col(severity) == "warn", "warn").otherwise("fail")


def run_checks(checks, tables: dict[str, DataFrame]) -> DataFrame:
    """Failure counts of `checks` over `tables`, graded pass, warn or fail.

    Rows come in the order of `checks`.  Row-level checks of one table and
    its first uniqueness check share one grouped pass over the table.  unique
    and accepted_values count offending distinct values, the others count
    offending rows.  Failing checks never raise: the caller decides.
    """
    parts = []
    checks = list(checks)
    position = {id(c): i for i, c in enumerate(checks)}
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    for table, table_checks in by_table.items():
        df = tables[table]
        row_checks = [c for c in table_checks if c.name in ROW_CONDITIONS]
        uniques = [c for c in table_checks if c.name == "unique"]
        conds = [
            F.count_if(ROW_CONDITIONS[c.name](c.column, c.params)).alias(f"_f{i}")
            for i, c in enumerate(row_checks)
        ]
        labelled = [(c, position[id(c)], f"_f{i}") for i, c in enumerate(row_checks)]
        if uniques:
            # One pass for the row-level checks and the first uniqueness
            # check: count per value of its column (combined map-side), then
            # total the groups.
            key = uniques[0].column
            grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *conds)
            counts = grouped.agg(
                F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("_u"),
                *[F.coalesce(F.sum(f"_f{i}"), F.lit(0)).alias(f"_f{i}") for i in range(len(row_checks))],
            )
            labelled.append((uniques[0], position[id(uniques[0])], "_u"))
            parts.append(_labelled(labelled, counts))
        elif row_checks:
            parts.append(_labelled(labelled, df.agg(*conds)))
        for c in table_checks:
            if c.name not in ROW_CONDITIONS and c not in uniques[:1]:
                found = _count_failures(c, df, tables)
                parts.append(_labelled([(c, position[id(c)], "failures")], found))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    # One row per check, in declaration order.
    return report.withColumn("status", status_of("failures", "severity")).orderBy("_position").drop("_position")
