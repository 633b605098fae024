"""The project's declared data checks and the quality report.

Thirty checks over the staged tables and the marts, three of them warnings.
They run after the tables are published: a failing check is reported, never
raised, so dirty inputs still produce tables and a report saying what is
wrong with them.  Cleaning and checking disagree on purpose: amounts repaired
to 0 fail the positive-values checks.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.checks import (
    Check,
    accepted_values,
    positive_values,
    relationships,
    run_checks,
    unique,
    valid_email,
)
from ordermart.plans.sql import with_ctes
from ordermart.plans.staging import (
    STG_CUSTOMERS_CTE,
    STG_ORDERS_CTE,
    STG_PRODUCTS_CTE,
)

# States a staged customer may carry; others are reported as a warning.
ACCEPTED_STATES = ("CA", "TX", "NY", "FL", "IL", "PA", "OH", "Unknown")

RAW_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
)
POSITIVE_ORDER_COLUMNS = ("quantity", "total_amount", "unit_price")


def _not_null(table, *cols):
    return [Check(table, c, "not_null") for c in cols]


DECLARED_CHECKS = (
    *_not_null("stg_regions", "region_id"),
    Check("stg_regions", "region_id", "unique"),
    *_not_null("stg_regions", "region"),
    *_not_null("stg_customers", "customer_id"),
    Check("stg_customers", "customer_id", "unique"),
    *_not_null("stg_customers", "full_name"),
    Check("stg_customers", "email", "valid_email"),
    Check("stg_customers", "state", "accepted_values", "warn", {"values": ACCEPTED_STATES}),
    *_not_null("stg_products", "product_id"),
    Check("stg_products", "product_id", "unique"),
    *_not_null("stg_products", "price"),
    Check("stg_products", "price", "positive_values"),
    *_not_null("stg_products", "category"),
    *_not_null("stg_orders", *RAW_ORDER_COLUMNS),
    Check("stg_orders", "order_id", "unique"),
    *[Check("stg_orders", c, "positive_values") for c in POSITIVE_ORDER_COLUMNS],
    Check(
        "stg_orders", "customer_id", "relationships", "warn",
        {"to": "stg_customers", "field": "customer_id"},
    ),
    Check(
        "stg_orders", "product_id", "relationships", "warn",
        {"to": "stg_products", "field": "product_id"},
    ),
    *_not_null("customer_lifetime_value", "customer_id"),
    Check("customer_lifetime_value", "customer_id", "unique"),
    *_not_null("customer_lifetime_value", "total_revenue"),
    *_not_null("monthly_sales_summary", "year_month"),
    Check("monthly_sales_summary", "year_month", "unique"),
)


def order_checks(table: str) -> list[Check]:
    """The staged orders' declared checks, applied to another orders table."""
    return [replace(c, table=table) for c in DECLARED_CHECKS if c.table == "stg_orders"]


def checks_for(table_names) -> list[Check]:
    """Declared checks of the named tables, in declaration order."""
    names = set(table_names)
    return [c for c in DECLARED_CHECKS if c.table in names]


def quality_report(tables: dict[str, DataFrame], table_names=None) -> DataFrame:
    """Graded failure counts of the declared checks.

    `tables` maps table names to built tables; relationships checks also
    need their parent tables.  With `table_names`, only those tables'
    checks run.  Returns table_name, column_name, check_name, severity,
    failures and status ('pass', 'warn' or 'fail').
    """
    names = table_names if table_names is not None else tables.keys()
    checks = checks_for(names)
    if not checks:
        return tables[next(iter(tables))].sparkSession.createDataFrame(
            [], "table_name string, column_name string, check_name string, "
            "severity string, failures bigint, status string"
        )
    return run_checks(checks, tables)


def raw_not_null_counts(raw_orders: DataFrame, cols=RAW_ORDER_COLUMNS) -> DataFrame:
    """NULL count of each checked raw order column, zero counts included."""
    counts = raw_orders.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], list(cols), "column_name", "failures")


def repeated_order_ids(staged_orders: DataFrame) -> DataFrame:
    """Staged order ids held by more than one row, with the row count."""
    return unique(staged_orders, "order_id")


def repeated_customer_ids(staged_customers: DataFrame) -> DataFrame:
    """Staged customer ids held by more than one row, with the row count."""
    return unique(staged_customers, "customer_id")


def unaccepted_states(staged_customers: DataFrame, values=ACCEPTED_STATES) -> DataFrame:
    """Staged customer states outside the accepted list, with counts."""
    return accepted_values(staged_customers, "state", values)


def orphan_orders(
    staged_orders: DataFrame, staged_customers: DataFrame, staged_products: DataFrame
) -> DataFrame:
    """Staged orders whose customer or product id has no staged parent."""
    key = ["customer_id", "order_date", "order_id"]
    parts = []
    for col, parent in (("customer_id", staged_customers), ("product_id", staged_products)):
        found = relationships(staged_orders.select(*key, "product_id"), col, parent, col)
        parts.append(
            found.select(
                F.lit(col).alias("child_column"), *key, F.col(col).alias("missing_value")
            )
        )
    return parts[0].unionByName(parts[1])


def non_positive_order_values(staged_orders: DataFrame, cols=POSITIVE_ORDER_COLUMNS) -> DataFrame:
    """Staged order values at or below zero, one row per order and column."""
    key = ["customer_id", "order_date", "order_id"]
    values = staged_orders.select(*key, *[F.col(c).cast("double").alias(c) for c in cols])
    long = values.unpivot(key, list(cols), "column_name", "value")
    return positive_values(long, "value").select("column_name", *key, "value")


def invalid_emails(staged_customers: DataFrame) -> DataFrame:
    """Staged customer rows whose email fails the pattern, each time it occurs."""
    return valid_email(staged_customers, "email").select("customer_id", "email")


# Reference SQL.

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NULL) AS BIGINT) AS failures FROM raw_orders"
    for c in RAW_ORDER_COLUMNS
)

CHECK_UNIQUE_SQL = with_ctes(
    [STG_ORDERS_CTE],
    """SELECT order_id, count(*) AS n FROM stg_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1""",
)

CHECK_UNIQUE_CUSTOMERS_SQL = with_ctes(
    [STG_CUSTOMERS_CTE],
    """SELECT customer_id, count(*) AS n FROM stg_customers
GROUP BY customer_id HAVING count(*) > 1""",
)

CHECK_ACCEPTED_VALUES_SQL = with_ctes(
    [STG_CUSTOMERS_CTE],
    """SELECT state, count(*) AS n FROM stg_customers
WHERE state NOT IN ('CA', 'TX', 'NY', 'FL', 'IL', 'PA', 'OH', 'Unknown')
GROUP BY state""",
)

CHECK_RELATIONSHIPS_SQL = with_ctes(
    [STG_ORDERS_CTE, STG_CUSTOMERS_CTE, STG_PRODUCTS_CTE],
    """SELECT 'customer_id' AS child_column, customer_id, order_date, order_id, customer_id AS missing_value
FROM stg_orders o WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'product_id', customer_id, order_date, order_id, product_id
FROM stg_orders o WHERE NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = o.product_id)""",
)

CHECK_POSITIVE_VALUES_SQL = with_ctes(
    [STG_ORDERS_CTE],
    """SELECT 'quantity' AS column_name, customer_id, order_date, order_id, CAST(quantity AS DOUBLE) AS value
FROM stg_orders WHERE quantity <= 0
UNION ALL SELECT 'total_amount', customer_id, order_date, order_id, total_amount
FROM stg_orders WHERE total_amount <= 0
UNION ALL SELECT 'unit_price', customer_id, order_date, order_id, unit_price
FROM stg_orders WHERE unit_price <= 0""",
)

CHECK_VALID_EMAIL_SQL = with_ctes(
    [STG_CUSTOMERS_CTE],
    "SELECT customer_id, email FROM stg_customers WHERE email <> '' AND email NOT LIKE '%@%.%'",
)


def _report_row(table, column, check, severity, failures_sql):
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
        f"'{severity}' AS severity, CAST(({failures_sql}) AS BIGINT) AS failures"
    )


def order_check_rows(table: str) -> list[str]:
    """SQL rows of the twelve declared checks of a staged orders table."""
    rows = [
        _report_row(table, c, "not_null", "error", f"SELECT count(*) FROM {table} WHERE {c} IS NULL")
        for c in RAW_ORDER_COLUMNS
    ]
    rows.append(_report_row(table, "order_id", "unique", "error",
        f"SELECT count(*) FROM (SELECT order_id FROM {table} WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"))
    rows += [
        _report_row(table, c, "positive_values", "error", f"SELECT count(*) FROM {table} WHERE {c} <= 0")
        for c in POSITIVE_ORDER_COLUMNS
    ]
    rows += [
        _report_row(table, "customer_id", "relationships", "warn",
            f"SELECT count(*) FROM {table} o WHERE NOT EXISTS (SELECT 1 FROM stg_customers c WHERE c.customer_id = o.customer_id)"),
        _report_row(table, "product_id", "relationships", "warn",
            f"SELECT count(*) FROM {table} o WHERE NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = o.product_id)"),
    ]
    return rows


GRADE_SQL = "CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status"


def _report_sql() -> str:
    from ordermart.plans.marts import LIFETIME_CTES, MONTHLY_SUMMARY_CTE
    from ordermart.plans.staging import STG_REGIONS_SQL

    rows = []
    for t, c in (("stg_regions", "region_id"), ("stg_regions", "region")):
        rows.append(_report_row(t, c, "not_null", "error", f"SELECT count(*) FROM stg_regions WHERE {c} IS NULL"))
    rows.insert(1, _report_row("stg_regions", "region_id", "unique", "error",
        "SELECT count(*) FROM (SELECT region_id FROM stg_regions WHERE region_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"))
    rows += [
        _report_row("stg_customers", "customer_id", "not_null", "error", "SELECT count(*) FROM stg_customers WHERE customer_id IS NULL"),
        _report_row("stg_customers", "customer_id", "unique", "error",
            "SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
        _report_row("stg_customers", "full_name", "not_null", "error", "SELECT count(*) FROM stg_customers WHERE full_name IS NULL"),
        _report_row("stg_customers", "email", "valid_email", "error",
            "SELECT count(*) FROM stg_customers WHERE email <> '' AND email NOT LIKE '%@%.%'"),
        _report_row("stg_customers", "state", "accepted_values", "warn",
            "SELECT count(DISTINCT state) FROM stg_customers WHERE state NOT IN ('CA', 'TX', 'NY', 'FL', 'IL', 'PA', 'OH', 'Unknown')"),
        _report_row("stg_products", "product_id", "not_null", "error", "SELECT count(*) FROM stg_products WHERE product_id IS NULL"),
        _report_row("stg_products", "product_id", "unique", "error",
            "SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
        _report_row("stg_products", "price", "not_null", "error", "SELECT count(*) FROM stg_products WHERE price IS NULL"),
        _report_row("stg_products", "price", "positive_values", "error", "SELECT count(*) FROM stg_products WHERE price <= 0"),
        _report_row("stg_products", "category", "not_null", "error", "SELECT count(*) FROM stg_products WHERE category IS NULL"),
    ]
    rows += order_check_rows("stg_orders")
    rows += [
        _report_row("customer_lifetime_value", "customer_id", "not_null", "error",
            "SELECT count(*) FROM customer_lifetime_value WHERE customer_id IS NULL"),
        _report_row("customer_lifetime_value", "customer_id", "unique", "error",
            "SELECT count(*) FROM (SELECT customer_id FROM customer_lifetime_value GROUP BY 1 HAVING count(*) > 1)"),
        _report_row("customer_lifetime_value", "total_revenue", "not_null", "error",
            "SELECT count(*) FROM customer_lifetime_value WHERE total_revenue IS NULL"),
        _report_row("monthly_sales_summary", "year_month", "not_null", "error",
            "SELECT count(*) FROM monthly_sales_summary WHERE year_month IS NULL"),
        _report_row("monthly_sales_summary", "year_month", "unique", "error",
            "SELECT count(*) FROM (SELECT year_month FROM monthly_sales_summary GROUP BY 1 HAVING count(*) > 1)"),
    ]
    body = "\nUNION ALL ".join(rows)
    return with_ctes(
        LIFETIME_CTES + [MONTHLY_SUMMARY_CTE, f"stg_regions AS ({STG_REGIONS_SQL})"],
        f"""SELECT *, {GRADE_SQL}
FROM ({body})""",
    )


QUALITY_REPORT_SQL = _report_sql()

QUALITY_REPORT_TABLE_SQL = (
    "SELECT * FROM (" + QUALITY_REPORT_SQL + ") WHERE table_name = 'stg_orders'"
)
