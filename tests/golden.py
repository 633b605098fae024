"""A hand-sized dirty input that sits on the business thresholds.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from ordermart import schemas

D = dt.date

REGIONS = [("R1", "West"), ("R2", None), ("", "Blank"), (None, "None")]

CUSTOMERS = [
    (1, "Ana", "Le", "ana@x.io", "Fresno", "CA"),
    (2, "Bo", None, None, None, None),
    (3, None, None, "bad.mail", "Tacoma", "WA"),
    (4, "Di", "Vu", "di@x.io", "Austin", "TX"),
    (5, "Ed", "Ng", "@.", "Albany", "NY"),
    (None, "No", "Key", "n@x.io", "Miami", "FL"),
]

PRODUCTS = [
    (10, "Desk", "Home", "Acme", 100.0),
    (10, "Desk", "Home", "Acme", 120.0),
    (11, None, None, None, None),
    (12, "Pen", "Office", "Acme", -5.0),
    (None, "Ghost", "Home", "Acme", 1.0),
]

ORDERS = [
    (100, 1, 10, D(2024, 1, 7), 2, 4000.0),
    (100, 1, 10, D(2024, 1, 7), 2, 4000.0),
    (101, 1, 11, D(2024, 1, 31), 1, 2000.0),
    (102, 1, 10, D(2024, 8, 1), 4, 4000.0),
    (103, 2, 10, D(2024, 1, 7), 3, 5000.0),
    (104, 3, 12, D(2024, 2, 29), None, 1000.0),
    (105, 4, 12, D(2024, 4, 10), -2, -7.0),
    (105, 4, 12, D(2024, 4, 11), 0, None),
    (106, 4, 99, D(2024, 5, 5), 2, 1.014),
    (107, 77, 10, D(2024, 4, 15), 1, 0.0),
    (108, 4, 12, D(2024, 5, 6), 1, 0.125),
    (None, 1, 10, D(2024, 1, 1), 1, 1.0),
    (109, None, 10, D(2024, 1, 1), 1, 1.0),
    (110, 1, None, D(2024, 1, 1), 1, 1.0),
    (111, 1, 10, None, 1, 1.0),
]

# (customer, orders, quantity, revenue, profit, avg order, first, last,
#  products, categories, tenure, segment, recency, status)
EXPECTED_LIFETIME = [
    (1, 3, 7, 10000.0, 3000.0, 3500.0, D(2024, 1, 1), D(2024, 8, 1), 3, 3, 8, "VIP", 0, "Active"),
    (2, 1, 3, 5000.0, 1500.0, 5000.0, D(2024, 1, 1), D(2024, 1, 1), 1, 1, 1, "High Value", 7, "Churned"),
    (3, 1, 1, 1000.0, 300.0, 1000.0, D(2024, 2, 1), D(2024, 2, 1), 1, 1, 1, "Medium Value", 6, "At Risk"),
    (4, 4, 5, 1.13, 0.34, 0.28, D(2024, 4, 1), D(2024, 5, 1), 3, 3, 2, "Low Value", 3, "Active"),
    (77, 1, 1, 0.0, 0.0, 0.0, D(2024, 4, 1), D(2024, 4, 1), 1, 1, 1, "Low Value", 4, "At Risk"),
]

# (month, orders, quantity, revenue, profit, margin %, customers,
#  per customer, products sold, revenue growth %, customer growth %)
EXPECTED_SUMMARY = [
    (D(2024, 8, 1), 1, 4, 4000.0, 1200.0, 30.0, 1, 4000.0, 1, 353882.3, 0.0),
    (D(2024, 5, 1), 2, 3, 1.13, 0.34, 30.09, 1, 1.13, 2, None, -50.0),
    (D(2024, 4, 1), 3, 3, 0.0, 0.0, None, 2, 0.0, 2, -100.0, 100.0),
    (D(2024, 2, 1), 1, 1, 1000.0, 300.0, 30.0, 1, 1000.0, 1, -90.91, -50.0),
    (D(2024, 1, 1), 3, 6, 11000.0, 3300.0, 30.0, 2, 5500.0, 3, None, None),
]

# Checks that find something on this input: (table, column, check) -> (failures, status).
EXPECTED_FAILING_CHECKS = {
    ("stg_customers", "email", "valid_email"): (1, "fail"),
    ("stg_customers", "state", "accepted_values"): (1, "warn"),
    ("stg_orders", "order_id", "unique"): (1, "fail"),
    ("stg_orders", "customer_id", "relationships"): (1, "warn"),
    ("stg_orders", "product_id", "relationships"): (1, "warn"),
    ("stg_orders", "total_amount", "positive_values"): (3, "fail"),
    ("stg_orders", "unit_price", "positive_values"): (3, "fail"),
}

EXPECTED_COUNTS = {
    "stg_customers": 5,
    "stg_products": 3,
    "stg_orders": 10,
    "orders_enriched": 10,
    "customer_monthly_metrics": 7,
    "daily_sales": 10,
    "customer_lifetime_value": 5,
    "monthly_sales_summary": 5,
}


def write_sources(spark, folder: str) -> str:
    """Write the golden rows as Parquet exports under `folder`."""
    data = {
        "raw_regions": REGIONS,
        "raw_customers": CUSTOMERS,
        "raw_products": PRODUCTS,
        "raw_orders": ORDERS,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.SOURCES[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
