"""The whole build on a hand-sized input with values worked out by hand."""

import pytest

from ordermart.plans.refresh import TABLE_ORDER, Warehouse
from tests import golden


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    src = golden.write_sources(spark, str(tmp_path_factory.mktemp("golden-src")))
    wh = Warehouse(spark, src, str(tmp_path_factory.mktemp("golden-tables")))
    report = wh.refresh().collect()
    return wh, report


def test_row_counts(built):
    wh, _ = built
    for name, n in golden.EXPECTED_COUNTS.items():
        assert wh.table(name).count() == n, name


def test_regions(built):
    wh, _ = built
    assert sorted(tuple(r) for r in wh.table("stg_regions").collect()) == [("R1", "West"), ("R2", "")]


def test_customer_lifetime_value(built):
    wh, _ = built
    cols = [
        "customer_id", "lifetime_orders", "lifetime_quantity", "total_revenue", "total_profit",
        "avg_order_value", "first_purchase_date", "last_purchase_date", "total_unique_products",
        "total_unique_categories", "customer_tenure_months", "customer_segment",
        "months_since_last_purchase", "customer_status",
    ]
    got = sorted(tuple(r) for r in wh.table("customer_lifetime_value").select(*cols).collect())
    assert got == golden.EXPECTED_LIFETIME


def test_monthly_sales_summary(built):
    wh, _ = built
    got = [tuple(r) for r in wh.table("monthly_sales_summary").orderBy("year_month", ascending=False).collect()]
    assert got == golden.EXPECTED_SUMMARY


def test_quality_report(built):
    _, report = built
    assert len(report) == 30
    failing = {
        (r.table_name, r.column_name, r.check_name): (r.failures, r.status)
        for r in report
        if r.failures
    }
    assert failing == golden.EXPECTED_FAILING_CHECKS
    assert all(r.status == "pass" for r in report if not r.failures)
    assert sum(r.severity == "warn" for r in report) == 3


def test_unit_price_uses_rounded_amount(built):
    wh, _ = built
    row = wh.table("stg_orders").where("order_id = 106").first()
    assert (row.total_amount, row.unit_price) == (1.01, 0.5)
    row = wh.table("stg_orders").where("order_id = 108").first()
    assert row.total_amount == 0.12


def test_order_id_on_two_dates_survives(built):
    wh, _ = built
    assert wh.table("stg_orders").where("order_id = 105").count() == 2


def test_sunday_is_seven(built):
    wh, _ = built
    assert wh.table("orders_enriched").where("order_id = 100").first().day_of_week == 7


def test_orphans_get_empty_attributes(built):
    wh, _ = built
    orphan = wh.table("orders_enriched").where("order_id = 107").first()
    assert (orphan.customer_name, orphan.customer_state) == ("", "")
    orphan = wh.table("orders_enriched").where("order_id = 106").first()
    assert (orphan.product_name, orphan.product_category, orphan.product_brand) == ("", "", "")


def test_daily_sales_keeps_states_apart(built):
    wh, _ = built
    day = wh.table("daily_sales").where("product_id = 10 AND order_date = '2024-01-07'")
    assert sorted(r.customer_state for r in day.collect()) == ["CA", "Unknown"]


def test_tables_in_dependency_order():
    assert TABLE_ORDER.index("orders_enriched") > TABLE_ORDER.index("stg_orders")
    assert TABLE_ORDER[-2:] == ["customer_lifetime_value", "monthly_sales_summary"]
