"""Physical plans: no Python in the hot path, filters and columns pushed down."""

import pytest

from ordermart import jobs
from ordermart.plans.refresh import TABLE_ORDER, Warehouse


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_any_table(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001, scratch)
    for name in TABLE_ORDER:
        text = plan_text(wh.build(name))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
            assert marker not in text, name


def test_required_keys_reach_the_scan(spark, sf0001, scratch):
    text = plan_text(Warehouse(spark, sf0001, scratch).build("stg_orders"))
    for col in ("order_id", "customer_id", "product_id", "order_date"):
        assert f"IsNotNull({col})" in text


def test_columns_are_pruned(spark, sf0001):
    text = plan_text(jobs.check_valid_email_job(spark, sf0001))
    assert "ReadSchema: struct<customer_id:bigint,email:string>" in text


def test_recency_uses_a_scalar_subquery_not_a_join(spark, sf0001, scratch):
    text = plan_text(Warehouse(spark, sf0001, scratch).build("customer_lifetime_value"))
    assert "Subquery" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_dedupe_aggregates_before_the_shuffle(spark, sf0001, scratch):
    text = plan_text(Warehouse(spark, sf0001, scratch).build("stg_orders"))
    assert "partial_max" in text
    assert "Window" not in text


def _between_lookup_and_grouping(df):
    """Plan lines from the last lookup up to the first aggregate over it."""
    lines = plan_text(df).splitlines()
    join = next(i for i, line in enumerate(lines) if "SortMergeJoin" in line)
    group = max(i for i, line in enumerate(lines[:join]) if "Aggregate(" in line)
    return lines[group:join]


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_daily_sales_deal_out_the_orders_of_a_customer(spark, sf0001, scratch, no_broadcast):
    plan = Warehouse(spark, sf0001, scratch).build("daily_sales")
    assert any("Exchange rangepartitioning(order_date" in line for line in _between_lookup_and_grouping(plan))


def test_monthly_metrics_move_each_order_once(spark, sf0001, scratch, no_broadcast):
    plan = Warehouse(spark, sf0001, scratch).build("customer_monthly_metrics")
    assert any("Exchange rangepartitioning(year_month" in line for line in _between_lookup_and_grouping(plan))
    text = plan_text(plan)
    assert "Expand" not in text
    assert "Exchange" not in text[: text.index("Exchange rangepartitioning(year_month")]


def test_enriched_orders_are_written_without_shuffling_derived_columns(spark, sf0001, scratch, no_broadcast):
    plan = Warehouse(spark, sf0001, scratch).build("orders_enriched", in_ranges=True)
    text = plan_text(plan)
    assert "month_start_date" in text[: text.index("Exchange rangepartitioning(order_date")]
    assert "month_start_date" not in text[text.index("Exchange rangepartitioning(order_date") :]
