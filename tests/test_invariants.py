"""Laws that hold for any input: totals agree, partitioning is irrelevant,
empty input gives empty tables with the same schema."""

import os

import pytest
from pyspark.sql import functions as F

from ordermart import schemas
from ordermart.plans.refresh import TABLE_ORDER, Warehouse
from ordermart import jobs


def test_layers_reconcile(spark, odd_dir, scratch):
    rows = {r.layer: r for r in jobs.revenue_reconciliation_job(spark, odd_dir).collect()}
    base = rows["orders_enriched"]
    for layer in ("customer_monthly_metrics", "daily_sales", "customer_lifetime_value", "monthly_sales_summary"):
        assert rows[layer].order_rows == base.order_rows, layer
        assert rows[layer].revenue == pytest.approx(base.revenue, abs=1e-6), layer
    extra = rows["orders_enriched"].order_rows - rows["stg_orders"].order_rows
    w = Warehouse(spark, odd_dir, scratch)
    counts = w.build("stg_customers").groupBy("customer_id").count().where("count > 1")
    repeats = w.build("stg_orders").join(counts, "customer_id").agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
    ).first()[0]
    assert extra == repeats


def test_results_do_not_depend_on_partitioning(spark, sf0001, scratch):
    def snapshot(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            w = Warehouse(spark, sf0001, os.path.join(scratch, f"p{partitions}"))
            return {
                n: sorted(map(tuple, w.build(n).drop("inserted_at", "updated_at").collect()), key=str)
                for n in ("stg_orders", "customer_monthly_metrics", "customer_lifetime_value", "monthly_sales_summary")
            }
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")

    assert snapshot(1) == snapshot(13)


def test_empty_inputs_give_empty_tables(spark, sf0001, scratch):
    src = os.path.join(scratch, "empty")
    for name in ("raw_regions", "raw_customers", "raw_products", "raw_orders"):
        spark.createDataFrame([], schemas.SOURCES[name]).write.parquet(os.path.join(src, f"{name}.parquet"))
    empty = Warehouse(spark, src, os.path.join(scratch, "t-empty"))
    full = Warehouse(spark, sf0001, os.path.join(scratch, "t-full"))
    for name in TABLE_ORDER:
        df = empty.build(name)
        assert df.count() == 0, name
        assert [(f.name, f.dataType) for f in df.schema] == [
            (f.name, f.dataType) for f in full.build(name).schema
        ], name
    report = empty.refresh().collect()
    assert len(report) == 30 and all(r.status == "pass" for r in report)


def test_second_dedupe_changes_nothing(spark, odd_dir, scratch):
    from ordermart.operators import latest_by_key
    from ordermart.plans.staging import ORDER_KEY, ORDER_PAYLOAD

    once = Warehouse(spark, odd_dir, scratch).build("stg_orders").drop("inserted_at")
    twice = latest_by_key(once, ORDER_KEY, ORDER_PAYLOAD)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_only_window_sees_one_row_per_month(spark, sf0001, scratch):
    plan = Warehouse(spark, sf0001, scratch).build("monthly_sales_summary")
    lines = plan._jdf.queryExecution().executedPlan().toString().splitlines()
    start = next(i for i, line in enumerate(lines) if "Window [" in line)
    passthrough = ("Sort ", "Exchange ", "Project ", "AdaptiveSparkPlan", "ShuffleQueryStage", "AQEShuffleRead")
    below = [ln.strip(" :+-") for ln in lines[start + 1:]]
    first = next(ln for ln in below if not ln.startswith(passthrough))
    assert first.startswith(("HashAggregate", "SortAggregate", "ObjectHashAggregate")), first
