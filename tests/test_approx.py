"""Approximate distinct counts stay within their stated error bound."""

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import approx, reports


def within(estimate, exact):
    return abs(estimate - exact) <= 1 if exact < 50 else abs(estimate - exact) <= 0.02 * exact


def test_daily_buyers_within_bound(spark, odd_dir):
    enriched = jobs._plan(spark, odd_dir, "orders_enriched")
    est = approx.daily_unique_buyers_approx(enriched)
    exact = jobs._plan(spark, odd_dir, "daily_sales").select(
        "order_date", "product_id", "customer_state", F.col("order_count").alias("n"), "unique_customers"
    )
    rows = est.join(exact, ["order_date", "product_id", "customer_state"], "full").collect()
    assert rows and all(r.n == r.order_count for r in rows)
    assert all(within(r.unique_customers_approx, r.unique_customers) for r in rows)


def test_monthly_customers_within_bound(spark, odd_dir):
    enriched = jobs._plan(spark, odd_dir, "orders_enriched")
    est = approx.monthly_unique_customers_approx(enriched)
    exact = reports.distinct_counts(enriched)
    rows = est.join(exact, "year_month").collect()
    assert all(within(r.unique_customers_approx, r.distinct_customers) for r in rows)


def test_large_group_within_bound(spark):
    # 200,000 distinct made-up ids in one group: beyond exact sketch mode.
    df = spark.range(200000).select(F.lit(1).alias("g"), (F.col("id") * 7919).alias("v"))
    est = df.groupBy("g").agg(approx.approx_distinct("v").alias("e")).first().e
    assert within(est, 200000)


def test_merged_sketches_within_bound(spark):
    # Three overlapping made-up batches of ids for one key.
    batches = [spark.range(s, s + 40000).select(F.lit(1).alias("k"), F.col("id").alias("customer_id"))
               for s in (0, 20000, 50000)]
    parts = [b.groupBy("k").agg(F.count(F.lit(1)).alias("order_count"),
                                approx.sketch("customer_id").alias("buyer_sketch")) for b in batches]
    merged = approx.merge_buyer_sketches(parts[0].unionByName(parts[1]).unionByName(parts[2]), ["k"]).first()
    assert merged.order_count == 120000
    assert within(merged.unique_customers_approx, 90000)


def test_monthly_metrics_approx_exact_columns_equal(spark, sf0001):
    enriched = jobs._plan(spark, sf0001, "orders_enriched")
    from ordermart.plans import marts

    exact = marts.customer_monthly_metrics(enriched)
    est = approx.customer_monthly_metrics_approx(enriched)
    same = ["year_month", "customer_id", "customer_name", "customer_state", "order_count",
            "total_quantity", "total_revenue", "total_profit", "avg_order_value"]
    assert est.select(*same).exceptAll(exact.select(*same)).count() == 0
    rows = est.alias("e").join(exact.alias("x"), ["year_month", "customer_id"]).select(
        "e.unique_products_purchased", F.col("x.unique_products_purchased").alias("xp"),
        "e.unique_categories_purchased", F.col("x.unique_categories_purchased").alias("xc"),
    ).collect()
    assert len(rows) == exact.count()
    assert all(within(r[0], r[1]) and within(r[2], r[3]) for r in rows)
