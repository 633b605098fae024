"""SQL functions agree with the Column functions and stay inside codegen."""

from pyspark.sql import functions as F

from ordermart import functions as fn
from ordermart.functions.sql import register_sql_functions
from ordermart.plans.refresh import Warehouse


def test_sql_and_column_functions_agree(spark, odd_dir, scratch):
    register_sql_functions(spark)
    w = Warehouse(spark, odd_dir, scratch)
    orders = w.build("stg_orders").select("order_id", "order_date", "quantity", "total_amount")
    latest = orders.select(F.max("order_date")).first()[0]
    df = orders.withColumn("latest", F.lit(latest))
    by_sql = df.selectExpr(
        "order_id", "round_money(total_amount * 1.0049) AS a", "calculate_profit(total_amount) AS b",
        "unit_price(total_amount, quantity) AS c", "month_diff(order_date, latest) AS d",
        "iso_day_of_week(order_date) AS e", "value_segment(total_amount * 10) AS f",
        "churn_status(month_diff(order_date, latest)) AS g", "cents_to_dollars(total_amount) AS h",
        "growth_pct(total_amount, quantity) AS i",
    )
    by_col = df.select(
        "order_id",
        fn.round_money(F.col("total_amount") * 1.0049).alias("a"),
        fn.calculate_profit("total_amount").alias("b"),
        fn.unit_price("total_amount", "quantity").alias("c"),
        fn.month_diff("order_date", "latest").alias("d"),
        fn.day_of_week("order_date").alias("e"),
        fn.value_segment(F.col("total_amount") * 10).alias("f"),
        fn.churn_status(fn.month_diff("order_date", "latest")).alias("g"),
        fn.cents_to_dollars("total_amount").alias("h"),
        fn.growth_pct("total_amount", "quantity").alias("i"),
    )
    assert by_sql.exceptAll(by_col).count() == 0 and by_col.exceptAll(by_sql).count() == 0
    text = by_sql._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text


def test_views_over_stored_tables(spark, sf0001, scratch):
    register_sql_functions(spark)
    w = Warehouse(spark, sf0001, scratch)
    w.refresh(["stg_orders", "stg_customers", "stg_products", "orders_enriched",
               "customer_monthly_metrics", "customer_lifetime_value"])
    assert "customer_lifetime_value" in w.register_views()
    row = spark.sql(
        """SELECT count(*) AS n, count_if(value_segment(total_revenue) = customer_segment) AS same
           FROM customer_lifetime_value"""
    ).first()
    assert row.n > 0 and row.n == row.same
