"""Laws of the growth, cohort, catalogue and audit reports."""

from datetime import date

from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans import audit, growth

MONTHS = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1)]


def monthly(spark, *rows):
    return spark.createDataFrame([(MONTHS[m], c, r) for m, c, r in rows], "year_month date, customer_id long, total_revenue double")


def test_growth_names_who_came_stayed_and_left(spark):
    # March has no orders, so April compares with February.
    rows = monthly(spark, (0, 1, 10.0), (0, 2, 5.5), (1, 1, 12.0), (1, 3, 1.0), (2, 2, 7.0), (2, 3, 0.5))
    found = [tuple(r)[1:] for r in growth.monthly_growth_drivers(rows).orderBy("year_month").collect()]
    assert found == [
        (15.5, 15.5, 2, 15.5, 0, 0.0, 0, 0.0, 0, 0.0),
        (13.0, -2.5, 1, 1.0, 0, 0.0, 1, 2.0, 1, 5.5),
        (7.5, -5.5, 0, 0.0, 1, 7.0, 1, -0.5, 1, 12.0),
    ]


def test_cohorts_start_complete_and_keep_all_revenue(spark, sf0001):
    grid = jobs.customer_cohort_retention_job(spark, sf0001)
    assert {r.retention_pct for r in grid.where("months_since_first = 0").collect()} == {100.0}
    total = F.sum(F.col("total_revenue").cast("decimal(18,2)"))
    assert grid.agg(total).head() == jobs.monthly_sales_summary_job(spark, sf0001).agg(total).head()


def test_dropped_rows_are_kept_unchanged(spark, tmp_path):
    # Rows made up for the test.
    rows = [(1, "a", None, "b", 0.001), (None, "x", "c", None, float("nan")), (1, "a", "c", "b", float("nan")), (None, None, None, None, None)]
    raw = spark.createDataFrame(rows, "product_id long, product_name string, category string, brand string, price double")
    found = {(r.column_name, r.action): (r.source_rows, r.affected_rows) for r in audit.source_cleaning_audit({"raw_products": raw}, str(tmp_path)).collect()}
    assert found == {
        ("product_id", "dropped"): (4, 2), ("product_name", "filled"): (4, 0), ("category", "filled"): (4, 1), ("brand", "filled"): (4, 0),
        ("price", "filled"): (4, 1), ("price", "raised"): (4, 1), ("product_id", "superseded"): (4, 1),
    }
    kept = spark.read.parquet(str(tmp_path / "quarantine" / "raw_products")).collect()
    assert sorted(map(str, kept)) == sorted(str(r) for r in raw.where("product_id IS NULL").collect())
