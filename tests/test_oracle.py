"""Every job with reference SQL returns exactly what the SQL returns.

The SQL states each rule a second time over the raw tables and runs in
DuckDB; the job runs in Spark.  Both run on the smallest sample and on the
sample with NULLs, repeated rows and repeated keys.
"""

import pytest

from ordermart import jobs
from ordermart.plans import columns, enrich, refresh, staging
from ordermart.plans.sql import with_ctes
from tests.frames import difference, duck


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def source(request):
    path = request.getfixturevalue(request.param)
    return path, duck(path)


def test_monthly_summary_is_newest_first(spark, sf0001):
    months = [r.year_month for r in jobs.monthly_sales_summary_job(spark, sf0001).collect()]
    assert months == sorted(months, reverse=True)


# Staged tables carry the run's load time, which SQL cannot reproduce; the
# other columns must match.
STAGED = {
    "stg_customers": (jobs.stg_customers_job, "inserted_at"),
    "stg_orders": (jobs.stg_orders_job, "inserted_at"),
    "stg_products": (jobs.stg_products_job, "updated_at"),
    "latest_customer_rows": (jobs.latest_customer_rows_job, "inserted_at"),
}

STAGED_SQL = {
    "stg_customers": with_ctes([staging.STG_CUSTOMERS_CTE], "SELECT * FROM stg_customers"),
    "stg_orders": with_ctes([staging.STG_ORDERS_CTE], "SELECT * FROM stg_orders"),
    "stg_products": with_ctes([staging.STG_PRODUCTS_CTE], "SELECT * FROM stg_products"),
    "latest_customer_rows": with_ctes(
        [staging.STG_CUSTOMERS_CTE],
        """SELECT customer_id, first_name, last_name, email, city, state, full_name FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
    ORDER BY first_name DESC, last_name DESC, email DESC, city DESC, state DESC) AS rn
  FROM stg_customers) WHERE rn = 1""",
    ),
}


@pytest.mark.parametrize("name", sorted(STAGED_SQL))
def test_staged_tables_match_apart_from_load_time(spark, source, name):
    path, con = source
    job, stamp = STAGED[name]
    df = job(spark, path)
    assert df.select(stamp).distinct().count() <= 1
    got = df.drop(stamp).toPandas()
    assert difference(got, con.sql(STAGED_SQL[name]).df()) is None
