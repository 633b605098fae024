"""Grades of each delivered batch of feed orders, so that bad deliveries show at once.

A delivered batch is all feed rows with one batch id, however the stream cuts
them. Micro-batches are landed first; whatever batches one adds rows to are
then graded again over all their landed rows. Grades are only appended, and the
newest of a batch count. A delivery that brings nothing new changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.checks import ROW_CONDITIONS, Check, status_of
from ordermart.operators.cleaning import require_keys
from ordermart.operators.dedupe import latest_by_key
from ordermart.plans import quality
from ordermart.plans.sql import round_money_sql, with_ctes
from ordermart.plans.staging import (
    ORDER_KEY,
    ORDER_PAYLOAD,
    REQUIRED_ORDER_COLUMNS,
    STG_CUSTOMERS_CTE,
    STG_PRODUCTS_CTE,
    repair_order_columns,
    with_unit_price,
)
from ordermart.sources.tables import path_exists
from ordermart.streaming.feed import land_batch, read_landed

GRADE_COLUMNS = ["batch_id", "column_name", "check_name", "severity", "failures", "status"]
GRADE_KEY = GRADE_COLUMNS[:3]
GRADES = "batch_id bigint, column_name string, check_name string, severity string, failures bigint, status string, graded_in bigint"


def stage_each_batch(rows: DataFrame) -> DataFrame:
    """Feed rows staged as the raw orders are, but every batch on its own."""
    required = require_keys(rows, REQUIRED_ORDER_COLUMNS).select("batch_id", *REQUIRED_ORDER_COLUMNS, "quantity", "total_amount")
    return with_unit_price(latest_by_key(repair_order_columns(required), ["batch_id", *ORDER_KEY], ORDER_PAYLOAD))


def _failed(check: Check) -> Column:
    """Failures of a check within the orders that share batch and order id."""
    if check.name == "relationships":
        return F.count_if(F.col(check.column).isNotNull() & F.col(f"_{check.column}_known").isNull())
    if check.name == "unique":
        return ((F.count(F.lit(1)) > 1) & F.first(check.column).isNotNull()).cast("bigint")
    return F.count_if(ROW_CONDITIONS[check.name](check.column, check.params))


def grade_batches(rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The staged orders' twelve declared checks for each `batch_id` of `rows`.

    `parents` are the staged customers and products by table name. A batch of
    which staging leaves nothing passes all checks.
    """
    checks = quality.order_checks("stg_orders")
    orders = stage_each_batch(rows)
    for check in checks:
        if check.name == "relationships":
            parent = parents[check.params["to"]].select(F.col(check.params["field"]).alias(check.column)).distinct()
            orders = orders.join(parent.withColumn(f"_{check.column}_known", F.lit(True)), check.column, "left")
    per_order = orders.groupBy("batch_id", "order_id").agg(*[_failed(c).alias(f"_f{i}") for i, c in enumerate(checks)])
    totals = per_order.groupBy("batch_id").agg(*[F.sum(f"_f{i}").alias(f"_f{i}") for i in range(len(checks))])
    graded = [
        F.struct(
            F.lit(c.column).alias("column_name"),
            F.lit(c.name).alias("check_name"),
            F.lit(c.severity).alias("severity"),
            F.coalesce(F.col(f"_f{i}"), F.lit(0)).cast("bigint").alias("failures"),
        )
        for i, c in enumerate(checks)
    ]
    batches = rows.select("batch_id").distinct().join(totals, "batch_id", "left")
    return batches.select("batch_id", F.inline(F.array(*graded))).withColumn("status", status_of("failures", "severity"))


class BatchGrades:
    """The report under `root`, appended to by each micro-batch."""

    def __init__(self, spark: SparkSession, root: str, parents: dict[str, DataFrame]):
        self.spark = spark
        self.landed = f"{root}/landed"
        self.report = f"{root}/batch_grades"
        self.parents = parents

    def fold(self, rows: DataFrame, micro_batch: int) -> None:
        """Land new rows and grade their batches; running again replaces what this micro-batch wrote."""
        touched = land_batch(rows, micro_batch, self.landed).select("batch_id").distinct()
        whole = read_landed(self.spark, self.landed).join(touched, "batch_id", "left_semi")
        grades = grade_batches(whole, self.parents)
        grades.write.mode("overwrite").parquet(f"{self.report}/graded_in={micro_batch}")

    def read(self) -> DataFrame:
        """The newest grades of every batch."""
        if not path_exists(self.spark, self.report):
            return self.spark.createDataFrame([], GRADES).select(*GRADE_COLUMNS)
        rows = self.spark.read.schema(GRADES).parquet(self.report)
        return latest_by_key(rows, GRADE_KEY, ["graded_in"]).select(*GRADE_COLUMNS)


_STAGED_BATCHES_CTE = f"""batch_clean AS (
  SELECT batch_id, order_id, customer_id, product_id, order_date,
         greatest(coalesce(quantity, 1), 1) AS quantity,
         {round_money_sql("greatest(CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0.0 ELSE total_amount END, 0.0)")} AS total_amount
  FROM order_feed
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL),
staged AS (
  SELECT *, {round_money_sql("total_amount / quantity")} AS unit_price
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, customer_id, order_date, order_id
          ORDER BY product_id DESC, quantity DESC, total_amount DESC) AS rn FROM batch_clean) WHERE rn = 1)"""


def _failures_sql(check: Check) -> str:
    """SQL that gives one row per failure of a check: its batch."""
    if check.name == "unique":
        return f"SELECT batch_id FROM staged GROUP BY batch_id, {check.column} HAVING count(*) > 1"
    failed = {
        "not_null": f"{check.column} IS NULL",
        "positive_values": f"{check.column} <= 0",
        "relationships": f"{check.column} NOT IN (SELECT {check.params.get('field')} FROM {check.params.get('to')})",
    }[check.name]
    return f"SELECT batch_id FROM staged WHERE {failed}"


# Reference SQL of the grades over the whole feed.
BATCH_GRADES_SQL = with_ctes(
    [STG_CUSTOMERS_CTE, STG_PRODUCTS_CTE, _STAGED_BATCHES_CTE],
    f"SELECT *, {quality.GRADE_SQL} FROM ("
    + "\nUNION ALL ".join(
        f"""SELECT b.batch_id, '{c.column}' AS column_name, '{c.name}' AS check_name, '{c.severity}' AS severity,
  count(f.batch_id) AS failures
FROM (SELECT DISTINCT batch_id FROM order_feed) b LEFT JOIN ({_failures_sql(c)}) f ON f.batch_id = b.batch_id GROUP BY b.batch_id"""
        for c in quality.order_checks("stg_orders")
    )
    + ")",
)
