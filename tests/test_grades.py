"""Grades per delivered batch, on deliveries made up for these tests."""

from datetime import datetime

import pytest

from ordermart import schemas
from ordermart.streaming.grades import BatchGrades

DAY = datetime(2025, 1, 2)


def delivery(order, batch, customer=1, product=1, amount=5.0):
    return (order, customer, product, DAY, 1, amount, DAY.replace(hour=batch), batch)


@pytest.fixture
def grades(spark, tmp_path):
    parents = {
        "stg_customers": spark.createDataFrame([(1,), (1,), (2,)], "customer_id long"),
        "stg_products": spark.createDataFrame([(1,)], "product_id long"),
    }
    return BatchGrades(spark, str(tmp_path), parents)


def fold(spark, grades, number, *rows):
    grades.fold(spark.createDataFrame(list(rows), schemas.ORDER_FEED), number)


def failures(grades):
    rows = grades.read().collect()
    assert all(len([r for r in rows if r.batch_id == b]) == 12 for b in {r.batch_id for r in rows})
    return {(r.batch_id, r.column_name, r.check_name): (r.failures, r.status) for r in rows if r.failures}


def test_a_batch_split_over_micro_batches_is_graded_as_a_whole(spark, grades):
    fold(spark, grades, 0, delivery(1, 1), delivery(2, 2, amount=0.0))
    fold(spark, grades, 1, delivery(1, 1, customer=2), delivery(3, 1, customer=9), delivery(4, 3, product=None))
    want = {
        (1, "order_id", "unique"): (1, "fail"),
        (1, "customer_id", "relationships"): (1, "warn"),
        (2, "total_amount", "positive_values"): (1, "fail"),
        (2, "unit_price", "positive_values"): (1, "fail"),
    }
    assert failures(grades) == want
    # Run again after a stop, then delivered again: nothing is added.
    for number in (1, 2):
        fold(spark, grades, number, delivery(1, 1, customer=2), delivery(3, 1, customer=9), delivery(4, 3, product=None))
        assert failures(grades) == want and grades.read().count() == 36


def test_the_same_order_in_two_batches_is_unique_in_each(spark, grades):
    fold(spark, grades, 0, delivery(1, 1), delivery(1, 2, customer=2))
    assert failures(grades) == {}


def test_no_deliveries_give_no_grades(grades):
    assert grades.read().count() == 0
