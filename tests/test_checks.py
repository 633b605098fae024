"""Check operators on hand-built rows, including edge values."""

from ordermart.operators import checks
from ordermart.plans import quality


def test_valid_email_edges(spark):
    # Made-up addresses for the test.
    rows = [(1, "a@b.c"), (2, " a@b.c"), (3, "a.b@host"), (4, "@."), (5, ""), (6, None),
            (7, "no-at.example.com"), (8, "A@B.C")]
    df = spark.createDataFrame(rows, "customer_id bigint, email string")
    got = sorted(r.customer_id for r in quality.invalid_emails(df).collect())
    assert got == [3, 7]


def test_accepted_values_exact_and_null_passes(spark):
    rows = [("CA",), ("ca",), (" TX",), ("unknown",), ("Unknown",), ("",), (None,), ("ca",)]
    df = spark.createDataFrame(rows, "state string")
    got = {r.state: r.n for r in quality.unaccepted_states(df).collect()}
    assert got == {"ca": 2, " TX": 1, "unknown": 1, "": 1}


def test_unique_ignores_null_and_singletons(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "order_id bigint")
    assert [tuple(r) for r in checks.unique(df, "order_id").collect()] == [(1, 2)]


def test_positive_values_null_passes(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (2, -1.0), (3, None), (4, 0.01)], "order_id bigint, total_amount double"
    )
    assert sorted(r.order_id for r in checks.positive_values(df, "total_amount").collect()) == [1, 2]


def test_relationship_count_equals_orphan_rows(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "customer_id bigint")
    parent = spark.createDataFrame([(1,), (1,), (None,)], "customer_id bigint")
    rows = checks.relationships(child, "customer_id", parent, "customer_id").count()
    count = checks.relationship_failures(child, "customer_id", parent, "customer_id").first().failures
    assert rows == count == 2


def test_report_grades_and_never_raises(spark):
    df = spark.createDataFrame([(None, "x"), (1, "y"), (1, "z")], "customer_id bigint, state string")
    report = checks.run_checks(
        [
            checks.Check("t", "customer_id", "not_null"),
            checks.Check("t", "customer_id", "unique"),
            checks.Check("t", "state", "accepted_values", "warn", {"values": ("y",)}),
        ],
        {"t": df},
    ).collect()
    got = {(r.column_name, r.check_name): (r.failures, r.status) for r in report}
    assert got == {
        ("customer_id", "not_null"): (1, "fail"),
        ("customer_id", "unique"): (1, "fail"),
        ("state", "accepted_values"): (2, "warn"),
    }


def test_thirty_declared_checks_three_warnings():
    assert len(quality.DECLARED_CHECKS) == 30
    assert sum(c.severity == "warn" for c in quality.DECLARED_CHECKS) == 3
