"""Spark results equal plain-Python brute force on generated rows.

Each example is one Spark job over a whole generated list, so a few dozen
examples cover many rows, including NULL, NaN, negatives and exact halves.
"""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermart.functions import month_diff, round_money
from ordermart.operators import latest_by_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

money = st.one_of(
    st.floats(min_value=-1e7, max_value=1e7, allow_nan=False),
    st.integers(min_value=-10**6, max_value=10**6).map(lambda n: n / 8),
    st.sampled_from([0.125, 0.375, 2.375, 1.005, -0.5, 0.0]),
)


def _python_round_money(x):
    # Python's round() goes half to even on the binary value, as round_money does.
    return round(x * 100.0) / 100.0


@SETTINGS
@given(st.lists(money, min_size=1, max_size=200))
def test_round_money_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_money("x")).collect()]
    assert got == [_python_round_money(v) for v in values]


dates = st.dates(min_value=dt.date(1970, 1, 1), max_value=dt.date(2030, 12, 31))


@SETTINGS
@given(st.lists(st.tuples(dates, dates), min_size=1, max_size=200))
def test_month_diff_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(month_diff("a", "b")).collect()]
    assert got == [(b.year - a.year) * 12 + b.month - a.month for a, b in pairs]


small = st.one_of(st.none(), st.integers(min_value=0, max_value=3))
amount = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.5, 1.0, 2.25]))
row = st.tuples(st.integers(min_value=0, max_value=4), small, small, amount)


def _rank(v):
    # Spark's order: NULL lowest, NaN above every other double.
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v)


@SETTINGS
@given(st.lists(row, min_size=1, max_size=120))
def test_latest_by_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, a bigint, b bigint, c double")
    got = sorted(
        (r.k, r.a, r.b, "nan" if r.c is not None and math.isnan(r.c) else r.c)
        for r in latest_by_key(df, ["k"], ["a", "b", "c"]).collect()
    )
    best = {}
    for k, a, b, c in rows:
        key = (_rank(a), _rank(b), _rank(c))
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, a, b, "nan" if c is not None and math.isnan(c) else c))
    assert got == sorted(v[1] for v in best.values())


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    parts=st.integers(min_value=1, max_value=5),
    salt=st.integers(min_value=0, max_value=10**6),
    replay=st.booleans(),
)
def test_any_split_folds_to_the_batch_summary(spark, sf0001, tmp_path_factory, parts, salt, replay):
    from pyspark.sql import functions as F

    from ordermart.plans import marts
    from ordermart.plans.refresh import Warehouse
    from ordermart.streaming import summaries
    from tests.frames import difference

    root = str(tmp_path_factory.mktemp("fold"))
    enriched = Warehouse(spark, sf0001, f"{root}/t").build("orders_enriched")
    daily = summaries.daily_sales_state(spark, f"{root}/daily")
    monthly = summaries.monthly_metrics_state(spark, f"{root}/monthly")
    part = F.pmod(F.xxhash64("order_id", "customer_id", F.lit(salt)), F.lit(parts))
    for i in range(parts):
        rows = enriched.where(part == i)
        summaries.fold_daily_sales(daily, rows, f"p{i}")
        summaries.fold_monthly_metrics(monthly, rows, f"p{i}")
    if replay:
        rows = enriched.where(part == 0)
        summaries.fold_daily_sales(daily, rows, "p0")
        summaries.fold_monthly_metrics(monthly, rows, "p0")
    got = summaries.daily_sales_summary(daily).toPandas()
    assert difference(got, marts.daily_sales(enriched).toPandas()) is None
    got = summaries.monthly_metrics_summary(monthly).toPandas()
    assert difference(got, marts.customer_monthly_metrics(enriched).toPandas()) is None
