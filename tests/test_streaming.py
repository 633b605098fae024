"""The feed jobs: any split into batches, restarts and replays agree."""


import pytest
from pyspark.sql import functions as F

from ordermart.plans import marts
from ordermart.streaming import feed, summaries
from ordermart.streaming.jobs import FeedRun
from tests.frames import difference, duck
from ordermart.streaming import jobs as feed_jobs

RAW = ("raw_customers", "raw_products", "raw_orders", "raw_regions")


def _copy_raw(spark, src, dst):
    for name in RAW:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dst}/{name}.parquet")


def _deliver(spark, src, dst, lo, hi):
    """Write the feed rows of batch ids [lo, hi) as one more delivered file."""
    rows = spark.read.parquet(f"{src}/order_feed.parquet").where(
        (F.col("batch_id") >= lo) & (F.col("batch_id") < hi)
    )
    rows.coalesce(1).write.mode("append").parquet(f"{dst}/order_feed.parquet")


@pytest.fixture(scope="module")
def bounds(spark, sf0001):
    top = spark.read.parquet(f"{sf0001}/order_feed.parquet").agg(F.max("batch_id")).first()[0] + 1
    cuts = [0, top // 4, top // 2, 3 * top // 4, top]
    return list(zip(cuts, cuts[1:]))


@pytest.fixture(scope="module")
def expected_daily(sf0001):
    return duck(sf0001).sql(feed_jobs.DAILY_SALES_STREAM_SQL).df()


def _daily(spark, src, root, max_files=None):
    run = FeedRun(spark, src, root=root, max_files_per_trigger=max_files)
    state = summaries.daily_sales_state(spark, f"{root}/daily_state")
    run.run(state, summaries.fold_daily_sales, "daily")
    return summaries.daily_sales_summary(state), state


def test_split_into_batches_equals_one_pass(spark, sf0001, tmp_path, bounds, expected_daily):
    src = str(tmp_path / "src")
    _copy_raw(spark, sf0001, src)
    for lo, hi in bounds:
        _deliver(spark, sf0001, src, lo, hi)
    got, state = _daily(spark, src, str(tmp_path / "run"), max_files=1)
    assert len(state.labels()) == len(bounds)
    assert difference(got.toPandas(), expected_daily) is None


def test_restart_resumes_without_loss_or_double_count(spark, sf0001, tmp_path, bounds, expected_daily):
    src = str(tmp_path / "src")
    _copy_raw(spark, sf0001, src)
    root = str(tmp_path / "run")
    for lo, hi in bounds[:2]:
        _deliver(spark, sf0001, src, lo, hi)
    _daily(spark, src, root)
    for lo, hi in bounds[2:]:
        _deliver(spark, sf0001, src, lo, hi)
    got, _ = _daily(spark, src, root)
    assert difference(got.toPandas(), expected_daily) is None


def test_replayed_batch_changes_nothing(spark, sf0001, tmp_path, expected_daily):
    root = str(tmp_path / "run")
    got, state = _daily(spark, sf0001, root)
    before = got.toPandas()
    label = state.labels()[0]
    run = FeedRun(spark, sf0001, root=root)
    batch = run.enrich(spark.read.parquet(f"{sf0001}/order_feed.parquet").dropDuplicates())
    summaries.fold_daily_sales(state, batch, label)
    assert difference(summaries.daily_sales_summary(state).toPandas(), before) is None
    assert difference(before, expected_daily) is None


def test_redelivered_file_is_not_counted_twice(spark, sf0001, tmp_path, bounds, expected_daily):
    src = str(tmp_path / "src")
    _copy_raw(spark, sf0001, src)
    for lo, hi in bounds:
        _deliver(spark, sf0001, src, lo, hi)
    lo, hi = bounds[-1]
    _deliver(spark, sf0001, src, lo, hi)
    got, _ = _daily(spark, src, str(tmp_path / "run"), max_files=2)
    assert difference(got.toPandas(), expected_daily) is None


def test_landing_survives_restart(spark, sf0001, tmp_path, bounds):
    src = str(tmp_path / "src")
    target, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    for i, (lo, hi) in enumerate(bounds):
        _deliver(spark, sf0001, src, lo, hi)
        if i % 2 == 1:
            stream = feed.read_feed_stream(spark, f"{src}/order_feed.parquet")
            feed.land_order_feed(stream, target, ckpt).awaitTermination()
    landed = feed.read_landed(spark, target)
    want = spark.read.parquet(f"{sf0001}/order_feed.parquet").distinct()
    assert landed.count() == want.count()
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0


@pytest.mark.parametrize("max_files", [None, 1])
def test_files_delivered_in_any_order_land_whole(spark, sf0001, tmp_path, bounds, expected_daily, max_files):
    src, root = str(tmp_path / "src"), str(tmp_path / "run")
    _copy_raw(spark, sf0001, src)
    target = str(tmp_path / "landed")
    for lo, hi in reversed(bounds):
        _deliver(spark, sf0001, src, lo, hi)
        stream = feed.read_feed_stream(spark, f"{src}/order_feed.parquet", max_files)
        feed.land_order_feed(stream, target, f"{root}/landing").awaitTermination()
        got, _ = _daily(spark, src, root, max_files)
    want = spark.read.parquet(f"{sf0001}/order_feed.parquet").distinct()
    landed = feed.read_landed(spark, target)
    assert landed.exceptAll(want).count() == 0 and want.exceptAll(landed).count() == 0
    assert difference(got.toPandas(), expected_daily) is None


def test_feed_without_rows_gives_an_empty_summary(spark, sf0001, tmp_path):
    src = str(tmp_path / "src")
    _copy_raw(spark, sf0001, src)
    _deliver(spark, sf0001, src, 0, 0)
    got, _ = _daily(spark, src, str(tmp_path / "run"))
    assert got.count() == 0 and "order_count" in got.columns


def test_late_orders_update_their_own_day(spark, sf0001, tmp_path):
    got, _ = _daily(spark, sf0001, str(tmp_path / "run"))
    first_arrival = spark.read.parquet(f"{sf0001}/order_feed.parquet").agg(F.min("arrived_at")).first()[0]
    assert got.where(F.col("order_date") < F.lit(first_arrival.date())).count() > 0


def test_sketch_stream_within_bound(spark, sf0001, tmp_path, bounds, expected_daily):
    src = str(tmp_path / "src")
    _copy_raw(spark, sf0001, src)
    for lo, hi in bounds:
        _deliver(spark, sf0001, src, lo, hi)
    run = FeedRun(spark, src, root=str(tmp_path / "run"), max_files_per_trigger=1)
    state = summaries.daily_sales_sketch_state(spark, f"{run.root}/sketch_state")
    run.run(state, summaries.fold_daily_sales, "sketch")
    got = summaries.daily_sales_sketch_summary(state).toPandas()
    exact = expected_daily.set_index(["order_date", "product_id", "customer_state"])
    got["order_date"] = got["order_date"].astype(str)
    exact.index = exact.index.set_levels(exact.index.levels[0].astype(str), level=0)
    joined = got.join(exact, on=["order_date", "product_id", "customer_state"], rsuffix="_x")
    assert len(joined) == len(exact)
    assert (joined.order_count == joined.order_count_x).all()
    assert ((joined.unique_customers_approx - joined.unique_customers).abs() <= 1).all()


def test_feed_day_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2025-01-01 23:30:00",)], "t string").select(
        F.to_timestamp("t").alias("t")
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        stamp = df.select(F.to_timestamp(F.lit("2025-01-02 03:30:00+00:00")).alias("t"))
        assert stamp.select(feed.utc_day("t")).first()[0].isoformat() == "2025-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_compaction_keeps_the_summary(spark, sf0001, tmp_path, bounds, expected_daily):
    src = str(tmp_path / "src")
    _copy_raw(spark, sf0001, src)
    for lo, hi in bounds[:3]:
        _deliver(spark, sf0001, src, lo, hi)
    root = str(tmp_path / "run")
    _, state = _daily(spark, src, root, max_files=1)
    label = state.compact()
    assert state.labels() == [label]
    _deliver(spark, sf0001, src, *bounds[3])
    got, state = _daily(spark, src, root, max_files=1)
    assert len(state.labels()) == 2
    assert difference(got.toPandas(), expected_daily) is None
    # Replaying a batch that the compaction already holds changes nothing.
    batch = FeedRun(spark, src, root=root).enrich(
        spark.read.parquet(f"{sf0001}/order_feed.parquet").where(F.col("batch_id") < bounds[0][1])
    )
    covered = [lb for lb in state.committed() if lb.startswith("stream-")][0]
    summaries.fold_daily_sales(state, batch, covered)
    assert difference(summaries.daily_sales_summary(state).toPandas(), expected_daily) is None


def test_sketch_compaction_keeps_estimates(spark, sf0001, tmp_path, bounds):
    src = str(tmp_path / "src")
    _copy_raw(spark, sf0001, src)
    for lo, hi in bounds:
        _deliver(spark, sf0001, src, lo, hi)
    run = FeedRun(spark, src, root=str(tmp_path / "run"), max_files_per_trigger=1)
    state = summaries.daily_sales_sketch_state(spark, f"{run.root}/sketch_state")
    run.run(state, summaries.fold_daily_sales, "sketch")
    before = summaries.daily_sales_sketch_summary(state).toPandas()
    state.compact()
    after = summaries.daily_sales_sketch_summary(state).toPandas()
    assert difference(after, before) is None


def test_scheduled_stream_runs_resume(spark, sf0001, tmp_path, bounds, expected_daily):
    src = str(tmp_path / "src")
    _copy_raw(spark, sf0001, src)
    root = str(tmp_path / "run")
    _deliver(spark, sf0001, src, *bounds[0])
    feed_jobs.stream_daily_sales(spark, src, root)
    for lo, hi in bounds[1:]:
        _deliver(spark, sf0001, src, lo, hi)
    got = feed_jobs.stream_daily_sales(spark, src, root)
    assert difference(got.toPandas(), expected_daily) is None


def test_update_daily_sales_backfill_then_batch(spark, sf0001, tmp_path):
    from ordermart.plans.refresh import Warehouse

    state = summaries.daily_sales_state(spark, str(tmp_path / "state"))
    enriched = Warehouse(spark, sf0001, str(tmp_path / "t")).build("orders_enriched")
    first = summaries.update_daily_sales(state, enriched.where("order_id % 3 = 0"), "a")
    assert first.count() > 0
    again = summaries.update_daily_sales(state, enriched.where("order_id % 3 <> 0"), "b")
    want = duck(sf0001).sql(marts.DAILY_SALES_SQL).df()
    assert difference(again.toPandas(), want) is None


def test_a_batch_is_joined_in_as_many_tasks_as_other_shuffles(spark, sf0001, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        batch = spark.read.parquet(f"{sf0001}/order_feed.parquet")
        enriched = FeedRun(spark, sf0001, root=str(tmp_path / "run")).enrich(batch)
        assert enriched.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_dimensions_are_not_shuffled_per_batch(spark, sf0001, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        run = FeedRun(spark, sf0001, root=str(tmp_path / "run"), buckets=4)
        batch = spark.read.parquet(f"{sf0001}/order_feed.parquet")
        enriched = run.enrich(batch)
        enriched.write.format("noop").mode("overwrite").save()
        lines = enriched._jdf.queryExecution().executedPlan().toString().splitlines()
        dim_scans = [i for i, ln in enumerate(lines) if "FileScan parquet" in ln and "Bucketed: true" in ln]
        assert len(dim_scans) == 2
        def depth(line):
            return len(line) - len(line.lstrip(" :+-"))

        for i in dim_scans:
            # Walk up the dimension scan's ancestors to its join: no exchange.
            level, j = depth(lines[i]), i - 1
            while True:
                if depth(lines[j]) < level:
                    level = depth(lines[j])
                    if "SortMergeJoin" in lines[j]:
                        break
                    assert "Exchange" not in lines[j], lines[j]
                j -= 1
        want = duck(sf0001).sql(feed_jobs.ORDERS_ENRICHED_STREAM_SQL).df()
        assert difference(enriched.select(*feed.ENRICHED_STREAM_COLUMNS).toPandas(), want) is None
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
