"""Publishing tables: versions, reruns, selective rebuilds, sorted files."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordermart.plans.refresh import TABLE_ORDER, Warehouse
from ordermart.sources.tables import TableStore, local_path, write_sorted


def _files(path):
    return sorted(glob.glob(os.path.join(local_path(path), "*.parquet")))


def test_full_refresh_publishes_nine_tables_and_rerun_is_identical(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001, scratch)
    assert wh.refresh().count() == 30
    for name in TABLE_ORDER:
        assert wh.store.exists(name), name
    first = {n: wh.table(n).drop("inserted_at", "updated_at") for n in TABLE_ORDER}
    snapshot = {n: sorted(map(tuple, df.collect()), key=str) for n, df in first.items()}
    Warehouse(spark, sf0001, scratch).refresh()
    for name in TABLE_ORDER:
        assert len(wh.store.versions(name)) == 2
        again = sorted(map(tuple, wh.table(name).drop("inserted_at", "updated_at").collect()), key=str)
        assert again == snapshot[name], name


def test_one_load_time_per_run(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001, scratch)
    wh.refresh(["stg_customers", "stg_orders"])
    stamps = wh.table("stg_customers").select("inserted_at").distinct().collect()
    stamps += wh.table("stg_orders").select("inserted_at").distinct().collect()
    assert len({r[0] for r in stamps}) == 1


def test_selective_refresh_touches_only_named_tables(spark, sf0001, scratch):
    wh = Warehouse(spark, sf0001, scratch)
    wh.refresh()
    before = {n: wh.store.versions(n) for n in TABLE_ORDER}
    report = Warehouse(spark, sf0001, scratch).refresh(["stg_products", "customer_monthly_metrics"])
    assert {r.table_name for r in report.collect()} == {"stg_products"}
    for name in TABLE_ORDER:
        grew = len(wh.store.versions(name)) - len(before[name])
        assert grew == (1 if name in ("stg_products", "customer_monthly_metrics") else 0), name


def test_unfinished_version_is_ignored(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1,), (2,)], "k bigint")
    store.publish("t", df, ["k"])
    # A version folder without the success marker, as a stopped write leaves it.
    half = os.path.join(local_path(scratch), "t", "v=99999999999999999999-broken")
    os.makedirs(half)
    assert store.read("t").count() == 2


def test_sorted_files(spark, scratch):
    df = spark.range(5000).select(((F.col("id") * 7919) % 1000).alias("a"), (F.col("id") % 13).alias("b"))
    target = os.path.join(scratch, "sorted")
    # Keep every range partition as its own file, as on large data.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_sorted(df.repartition(7), target, ["a", "b"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = _files(target)
    assert len(files) > 1
    ranges = []
    for f in files:
        t = pq.read_table(f).to_pandas()
        keys = list(zip(t.a, t.b))
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(ranges, ranges[1:]))
    back = spark.read.parquet(target)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_refresh_and_read_table(spark, sf0001, scratch):
    from ordermart.plans.refresh import refresh
    from ordermart.sources.tables import read_table, write_table

    report = refresh(spark, sf0001, scratch, ["stg_regions"])
    assert [r.check_name for r in report.collect()] == ["not_null", "unique", "not_null"]
    regions = read_table(spark, scratch, "stg_regions")
    target = os.path.join(scratch, "regions_copy")
    write_table(regions, target, ["region_id"])
    write_table(regions, target, ["region_id"])
    assert spark.read.parquet(target).count() == regions.count()
