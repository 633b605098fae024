"""Sources are read with declared schemas and drift fails loudly."""

import os

import pytest

from ordermart import schemas
from ordermart.sources.readers import SchemaMismatch, read_source, read_sources, source_row_counts


def test_row_counts_keep_every_row(spark, odd_dir):
    counts = {r.table_name: r.row_count for r in source_row_counts(read_sources(spark, odd_dir)).collect()}
    import pyarrow.parquet as pq

    for name, n in counts.items():
        assert n == pq.ParquetFile(os.path.join(odd_dir, f"{name}.parquet")).metadata.num_rows


def test_missing_column_fails(spark, scratch):
    path = os.path.join(scratch, "orders.parquet")
    spark.createDataFrame([(1, 2)], "order_id bigint, customer_id bigint").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column product_id"):
        read_source(spark, path, schemas.RAW_ORDERS)


def test_wrong_type_fails(spark, scratch):
    path = os.path.join(scratch, "regions.parquet")
    spark.createDataFrame([(1, "x")], "region_id bigint, region string").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="region_id is bigint"):
        read_source(spark, path, schemas.RAW_REGIONS)


def test_declared_schema_is_used(spark, sf0001):
    df = read_sources(spark, sf0001)["raw_orders"]
    assert df.schema.simpleString() == schemas.RAW_ORDERS.simpleString()


@pytest.mark.parametrize("columns, problem", [("region_id string", "missing column region"), ("region_id string, region int", "region is int")])
def test_drift_in_any_file_of_a_folder_fails(spark, scratch, columns, problem):
    path = os.path.join(scratch, "regions of today.parquet")
    for _ in range(3):
        spark.createDataFrame([("a", "x")], schemas.RAW_REGIONS).coalesce(1).write.mode("append").parquet(path)
    assert read_source(spark, path, schemas.RAW_REGIONS).count() == 3
    spark.createDataFrame([("b", 1)[: columns.count(",") + 1]], columns).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match=problem):
        read_source(spark, path, schemas.RAW_REGIONS)
