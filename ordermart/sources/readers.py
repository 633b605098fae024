"""Parquet sources read with declared schemas.

`spark.read.schema(...)` alone fills a missing column with NULLs and may
reinterpret a column of another type.  The raw exports feed every later
table, so a drifted file must fail loudly: every file's own schema (footer
metadata only, no data scan) is compared with the declared one first.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas

#: Files whose footers are read at the same time.
FOOTERS_AT_ONCE = 16

RAW_TABLES = ("raw_regions", "raw_customers", "raw_products", "raw_orders")


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Parquet timestamps written without a time zone load as TIMESTAMP_NTZ;
    # both hold the same UTC instants in this project.
    stamp = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, stamp) and isinstance(declared, stamp)


def check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _same_type(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet source, a file or a folder of files, with a declared schema, failing on drift in any file.

    Spark reads each footer in a small job of its own, so a source may lie
    wherever Spark can read it.
    """
    rows = spark.read.schema(schema).parquet(path)
    files = [unquote(f) for f in rows.inputFiles()]

    def check(file: str) -> None:
        check_schema(spark.read.parquet(file).schema, schema, file)

    if len(files) > 1:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            list(pool.map(check, files))
    else:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return rows


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_sources(
    spark: SparkSession, source_dir: str, names=RAW_TABLES
) -> dict[str, DataFrame]:
    """Read the named raw exports from `source_dir` (one `<name>.parquet` each)."""
    return {
        name: read_source(spark, source_path(source_dir, name), schemas.SOURCES[name])
        for name in names
    }


def source_row_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source with its raw row count, NULLs and copies included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL of the source row counts.
READ_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in RAW_TABLES
)
