"""Intermediate tables of the operators, written to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.sources.tables import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written to a new shared folder and read back.

    Later steps read the files instead of computing `df` again, also after
    executors were lost.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
