"""Writing built tables clustered by their sort key, and publishing versions.

`write_sorted` replaces a folder with a table range-partitioned and sorted on
its key, so each file covers a narrow key range and Parquet row-group
statistics let later scans skip data.  Range bounds are taken over the whole
composite key, so one hot leading value (a wholesale customer) is still
spread over many files.

`TableStore` publishes each build of a named table into a new version folder
and treats the newest folder carrying Spark's `_SUCCESS` marker as current.
A build never overwrites what the same step reads, and a stopped run leaves
only an unmarked folder that readers ignore.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def write_sorted(df: DataFrame, path: str, sort_by, mode: str = "overwrite", in_ranges: bool = False) -> None:
    """Write `df` to `path` as Parquet, range-clustered and sorted by `sort_by`.

    With `in_ranges` the partitions of `df` are ranges of `sort_by` already and
    are not dealt out again.
    """
    cols = list(sort_by)
    ranges = df if in_ranges else df.repartitionByRange(*cols)
    ranges.sortWithinPartitions(*cols).write.mode(mode).parquet(path)


def write_table(df: DataFrame, path: str, sort_by) -> None:
    """Replace the table at `path` with `df`, clustered and sorted by `sort_by`."""
    write_sorted(df, path, sort_by)


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current published version of table `name` under `root`."""
    return TableStore(spark, root).read(name)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system serving `path` (local, HDFS or object store) and the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path`; empty if it does not exist."""
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from the session's checkpoint directory (`spark.checkpoint.dir`),
    which a cluster points at shared storage.  Only a local-mode session
    without one gets a fresh private temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder for written tables"
        )
    root = tempfile.mkdtemp(prefix="ordermart-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no earlier run used, under the shared scratch root."""
    return f"{scratch_root(spark)}/{label}-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables under one root, each build published as a new version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _complete(self, name: str, version: str) -> bool:
        return path_exists(self.spark, f"{self.table_folder(name)}/{version}/{SUCCESS_MARKER}")

    def versions(self, name: str) -> list[str]:
        """Completed versions of `name`, oldest first."""
        listed = [v for v in list_dirs(self.spark, self.table_folder(name)) if v.startswith("v=")]
        return sorted(v for v in listed if self._complete(name, v))

    def current_version(self, name: str) -> str | None:
        """The newest completed version, checking from the newest down."""
        listed = [v for v in list_dirs(self.spark, self.table_folder(name)) if v.startswith("v=")]
        return next((v for v in sorted(listed, reverse=True) if self._complete(name, v)), None)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def current_path(self, name: str) -> str:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no published version in {self.root}")
        return f"{self.table_folder(name)}/{version}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(name))

    def publish(self, name: str, df: DataFrame, sort_by, in_ranges: bool = False) -> DataFrame:
        """Write `df` as the new current version of `name`; return it read back."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        path = f"{self.table_folder(name)}/{version}"
        write_sorted(df, path, sort_by, mode="errorifexists", in_ranges=in_ranges)
        return self.spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a `file:` scheme for plain filesystem access in tests."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = [
    "SUCCESS_MARKER",
    "TableStore",
    "local_path",
    "new_run_folder",
    "read_sorted",
    "read_table",
    "write_table",
    "scratch_root",
    "write_sorted",
]
