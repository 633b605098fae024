"""Building the nine project tables from the raw exports.

`Warehouse` knows how each table is built from its inputs and publishes
builds through a `TableStore`.  A full refresh rebuilds every table in
dependency order and then grades the data with the declared checks; a
selective refresh rebuilds only the named tables, reading their inputs as
currently stored.  Each table is written once and read back by the tables
built on it, which cuts the lineage and lets both marts share one scan of
the stored monthly metrics.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans import enrich, marts, quality, staging
from ordermart.sources.readers import read_sources
from ordermart.sources.tables import TableStore

# Tables in dependency order, with the inputs each is built from.
TABLE_INPUTS = {
    "stg_regions": ["raw_regions"],
    "stg_customers": ["raw_customers"],
    "stg_products": ["raw_products"],
    "stg_orders": ["raw_orders"],
    "orders_enriched": ["stg_orders", "stg_customers", "stg_products"],
    "customer_monthly_metrics": ["orders_enriched"],
    "daily_sales": ["orders_enriched"],
    "customer_lifetime_value": ["customer_monthly_metrics"],
    "monthly_sales_summary": ["customer_monthly_metrics"],
}
TABLE_ORDER = list(TABLE_INPUTS)

SORT_KEYS = {
    **staging.SORT_KEYS,
    "orders_enriched": enrich.ENRICHED_SORT_KEY,
    **marts.SORT_KEYS,
}

# Tables written from plans that leave their rows in ranges of the sort key.
IN_RANGES = ("orders_enriched", *marts.IN_RANGES)

RAW_INPUTS = ("raw_regions", "raw_customers", "raw_products", "raw_orders")


class Warehouse:
    """The project's tables over one source folder and one table root."""

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str,
        loaded_at: datetime | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.store = TableStore(spark, root)
        self.loaded_at = loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
        self._sources: dict[str, DataFrame] = {}

    def source(self, name: str) -> DataFrame:
        """A raw export, schema-checked once when first needed."""
        if name not in self._sources:
            self._sources.update(read_sources(self.spark, self.source_dir, (name,)))
        return self._sources[name]

    def _input(self, name: str) -> DataFrame:
        return self.source(name) if name in RAW_INPUTS else self.table(name)

    def build(self, name: str, in_ranges: bool = False) -> DataFrame:
        """The plan of `name` over its inputs as currently available.

        With `in_ranges`, which holds for the tables in IN_RANGES, its rows are in
        ranges of the sort key.
        """
        inputs = [self._input(i) for i in TABLE_INPUTS[name]]
        stamp = F.lit(self.loaded_at).cast("timestamp")
        if name == "stg_regions":
            return staging.stg_regions(*inputs)
        if name == "stg_customers":
            return staging.stg_customers(*inputs, loaded_at=stamp)
        if name == "stg_products":
            return staging.stg_products(*inputs, loaded_at=stamp)
        if name == "stg_orders":
            return staging.stg_orders(*inputs, loaded_at=stamp)
        if name == "orders_enriched":
            return enrich.orders_enriched(*inputs, in_ranges=in_ranges)
        if name == "customer_monthly_metrics":
            return marts.customer_monthly_metrics(*inputs)
        if name == "daily_sales":
            return marts.daily_sales(*inputs)
        if name == "customer_lifetime_value":
            return marts.customer_lifetime_value(*inputs)
        if name == "monthly_sales_summary":
            return marts.monthly_sales_summary(*inputs)
        raise KeyError(name)

    def table(self, name: str) -> DataFrame:
        """The stored table, or its plan from upstream when never stored."""
        if self.store.exists(name):
            return self.store.read(name)
        return self.build(name)

    def publish(self, name: str) -> DataFrame:
        """Build `name`, write it sorted by its key, return the stored table."""
        in_ranges = name in IN_RANGES
        return self.store.publish(name, self.build(name, in_ranges), SORT_KEYS[name], in_ranges)

    def register_views(self, table_names=None) -> list[str]:
        """Register the stored tables as temporary views for SQL users."""
        names = [n for n in (table_names or TABLE_ORDER) if self.store.exists(n)]
        for name in names:
            self.store.read(name).createOrReplaceTempView(name)
        return names

    def quality_report(self, table_names=None) -> DataFrame:
        names = list(table_names) if table_names is not None else TABLE_ORDER
        needed = set(names)
        if "stg_orders" in needed:
            needed |= {"stg_customers", "stg_products"}
        tables = {n: self.table(n) for n in TABLE_ORDER if n in needed}
        return quality.quality_report(tables, names)

    def refresh(self, tables=None) -> DataFrame:
        """Rebuild the named tables (all by default) in order, then check them.

        Returns the graded report of the rebuilt tables' declared checks.
        Failing checks are reported, not raised.  The report is computed
        from the stored tables, after publication.
        """
        wanted = TABLE_ORDER if tables is None else list(tables)
        unknown = set(wanted) - set(TABLE_ORDER)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        for name in TABLE_ORDER:
            if name in wanted:
                self.publish(name)
        return self.quality_report(wanted)


def refresh(
    spark: SparkSession, source_dir: str, root: str, tables=None, loaded_at=None
) -> DataFrame:
    """Rebuild all or the named tables under `root`; return their check report."""
    return Warehouse(spark, source_dir, root, loaded_at).refresh(tables)


def full_refresh(spark: SparkSession, source_dir: str, root: str, loaded_at=None) -> DataFrame:
    """Rebuild all nine tables under `root` and return the 30-check report."""
    return Warehouse(spark, source_dir, root, loaded_at).refresh()


def selective_refresh(
    spark: SparkSession, source_dir: str, root: str, tables, loaded_at=None
) -> DataFrame:
    """Rebuild only `tables` under `root`; report the checks of those tables."""
    return Warehouse(spark, source_dir, root, loaded_at).refresh(tables)


# Reference SQL of the full refresh's report: the 30 checks over the tables
# a refresh builds from the raw exports.
FULL_REFRESH_SQL = quality.QUALITY_REPORT_SQL
