"""Command line for scheduled runs.

    python -m ordermart refresh --sources <exports folder> \\
        --root <warehouse folder> [--tables t1,t2] [--fail-on-error]
    python -m ordermart feed --sources <exports folder> --root <feed folder>

or on a cluster, with the package shipped as a zip:

    spark-submit --py-files ordermart.zip ordermart/__main__.py refresh ...

`refresh` rebuilds the tables (all nine by default) and prints the check
report; `--fail-on-error` exits non-zero when an error-severity check fails,
for schedulers that should stop downstream work.  `feed` folds the orders
delivered since the last run into the daily sales summary kept under
`--root`, resuming from its checkpoint, and prints the number of summary rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv=None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild tables and grade them")
    refresh.add_argument("--sources", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--tables", default=None, help="comma-separated table names")
    refresh.add_argument("--fail-on-error", action="store_true")
    feed = sub.add_parser("feed", help="fold newly delivered feed orders into the daily summary")
    feed.add_argument("--sources", required=True)
    feed.add_argument("--root", required=True)
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName(f"ordermart-{args.command}").getOrCreate()
    if args.command == "refresh":
        from ordermart.plans.refresh import Warehouse

        tables = args.tables.split(",") if args.tables else None
        report = Warehouse(spark, args.sources, args.root).refresh(tables).collect()
        for row in report:
            print(
                f"{row.table_name}\t{row.column_name}\t{row.check_name}\t"
                f"{row.severity}\t{row.failures}\t{row.status}"
            )
        failed = [r for r in report if r.status == "fail"]
        return 1 if args.fail_on_error and failed else 0
    from ordermart.streaming.jobs import stream_daily_sales

    rows = stream_daily_sales(spark, args.sources, args.root).count()
    print(f"daily_sales rows\t{rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
