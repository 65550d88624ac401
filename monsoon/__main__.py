"""Command line: run one report over a folder of tables and show or save it.

    python -m monsoon district_monthly_report /data/weather --show 20
    python -m monsoon seasonal_evapotranspiration /data/weather --parquet /shared/out/seasonal
    python -m monsoon --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from monsoon import jobs


def reports() -> dict:
    """Every runnable report of :mod:`monsoon.jobs` by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="monsoon", description="Run a weather report with Spark.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding weather_obs, locations, ... as Parquet")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--parquet", help="also write the report to this new Parquet folder")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report not in available or not args.tables:
        parser.error(f"unknown report {args.report!r} or missing table folder")
    spark = SparkSession.builder.appName(f"monsoon-{args.report}").getOrCreate()
    report = available[args.report](spark, args.tables)
    if args.parquet:
        report.write.mode("errorifexists").parquet(args.parquet)
    report.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
