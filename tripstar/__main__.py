"""Command line: run a folder load or write a report.

    python -m tripstar load --landing PATH --facts PATH --ledger PATH --error-log PATH
    python -m tripstar report NAME --tables DIR --out PATH

The session comes from the environment ``spark-submit`` provides; set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripstar.plans import delivery_reports, demand_reports, fact_reports, ledger_reports, trip_checks, trip_reports
from tripstar.plans.loads import Warehouse, load_files, load_folder
from tripstar.sources.tables import read_trips_keyed

REPORT_MODULES = (fact_reports, trip_reports, trip_checks, ledger_reports, delivery_reports, demand_reports)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no report named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripstar")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load every landing file not yet loaded")
    load.add_argument("--landing", required=True, help="Parquet trip files with a source_file column")
    load.add_argument("--facts", required=True)
    load.add_argument("--ledger", required=True)
    load.add_argument("--error-log", required=True)
    load.add_argument("--as-delivered", action="store_true", help="the landing path is a folder of files that don't hold their own names")
    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("name")
    report.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tripstar-{args.command}").getOrCreate()
    if args.command == "load" and args.as_delivered:
        rows = load_folder(spark, args.landing, Warehouse(args.facts, args.ledger, args.error_log))
        for row in rows.groupBy("BatchNo").count().orderBy("BatchNo").collect():
            print(f"batch {row.BatchNo}\tgood {row['count']}")
    elif args.command == "load":
        result = load_files(spark, read_trips_keyed(spark, args.landing), Warehouse(args.facts, args.ledger, args.error_log))
        for row in result.counts.orderBy("FileName").collect():
            print(f"{row.FileName}\tbatch {row.BatchId}\tgood {row.good}\tbad {row.bad}")
    else:
        find_report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
