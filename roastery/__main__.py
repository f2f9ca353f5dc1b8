"""Command line: run a report or a job over a folder of raw tables.

    python -m roastery list
    python -m roastery run revenue_by_store_month --raw s3a://bucket/raw --out s3a://bucket/out
    python -m roastery run full_refresh --raw /data/raw --show 20
    python -m roastery catch-up --raw /data/landing --format csv --warehouse s3a://bucket/warehouse
    python -m roastery catch-up --raw jdbc:postgresql://host/shop --format database --warehouse /data/warehouse

Run it with ``python -m roastery`` or ``spark-submit roastery/__main__.py``;
the session's own configuration (master, checkpoint folder) is used as given.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from pathlib import Path

from roastery import reports
from roastery.functions.times import as_datetime
from roastery.plans import runs
from roastery.plans.catch_up import catch_up
from roastery.plans.layout import Warehouse
from roastery.sources.raw import RawTables


def runnable() -> dict:
    """Every report or job of (spark, root) returning a DataFrame."""
    out = {}
    for module in (reports, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            required = [p for p, v in sig.parameters.items() if v.default is inspect.Parameter.empty]
            if required == ["spark", "root"] and sig.return_annotation in ("DataFrame",):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roastery", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--raw", required=True, help="folder holding the raw tables")
    run.add_argument("--out", help="write the result here (Parquet, replaced)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    keep = sub.add_parser("catch-up", help="bring a named warehouse up to date with the raw tables")
    keep.add_argument("--raw", required=True, help="folder holding the raw tables, or JDBC address of the database")
    keep.add_argument("--format", choices=("parquet", "csv", "database"), default="parquet")
    keep.add_argument("--options", help="JSON file with connection properties, such as user, password and driver")
    keep.add_argument("--warehouse", required=True, help="folder of the warehouse, found again by later runs")
    keep.add_argument("--until", help="take only rows landed before this UTC time")
    args = parser.parse_args(argv)

    table = runnable()
    if args.command == "list":
        for name, fn in sorted(table.items()):
            summary = (fn.__doc__ or "").strip().splitlines() or [""]
            print(f"{name:32s} {summary[0]}")
        return 0
    if args.command == "catch-up":
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName("roastery-catch-up").getOrCreate()
        properties = json.loads(Path(args.options).read_text()) if args.options else None
        raw = RawTables(spark, args.raw, args.format, properties)
        until = as_datetime(args.until) if args.until else None
        new = catch_up(spark, Warehouse(args.warehouse), {name: raw[name] for name in runs.TABLES}, until)
        print("The warehouse is up to date." if new else "Nothing new.")
        return 0
    if args.name not in table:
        parser.error(f"unknown report or job: {args.name}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roastery-{args.name}").getOrCreate()
    result = table[args.name](spark, args.raw)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
