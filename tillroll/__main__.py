"""Run one report from the command line.

    python -m tillroll customer_summary /data/shop --show 20
    python -m tillroll retail_describe /data/shop --output /data/out/describe --format parquet
    python -m tillroll --list
    python -m tillroll order_sales_rank /data/shop --explain

Any report of ``tillroll.plans`` or ``tillroll.streaming.jobs`` that takes
``(spark, tables_dir)`` can be named.  Without ``--output`` the first rows are
printed; with it the whole result is written (replacing earlier output).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = [
    "tillroll.plans.orders", "tillroll.plans.customers", "tillroll.plans.products", "tillroll.plans.employees",
    "tillroll.plans.archive", "tillroll.plans.details", "tillroll.plans.retail", "tillroll.plans.events",
    "tillroll.plans.behaviour", "tillroll.streaming.jobs",
]


def available_reports() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and len(required) == 2:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run one tillroll report.")
    parser.add_argument("report", nargs="?", help="report name, e.g. customer_summary")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the report names and exit")
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the whole result to this path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="output format")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of rows")
    args = parser.parse_args(argv)

    reports = available_reports()
    if args.list:
        for name in sorted(reports):
            doc = (inspect.getdoc(reports[name]) or "").split("\n")[0]
            print(f"{name:45s} {doc}")
        return 0
    if not args.report or not args.tables_dir:
        parser.error("give a report name and a tables folder (or --list)")
    if args.report not in reports:
        parser.error(f"unknown report {args.report!r}; see --list")

    from tillroll.session import build_session
    from tillroll.sources import csv

    spark = build_session(args.master)
    df = reports[args.report](spark, args.tables_dir)
    if args.explain:
        df.explain("formatted")
        return 0
    if args.output:
        if args.format == "csv":
            csv.write_csv(df, args.output)
        else:
            df.write.mode("overwrite").parquet(args.output)
        print(f"wrote {args.report} to {args.output}")
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
