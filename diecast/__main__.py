"""Command line: run one report, or all of them, over a folder of tables.

    python -m diecast list
    python -m diecast report receipts_by_office_city --tables DIR [--out DIR]
    python -m diecast run-all --tables DIR --out DIR [--as-of 2025-01-31]
    python -m diecast check --tables DIR

``--tables`` holds one ``<table>.parquet`` entry per table. Without
``--out`` a report's rows are printed; with it they are written as Parquet.
The session takes its master and settings from ``spark-submit`` or the
environment, plus the recommended settings of :mod:`diecast.session`.
Output that is already there is replaced once the new rows are complete, and
kept beside it as ``_<name>-before-<id>``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from diecast import plans
from diecast.plans.batch import run_all_reports
from diecast.session import build_session
from diecast.sources.output import replace_table
from diecast.sources.tables import load_tables

EXTRA_REPORTS = {
    "orders_by_month_in_year": plans.orders_by_month_in_year,
    "office_city_summary": plans.office_city_summary,
    "sales_by_product_line": plans.sales_by_product_line,
    "late_shipments": plans.late_shipments,
    "top_paying_customers": plans.top_paying_customers,
    "validate_sales_tables": plans.validate_sales_tables,
    "orphan_references": plans.orphan_references,
    "customer_balance": plans.customer_balance,
    "receivables_aging": plans.receivables_aging,
    "rep_chain": plans.rep_chain,
    "products_bought_together": plans.products_bought_together,
    "demand_forecast": plans.demand_forecast,
    "sales_facts": plans.sales_facts,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="diecast", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    one = sub.add_parser("report", help="run one report with default parameters")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out")
    every = sub.add_parser("run-all", help="write all standing reports")
    every.add_argument("--tables", required=True)
    every.add_argument("--out", required=True)
    every.add_argument("--as-of", type=dt.date.fromisoformat)
    check = sub.add_parser("check", help="table health and orphaned references")
    check.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    everything = {**plans.REPORTS, **EXTRA_REPORTS}
    if args.command == "list":
        for name, report in everything.items():
            print(f"{name}: {(report.__doc__ or '').strip().splitlines()[0]}")
        return 0

    spark = build_session()
    tables = load_tables(spark, args.tables)
    if args.command == "report":
        df = everything[args.name](tables)
        if args.out:
            replace_table(df, args.out)
        else:
            print(*df.columns, sep="\t")
            for row in df.toLocalIterator():  # one partition at a time, all rows
                print(*row, sep="\t")
    elif args.command == "run-all":
        run_all_reports(tables, args.out, as_of=args.as_of).show(n=100, truncate=False)
    elif args.command == "check":
        plans.validate_sales_tables(tables).show(truncate=False)
        plans.orphan_references(tables).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
