"""Command line: run a named query or the warehouse refresh.

    python -m strata query revenue_by_category --source /data/delivery
    python -m strata refresh --source /data/csv_delivery --warehouse /shared/warehouse
    python -m strata list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from strata.plans import jobs, queries
from strata.session import build_session
from strata.sources.warehouse import Warehouse


def named_queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
            and not name.startswith("_") and name != "star_schema"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a named query over Parquet extracts and print it")
    q.add_argument("name")
    q.add_argument("--source", required=True)
    q.add_argument("--output", help="write the result as Parquet here instead of printing")
    q.add_argument("--rows", type=int, default=50, help="rows to print")
    r = sub.add_parser("refresh", help="bronze ingest, silver rebuild, gold publish and KPIs")
    r.add_argument("--source", required=True, help="folder of the six CSV source files")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--as-of", type=dt.date.fromisoformat)
    sub.add_parser("list", help="list the named queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(named_queries())))
        return 0
    spark = build_session()
    if args.command == "query":
        df = named_queries()[args.name](spark, args.source)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.rows, truncate=False)
    else:
        jobs.warehouse_refresh(spark, args.source, Warehouse(spark, args.warehouse), args.as_of).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
