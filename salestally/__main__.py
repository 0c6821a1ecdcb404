"""Command line: run a daily job over a folder of tables.

    python -m salestally daily-refresh --tables /data/sales \\
        --run-date 2025-06-01 --warehouse hdfs:///warehouse/sales_aggregated \\
        --store-state hdfs:///state/store_totals

(or the same arguments after ``spark-submit salestally/__main__.py``).

The session's checkpoint folder (spark.checkpoint.dir) must be shared by
all executors; run folders for staging and exports are made under it.
"""

from __future__ import annotations

import argparse

from salestally.plans import daily
from salestally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salestally")
    jobs = parser.add_subparsers(dest="job", required=True)
    refresh = jobs.add_parser("daily-refresh", help="refresh the warehouse for one run date")
    refresh.add_argument("--run-date", help="ISO date; today in UTC when left out")
    backfill = jobs.add_parser("backfill", help="daily refreshes for a range of run dates")
    backfill.add_argument("--first-date", required=True)
    backfill.add_argument("--last-date", required=True)
    for job in (refresh, backfill):
        job.add_argument("--tables", required=True, help="folder of the Parquet input tables")
        job.add_argument("--warehouse", required=True, help="folder of the warehouse table")
        job.add_argument("--master", help="Spark master, when not given by spark-submit")
    refresh.add_argument("--store-state", help="folder of kept store totals (read each file once)")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "daily-refresh":
        table = daily.daily_refresh(spark, args.tables, args.run_date,
                                    warehouse_dir=args.warehouse, store_state_dir=args.store_state)
    else:
        table = daily.backfill_refresh(spark, args.tables, args.first_date, args.last_date,
                                       warehouse_dir=args.warehouse)
    print(f"warehouse table has {table.count()} products")


if __name__ == "__main__":
    main()
