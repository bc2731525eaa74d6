"""Command line: ``python -m adtally run --landed DIR --warehouse DIR [--as-of DAY] [--start DAY --end DAY]``.

Runs one scheduled load (or a backfill when --start/--end are given) of the landed responses in
DIR into the warehouse, prints the status of every (report, app) pair, and exits with status 1
when some requests were answered with error payloads (everything else is still loaded).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from adtally.plans.runs import RunFailed, run_load
from adtally.plans.tables import Warehouse
from adtally.session import build_session, path_exists
from adtally.sources.landed import scan_table
from adtally.specs import REPORT_NAMES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adtally")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("run", help="resume every report and app from the ledger and load its window")
    run.add_argument("--landed", required=True, help="folder holding the landed tables")
    run.add_argument("--warehouse", required=True, help="root folder of the fact tables and ledger")
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.datetime.now(dt.timezone.utc).date())
    run.add_argument("--start", type=dt.date.fromisoformat, help="backfill start day (replaces the ledger)")
    run.add_argument("--end", type=dt.date.fromisoformat, help="backfill end day (replaces as-of minus two)")
    run.add_argument("--reports", default=",".join(REPORT_NAMES), help="comma-separated report names")
    run.add_argument("--master", help="Spark master; default from the environment")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    warehouse = Warehouse(spark, args.warehouse.rstrip("/"))
    if not path_exists(spark, warehouse.ledger_path):
        warehouse.seed_ledger(scan_table(spark, args.landed, "load_ledger"))
    try:
        result = run_load(spark, args.landed, args.as_of, start_override=args.start, end_override=args.end,
                          reports=tuple(args.reports.split(",")), warehouse=warehouse)
        result.status.orderBy("report_name", "appKey").show(1000, truncate=False)
        return 0
    except RunFailed as failure:
        failure.status.orderBy("report_name", "appKey").show(1000, truncate=False)
        print(str(failure), file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
