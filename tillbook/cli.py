"""Command-line runs: export and deliver for every store of a snapshot.

    python -m tillbook --snapshot /data/tills --out /exports --outcomes /logs/outcomes date 2025-06-14
    python -m tillbook --snapshot /data/tills sync --run-date 2025-06-14
    python -m tillbook --snapshot /data/tills reconcile --days 30
    python -m tillbook --snapshot /data/tills scheduled --run-date 2025-06-15

Each run prints one result line per store-day (backfills print each store's
report, tally first) and exits with status 1 when any store-day failed.
Uploads are sent only with ``--send``; without it every request is built and
recorded as not sent.  The Spark session comes from the environment
(``spark-submit`` settings); ``spark.checkpoint.dir`` must be set.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillbook.plans import delivery
from tillbook.settings import DEFAULT_BACKFILL_DAYS
from tillbook.sinks.http import dry_run, http_post


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tillbook", description="Export and deliver till sales.")
    p.add_argument("--snapshot", required=True, help="folder holding the till tables")
    p.add_argument("--out", help="export folder (default: a new folder under spark.checkpoint.dir)")
    p.add_argument("--outcomes", help="outcome log folder (default: a new folder)")
    p.add_argument("--send", action="store_true", help="post the files to the store endpoints")
    runs = p.add_subparsers(dest="run", required=True)
    d = runs.add_parser("date", help="export and deliver one given day")
    d.add_argument("day", type=date.fromisoformat)
    s = runs.add_parser("sync", help="export and deliver the run date")
    s.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    r = runs.add_parser("reconcile", help="re-export the days before the run date")
    r.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    r.add_argument("--days", type=int, default=DEFAULT_BACKFILL_DAYS)
    c = runs.add_parser("scheduled", help="nightly run by each store's schedule")
    c.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("tillbook").getOrCreate()
    transport = http_post if args.send else dry_run
    common = dict(out_dir=args.out, outcome_log=args.outcomes, transport=transport)
    reports = None
    if args.run == "date":
        result = delivery.run_date_export(spark, args.snapshot, args.day, "date", **common)
    elif args.run == "sync":
        result = delivery.run_date_export(spark, args.snapshot, args.run_date, "sync", **common)
    elif args.run == "reconcile":
        result, reports = delivery.run_reconcile(spark, args.snapshot, args.run_date, args.days, **common)
    else:
        result, _ = delivery.run_scheduled_export(spark, args.snapshot, args.run_date, **common)
    if reports is not None:
        for row in reports.orderBy("device_id").toLocalIterator():
            print(f"[{row['device_id']}]\n{row['report']}")
    else:
        lines = result.messages.orderBy("device_id", "business_date").select(
            "device_id", F.coalesce("message", F.lit("no result")).alias("message")
        )
        for row in lines.toLocalIterator():
            print(f"[{row['device_id']}] {row['message']}")
    return 1 if result.failed() else 0


if __name__ == "__main__":
    sys.exit(main())
