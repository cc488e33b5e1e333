"""Command line: run one job over a table folder.

    python -m authtrail list
    python -m authtrail run registry_backfill /data/capture --show 20
    python -m authtrail run ledger_backfill /data/capture --out /data/out/ledger
    python -m authtrail report accounts /data/audit
    python -m authtrail takeover /data/old_registry /data/audit

``--out`` writes the result as Parquet to a new path. Job outputs that must be
stored (snapshots, ledger, rejects, bookmarks) go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from authtrail.plans import bookmarks, failures, logins, reviews, runs, triage
from authtrail.streaming import jobs as streams


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes (spark, table folder), by name."""
    found = {}
    for module in (logins, failures, bookmarks, runs, reviews, triage, streams):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="authtrail", description="Login-audit jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a table folder")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the capture and catalog tables")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--store", help="folder that keeps the state of track_logins and track_failures between runs")
    report = sub.add_parser("report", help="report on the tables that runs with --store keep")
    report.add_argument("name", choices=reviews.STORED_REPORTS)
    report.add_argument("store", help="folder given to the runs as --store")
    report.add_argument("--login", default="", help="login name to look up")
    report.add_argument("--show", type=int, default=20, help="rows to print")
    takeover = sub.add_parser("takeover", help="start a new store from an older registry, before its first run")
    takeover.add_argument("registry", help="Parquet folder with the identity columns, registered and updated")
    takeover.add_argument("store", help="folder to give to the runs as --store")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.command == "report":
        spark = SparkSession.builder.appName(f"authtrail {args.name}").getOrCreate()
        reviews.stored_report(runs.TrackerStores(spark, args.store), args.name, args.login).show(args.show, truncate=80)
        return
    if args.command == "takeover":
        spark = SparkSession.builder.appName("authtrail takeover").getOrCreate()
        print(runs.take_over_registry(spark.read.parquet(args.registry), runs.TrackerStores(spark, args.store)).count(), "identities taken over")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'authtrail list'")
    if args.store and args.job not in ("track_logins", "track_failures"):
        parser.error(f"{args.job} keeps no state, so --store does not apply")
    spark = SparkSession.builder.appName(f"authtrail {args.job}").getOrCreate()
    result = available[args.job](spark, args.tables, **({"store": args.store} if args.store else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
