"""Command line: run the jobs and reports of claimflow with spark-submit or ``python -m claimflow``.

Examples::

    python -m claimflow publish --data /data/eu3 --out /data/out/transactions --run-ts "2025-04-01 06:00:00"
    python -m claimflow publish-feed --data /data/eu3 --out /data/out/transactions
    python -m claimflow load --data /data/eu3 --store /data/store --log /data/batch_log
    python -m claimflow report contract_exposure --data /data/eu3 --out /data/reports/exposure

``--data`` is a folder with the tables as ``<name>.parquet``.  Reports are
written as Parquet when ``--out`` is given, else shown on the console.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from claimflow import session
from claimflow.plans import batches, checks, jobs, publish, reports, transform
from claimflow.sources import sinks, tables

REPORT_MODULES = (reports, checks, batches, transform, publish)


def _spark() -> SparkSession:
    return session.configure(SparkSession.builder.appName("claimflow")).getOrCreate()


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("publish", help="claims and contracts to published transactions (JSON lines)")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--run-ts")

    p = sub.add_parser("publish-feed", help="text feeds to published transactions (JSON lines)")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--run-ts")

    p = sub.add_parser("load", help="load pending claim batches into the transaction store")
    p.add_argument("--data", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--log", required=True)
    p.add_argument("--run-ts")

    p = sub.add_parser("report", help="run a report or check by name")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out")

    args = parser.parse_args(argv)
    spark = _spark()
    if args.command == "publish":
        result = jobs.run_claims_job(spark, tables.table_path(args.data, "claims"), tables.table_path(args.data, "contracts"),
                                     args.run_ts, args.out, args.quarantine)
        if result.failed:
            print(f"not published: {result.reason}", file=sys.stderr)
            return 1
        print(f"published {result.transactions.count()} transactions to {args.out}")
    elif args.command == "publish-feed":
        result = jobs.run_feed_job(spark, batches.common.contract_feed(spark, args.data),
                                   batches.common.claim_feed(spark, args.data), args.run_ts, args.out, args.quarantine)
        if result.failed:
            print(f"not published: {result.reason}", file=sys.stderr)
            return 1
        print(f"published {result.transactions.count()} transactions to {args.out}")
    elif args.command == "load":
        appended = batches.load_claim_batches(spark, args.data, args.run_ts, store_root=args.store, log_root=args.log)
        print(f"appended {appended.count()} transactions to {args.store}")
    else:
        df = _report(args.name)(spark, args.data)
        if args.out:
            sinks.write_parquet(df, args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
