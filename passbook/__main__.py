"""Command line: run an analysis over a folder of landed statement tables.

    python -m passbook console --data DIR [--top-n 10] [--account ID]
    python -m passbook report  --data DIR --out DIR
    python -m passbook run NAME --data DIR [--out DIR]

``console`` prints each account's headline figures, top merchants and
outlier count; ``report`` writes the report tables; ``run`` writes any
analysis of :mod:`passbook.plans.jobs` (or prints it without ``--out``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _session() -> SparkSession:
    # a batch tool: no web UI server
    return (SparkSession.builder.appName("passbook")
            .config("spark.ui.enabled", "false")
            .config("spark.sql.adaptive.enabled", "true").getOrCreate())


def _print(df) -> None:
    """All rows, tab-separated, fetched one partition at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("" if v is None else str(v) for v in row))


def main(argv: list[str] | None = None) -> int:
    from passbook.plans import jobs
    from passbook.streaming import jobs as streaming_jobs

    parser = argparse.ArgumentParser(prog="passbook", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    console = sub.add_parser("console", help="headline figures per account")
    console.add_argument("--data", required=True)
    console.add_argument("--top-n", type=int, default=10)
    console.add_argument("--account", type=int)
    report = sub.add_parser("report", help="write the report tables")
    report.add_argument("--data", required=True)
    report.add_argument("--out", required=True)
    run = sub.add_parser("run", help="run one analysis by name")
    run.add_argument("name")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "console":
        df = jobs.console_analysis(spark, args.data, top_n=args.top_n)
        if args.account is not None:
            df = df.where(F.col("account_id") == args.account)
        _print(df.orderBy("account_id", "section", F.col("rank").asc_nulls_first(), "name"))
    elif args.command == "report":
        jobs.report_tables(spark, args.data, out=args.out)
        print(f"report tables written under {args.out}")
    else:
        fn = getattr(jobs, args.name, None) or getattr(streaming_jobs, args.name, None)
        if fn is None or args.name.startswith("_"):
            print(f"unknown analysis: {args.name}", file=sys.stderr)
            return 2
        df = fn(spark, args.data)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            _print(df)
    return 0


if __name__ == "__main__":
    sys.exit(main())
