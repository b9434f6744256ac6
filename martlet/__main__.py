"""Run one job from the command line.

    python -m martlet list
    python -m martlet segment_kpis /data/campaign
    python -m martlet segment_kpis /data/campaign --master 'local[8]'
    python -m martlet nightly_mart_run /data/campaign --show 20
    python -m martlet dedupe_raw_contacts /data/campaign --out /data/out/contacts_dedup

Without ``--out`` the first rows are shown; with it the result is written
as Parquet to a new folder (the path must not exist yet).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from martlet.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the chosen job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m martlet", description="Run a campaign analytics job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--warehouse", help="folder of stored tables, logs and reports, kept from run to run")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit, e.g. local[8]")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.job == "list":
        for name, job in jobs.items():
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; try 'list'")
    if not args.tables:
        parser.error("give the folder holding the tables")

    builder = SparkSession.builder.appName(f"martlet-{args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.warehouse:
        spark.conf.set("spark.martlet.warehouse", args.warehouse)
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
