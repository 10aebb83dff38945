"""Command line: run one named job over a folder of stored tables.

    spark-submit --py-files kindred.zip -m kindred JOB TABLES_DIR OUTPUT_DIR
    python -m kindred --list

The job's result is written to OUTPUT_DIR as Parquet; OUTPUT_DIR must not
exist yet.  Jobs that keep tables of their own (streams, archives, rejects)
put them under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from .plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="kindred", description="Run a kindred job over stored tables.")
    ap.add_argument("job", nargs="?", help="job name (see --list)")
    ap.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    ap.add_argument("output_dir", nargs="?", help="where to write the result")
    ap.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:30s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables_dir or not args.output_dir:
        ap.error("give a known job, a tables folder and an output folder")

    from pyspark.sql import SparkSession

    from .settings import configure

    spark = configure(SparkSession.builder.appName(f"kindred-{args.job}").getOrCreate())
    JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
