"""Run a named job over a data folder and write its result as Parquet.

    python -m labelscope <job> --data <folder> --out <path> [--master local[8]] [--overwrite]
    python -m labelscope --list
"""

from __future__ import annotations

import argparse
import sys

from labelscope.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    table = jobs()
    parser = argparse.ArgumentParser(prog="labelscope", description="Run a labelscope job on Spark.")
    parser.add_argument("job", nargs="?", choices=sorted(table), help="job to run")
    parser.add_argument("--data", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="where to write the result as Parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not args.data or not args.out:
        parser.error("--data and --out are required to run a job")

    from labelscope.operators.joins import release_small
    from labelscope.session import build_session, remove_fresh_folders
    from labelscope.sources.files import parquet_sink

    spark = build_session(app_name=f"labelscope-{args.job}", master=args.master)
    try:
        parquet_sink(table[args.job](spark, args.data), args.out, mode="overwrite" if args.overwrite else "errorifexists")
    finally:
        release_small()
        remove_fresh_folders(spark)
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
