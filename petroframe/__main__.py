"""Run one job and store its result.

    python -m petroframe <job> <data_dir> <output> [--format parquet|csv]
    python -m petroframe --list

The output folder must not exist yet; nothing is overwritten. Jobs that store tables
of their own, such as the BI export in date order, write them there as they are.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from petroframe.plans.catalog import JOBS
from petroframe.sources.csv import write_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m petroframe", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS), metavar="job")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    spark = SparkSession.builder.appName(f"petroframe-{args.job}").getOrCreate()
    job = JOBS[args.job]
    if "out" in inspect.signature(job).parameters:
        job(spark, args.data_dir, args.output)
        return 0
    result = job(spark, args.data_dir)
    if args.format == "csv":
        write_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
