"""Run one job from the command line and write its result.

    python -m repurchase <job> <data_dir> <output_path> [--cutoff DATE] [--scoring-date DATE]
        [--model FOLDER] [--format parquet|csv] [--master local[*]]

``data_dir`` holds the input tables (``purchase_log``, ``export_lines``,
``retrain_weeks``) as Parquet. The result is written to ``output_path``,
replacing earlier output. The job ``import_log`` makes the ``purchase_log`` table
from a folder of ``;``-separated files instead. ``python -m repurchase --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from repurchase.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m repurchase", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder of input Parquet tables")
    parser.add_argument("output_path", nargs="?", help="where to write the result")
    parser.add_argument("--cutoff", type=dt.date.fromisoformat, help="day that ends the training history")
    parser.add_argument("--scoring-date", type=dt.date.fromisoformat, help="day that predictions start from")
    parser.add_argument("--model", help="folder of a stored model to score with, as the prediction jobs write it")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None, help="Spark master; default: as configured")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.data_dir and args.output_path):
        parser.error("job, data_dir and output_path are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; use --list")
    options = {name: value for name in ("cutoff", "scoring_date", "model") if (value := getattr(args, name))}
    if unused := options.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unused))}")
    builder = SparkSession.builder.appName(f"repurchase-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **options)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("sep", ";").option("header", True).csv(args.output_path)
    else:
        writer.parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
