"""Run one job from the command line.

    python -m cyclekit plans.trips.daily_trip_counts /data/bikes --show 20

The session comes from ``SparkSession.builder.getOrCreate()``, so master and
settings come from the environment (spark-defaults, PYSPARK_SUBMIT_ARGS).

The job is named by its module path inside the package and called with the
session and the folder of raw tables.  Its result is shown (``--show``),
written as parquet (``--out``), or just counted.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession


def resolve(name: str):
    """The job function ``cyclekit.<module path>.<function>`` named by ``name``."""
    module_name, _, function = name.rpartition(".")
    if not module_name:
        raise SystemExit("name a job as <module path>.<function>, e.g. plans.trips.daily_trip_counts")
    module = importlib.import_module(f"cyclekit.{module_name}")
    job = getattr(module, function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in cyclekit.{module_name}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cyclekit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path and function, e.g. plans.trips.daily_trip_counts")
    parser.add_argument("base_dir", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--out", help="write the result as parquet to this path")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"cyclekit {args.job}").getOrCreate()
    result = job(spark, args.base_dir)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
