"""Run one job from the command line.

    python -m epiframe list
    python -m epiframe region_summary /data/tables --show 20
    python -m epiframe feed_quality_summary /data/tables --out /data/reports/feed_quality

Jobs are the functions ``job(spark, tables_dir)`` of the ``epiframe.plans``
modules. With ``--out`` the result is written as Parquet (overwriting);
with ``--show`` the first rows are printed. On a cluster, start it with
``spark-submit`` so the session picks up the cluster's settings.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from epiframe.plans import country, county, histories, loading, models, predictions, reports, streams

PLAN_MODULES = [country, county, histories, predictions, reports, models, loading, streams]


def available_jobs() -> dict:
    """Public functions of the plan modules that take (spark, tables_dir)."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m epiframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(f"{name:32s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = SparkSession.builder.appName(f"epiframe {args.job}").getOrCreate()
    df = jobs[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
