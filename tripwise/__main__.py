"""Run one job from the command line.

    python -m tripwise list
    python -m tripwise run JOB DATA_FOLDER [--out PATH] [--format parquet|csv] [--show N]

``run`` prints the first rows (``--show``) or writes the whole result to
``--out``. Spark settings come from the usual ``spark-submit`` options or
``SPARK_*`` configuration; a plain ``python -m tripwise`` starts a local
session.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tripwise import jobs
from tripwise.plans import (breaks, business, comparison, distance, fleet, loading, models, network, operations, quality,
                            temporal, zones)
from tripwise.streaming import jobs as streams

_PLAN_MODULES = (distance, temporal, zones, business, quality, loading, network, models, operations, comparison, fleet,
                 breaks, streams)


def describe(name: str, fn) -> str:
    """First line of the job's docstring, or of the analysis it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        base = name.removesuffix("_table")
        for module in _PLAN_MODULES:
            if hasattr(module, base):
                doc = inspect.getdoc(getattr(module, base))
                break
    return " ".join((doc or "").split("\n\n")[0].split())


def available_jobs() -> dict:
    """Every job of ``tripwise.jobs`` by name."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    """List the jobs, or run one and show or write its result."""
    parser = argparse.ArgumentParser(prog="tripwise")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.cmd == "list":
        for name, fn in sorted(found.items()):
            print(f"{name:28s} {describe(name, fn)}")
        return
    spark = SparkSession.builder.appName(f"tripwise-{args.job}").getOrCreate()
    df = found[args.job](spark, args.data)
    if args.out:
        df.write.mode("errorifexists").option("header", True).format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
