"""Run one job from the command line.

    python -m aerolake <job> <landing_dir> [--warehouse DIR] [--output DIR] [--show N] [--master URL]

The job's result is written as Parquet to ``--output`` when given, otherwise
its first rows are shown. ``python -m aerolake --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aerolake.plans import (
    enrich,
    evaluation,
    features,
    forecast,
    history,
    incremental,
    ingest,
    insights,
    loads,
    monitors,
    refreshed,
)
from aerolake.streaming import jobs as streams

MODULES = [ingest, loads, incremental, refreshed, enrich, history, insights, monitors, features, evaluation, forecast, streams]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark",
                                                                                                  "landing_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aerolake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("landing_dir", nargs="?")
    parser.add_argument("--warehouse")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.landing_dir:
        parser.error(f"unknown job {args.job!r} or missing landing folder; use --list")
    from aerolake.session import build_session

    spark = build_session(f"aerolake-{args.job}", args.master)
    fn = jobs[args.job]
    kwargs = {"warehouse": args.warehouse} if args.warehouse and "warehouse" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.landing_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
