"""Run one job from the command line, for example under ``spark-submit``.

    python -m vaxatlas strong_greatest /data/health
    python -m vaxatlas county_report /data/health --arg fips=06001 --export /exports/county
    python -m vaxatlas --list

The job's rows are shown (``--rows`` of them), or written as CSV with
``--export`` (a folder that does not exist yet).  The session comes from
``SparkSession.builder``, so master, memory and ``spark.checkpoint.dir`` are
set the usual way (``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import datetime
import inspect

from pyspark.sql import SparkSession

from vaxatlas.plans import jobs
from vaxatlas.sources.export import export_csv


def available_jobs() -> dict[str, object]:
    """Public job functions: those taking (spark, folder) first."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"] and fn.__annotations__.get("return") == "DataFrame":
            found[name] = fn
    return found


def job_arguments(fn, pairs: list[str]) -> dict[str, object]:
    """``name=value`` pairs as keyword arguments, typed like each parameter's default."""
    params = inspect.signature(fn).parameters
    kwargs: dict[str, object] = {}
    for pair in pairs:
        name, value = pair.split("=", 1)
        if name not in params:
            raise SystemExit(f"{fn.__name__} takes no parameter {name!r}")
        default = params[name].default
        if isinstance(default, bool) or default is None or default is inspect.Parameter.empty:
            kwargs[name] = value
        elif isinstance(default, datetime.date):
            kwargs[name] = datetime.date.fromisoformat(value)
        else:
            kwargs[name] = type(default)(value)
    return kwargs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m vaxatlas", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--arg", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--export", help="write the rows as CSV into this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:24} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")

    job = registry[args.job]
    params = job_arguments(job, args.arg)
    spark = SparkSession.builder.appName(f"vaxatlas-{args.job}").getOrCreate()
    rows = job(spark, args.folder, **params)
    if args.export:
        export_csv(spark, rows, args.export)
        print(f"wrote {args.export}")
    else:
        rows.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
