"""Command line: ``python -m shopmetrics <job> <raw_dir> [--target DIR] [--show N] [--out DIR]``.

Runs one job on the raw exports in ``raw_dir`` with a local Spark session (or
the session ``spark-submit`` provides) and prints its result. ``--out`` writes
the result as Parquet instead. ``--target`` names the folder that a writing job
keeps its tables in, so that the next run goes on from there. ``python -m shopmetrics list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shopmetrics import jobs
from shopmetrics.session import RECOMMENDED_CONF, local_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopmetrics", description=__doc__)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("raw_dir", nargs="?", help="folder holding the raw exports, as .parquet or .csv")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--target", help="folder where the job keeps its tables (default: a new one per run)")
    parser.add_argument("--run-id", help="name of the run; a stopped run given the same name goes on")
    parser.add_argument("--local", action="store_true", help="start a local session instead of using spark-submit's")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.raw_dir:
        parser.error(f"unknown job {args.job!r} or missing raw_dir; try 'list'")
    options = {k: v for k, v in {"target": args.target, "run_id": args.run_id}.items() if v}
    if not options.keys() <= inspect.signature(getattr(jobs, args.job)).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(options)}")
    if args.local:
        spark = local_session()
    else:
        builder = SparkSession.builder.appName(f"shopmetrics-{args.job}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.raw_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
