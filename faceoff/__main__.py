"""Run one job from the command line and write its result as Parquet.

    python -m faceoff team_season_features /data/tables /data/out/features
    python -m faceoff games_for_team /data/tables /data/out/bos --set team=BOS
    python -m faceoff load_landing_folder /data/landing /data/out/report --set store_dir=/data/store
    python -m faceoff --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from faceoff import jobs
from faceoff.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faceoff", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=TEXT", help="a text parameter of the job; repeatable"
    )
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    job = getattr(jobs, args.job)
    given = dict(item.partition("=")[::2] for item in args.set)
    known = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(given) - set(known)):
        parser.error(f"{args.job} has no parameter {', '.join(unknown)}; it has: {', '.join(known) or 'none'}")
    spark = build_session(f"faceoff-{args.job}", master=args.master)
    job(spark, args.tables_dir, **given).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
