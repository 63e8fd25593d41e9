"""Command line: run one job over a folder of landed tables.

    python -m tasador JOB TABLES_DIR [--out FOLDER] [--show N] [--set NAME=TEXT ...]

``--set`` passes a text parameter to the job, such as the ``endpoint`` that
``live_extraction`` searches.

With ``--out`` the result is written as Parquet; otherwise the first
rows are printed.  When the result lists data checks and one of them
failed, the exit status is 1.  ``python -m tasador --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from tasador.plans.catalog import JOBS
from tasador.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Run one job from the command line."""
    parser = argparse.ArgumentParser(prog="tasador")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=TEXT")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("unknown job or missing tables folder")
    spark = build_session(f"tasador-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables_dir, **dict(given.split("=", 1) for given in args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    failed = "passed" in result.columns and not result.where("not passed").isEmpty()
    spark.stop()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
