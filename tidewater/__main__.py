"""Run one job from the command line.

    python -m tidewater <job> <folder> [--out PATH] [--show N] [--master local[8]]
    python -m tidewater --list

``folder`` holds the raw tables as ``<name>.parquet``.  With ``--out`` the
result is written as Parquet (replacing an earlier run there); otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from tidewater.plans.catalog import JOBS
from tidewater.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error("give a known job and a folder of tables")
    spark = build_session(f"tidewater-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
