"""Run one job over a landed folder from the command line.

    python -m faultline <job> <landed_folder> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
``python -m faultline --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from faultline import jobs
from faultline.session import local_session


def available_jobs() -> dict[str, object]:
    """Every public function of :mod:`faultline.jobs` taking (spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="faultline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name in sorted(known):
            print(f"{name:40s} {(known[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in known or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = local_session(f"faultline-{args.job}")
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
