"""Run one job over a folder of tables from the command line.

    python -m ledgerlens JOB FOLDER [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is
written as Parquet to PATH (which must not exist yet). ``python -m
ledgerlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from ledgerlens.plans import enrich, entities, explore, extract, io, merge, reports, streams
from ledgerlens.session import build_session

MODULES = [reports, explore, entities, merge, enrich, extract, io, streams]


def jobs() -> dict[str, object]:
    """Public functions of the job modules that take (spark, folder) and return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "folder"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(master=args.master, app_name=f"ledgerlens-{args.job}")
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
