"""Command line: run one job over a folder of raw tables and store or show its result.

    python -m shopmarts <job> <source_dir> [--output PATH] [--show N] [--master URL]

Without --output the first rows are printed (20 by default).
"""

from __future__ import annotations

import argparse
import inspect

from shopmarts import jobs
from shopmarts.session import build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name != "models")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopmarts", description="Run a shopmarts job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("source_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"shopmarts-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
