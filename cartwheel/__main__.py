"""Command line: run one job over a table folder.

    python -m cartwheel list
    python -m cartwheel monthly_revenue_report /data/shop [--show 20] [--out /data/out/report.parquet]
    python -m cartwheel monthly_revenue_report /data/shop --set from_date=2025-03-01 --set to_date=2025-03-31 --set seller_id=7
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartwheel import jobs
from cartwheel.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def parameter(text: str) -> tuple[str, str | int]:
    """``name=value``, whole numbers as such."""
    name, given, value = text.partition("=")
    if not given or not name.isidentifier():
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    return name, int(value) if value.isascii() and value.isdigit() else value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--out", default=None, help="also write the result to this Parquet path")
    parser.add_argument("--set", type=parameter, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    try:
        inspect.signature(getattr(jobs, args.job)).bind(None, args.data_dir, **dict(args.set))
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    spark = build_session(args.master, f"cartwheel-{args.job}")
    df = getattr(jobs, args.job)(spark, args.data_dir, **dict(args.set))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
