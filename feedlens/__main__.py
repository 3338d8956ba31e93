"""Run one job from the command line.

    python -m feedlens JOB DATA_FOLDER [--as-of DATE] [--cohort-date DATE]
                       [--table NAME --location FOLDER] [--out FOLDER] [--show N]

JOB is any function of `feedlens.runs` (for example segment_summary,
weekly_user_flow, daily_segment_load).  The result is written as Parquet to
--out when given, else its first rows are printed.  Jobs that load a table take
its name and location; a table given a location keeps all days that earlier
runs loaded there.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from feedlens import runs

PARAMETERS = ("as_of", "cohort_date", "first", "last", "k", "n", "table", "location")


def jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(runs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == runs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    }


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="feedlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--cohort-date", dest="cohort_date")
    parser.add_argument("--first")
    parser.add_argument("--last")
    parser.add_argument("--k", type=int)
    parser.add_argument("--n", type=int)
    parser.add_argument("--table", help="table to load")
    parser.add_argument("--location", help="folder that holds the table's data")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    params = {p: getattr(args, p) for p in PARAMETERS if getattr(args, p) is not None}
    unknown = sorted(set(params) - set(accepted))
    if unknown:
        parser.error(f"{args.job} takes no {', '.join('--' + u.replace('_', '-') for u in unknown)}")
    spark = SparkSession.builder.appName(f"feedlens-{args.job}").getOrCreate()
    result = fn(spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
