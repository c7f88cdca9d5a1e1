"""Run one job from the command line.

    python -m shopmetrics <job> <data_dir> [--output PATH] [--format parquet|json|csv] [--show N]
                          [--as-of YYYY-MM-DD|today]

``<job>`` is a function of ``shopmetrics.jobs`` (e.g. ``monthly_churn``);
``<data_dir>`` holds the input tables.  With ``--output`` the result is
written there, as a new folder; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from shopmetrics import jobs
from shopmetrics.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and name not in {"read_export", "load_valid_visits", "load_star",
                                                                "read_fetches", "decoded_products"}:
            names.append(name)
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shopmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--as-of", help="reporting date (YYYY-MM-DD, or today) of a job that has one",
                        type=lambda day: dt.date.today() if day == "today" else dt.date.fromisoformat(day))
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    dated = {"as_of": args.as_of} if args.as_of else {}
    if dated and "as_of" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} has no reporting date")
    spark = build_session()
    df = job(spark, args.data_dir, **dated)
    if args.output:
        writer = df.write
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
