"""Run one job from the command line and write its result.

    python -m taskgrid overdue_queue --tables /data/tracker --out /reports/overdue --as-of 2025-03-17
    spark-submit --master yarn -m taskgrid ...   (or a small launcher calling main())

The result is written as Parquet (or CSV with --format csv) to --out; with
--show the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from taskgrid import jobs
from taskgrid.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="taskgrid", description="Run a task-table job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--as-of", help="reporting day, YYYY-MM-DD")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else build_session_from_submit()
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    result = fn(spark, args.tables, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)
    elif args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.format(args.format).save(args.out)
    else:
        parser.error("give --out or --show")


def build_session_from_submit():
    """The session spark-submit configured, plus the settings the jobs rely on."""
    from pyspark.sql import SparkSession

    from taskgrid.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName("taskgrid")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    main()
