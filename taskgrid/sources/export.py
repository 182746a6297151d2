"""Report export as headed CSV file sets, and reading them back.

The options keep every value intact on a round trip: null is written as
``\\N`` and stays distinct from '' and padding (a text that reads ``\\N`` gets one
more backslash, which reading removes), all fields are quoted so
separators, quotes and line breaks inside text survive, leading and trailing
whitespace is kept, and timestamps carry microseconds and a UTC offset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskgrid.vocab import TASK_COLUMNS

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

READ_OPTIONS = dict(CSV_OPTIONS, multiLine="true", mode="FAILFAST")


def report_stem(name: str, as_of: dt.date) -> str:
    """File-set name of a report: ``<name>_<YYYY-MM-DD>``."""
    return f"{name}_{as_of.isoformat()}"


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name for f in df.schema])


def export_report(report: DataFrame, out_dir: str, name: str, as_of: dt.date, order_by: str | None = "position",
                  fmt: str = "csv", columns=TASK_COLUMNS) -> str:
    """Write a report as a headed file set named by report and day; returns its path.

    The files hold ``columns`` (the 13 task columns by default) with rows in
    ``order_by`` order: Spark range-partitions and sorts, so part files read
    in name order give the report order. Numbered lists are sorted already;
    with ``order_by`` None they are written as they are.
    """
    path = f"{out_dir.rstrip('/')}/{report_stem(name, as_of)}"
    df = report.orderBy(order_by) if order_by else report
    df = df.select(*columns)
    if fmt == "csv":
        marked = lambda c: F.when(c.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c)
        _texts(df, marked).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)
    return path


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read an exported report back with its declared schema."""
    if fmt == "csv":
        plain = lambda c: F.when(c.rlike(r"\A\\{2,}N\z"), F.substr(c, F.lit(2))).otherwise(c)
        return _texts(spark.read.schema(schema).options(**READ_OPTIONS).csv(path), plain)
    return spark.read.schema(schema).format(fmt).load(path)
