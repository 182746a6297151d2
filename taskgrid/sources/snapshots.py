"""Typed task snapshots on storage, versioned and written atomically.

A snapshot folder holds ``data`` (the table, Parquet) and ``meta`` (one JSON
row: next unused id, highest applied seq, the arrival time up to which clicks
are applied, in microseconds, and similar bookkeeping). ``meta``
is written last and acts as the commit marker: a folder without it is an
unfinished write and is ignored by readers.

Versions live side by side as ``<root>/v<number>``; a new version never
overwrites the version it was computed from.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskgrid.sources.tables import check_task_constraints
from taskgrid.vocab import TASK_COLUMNS, TASK_SCHEMA

META_SCHEMA = T.StructType(
    [
        T.StructField("rows", T.LongType(), True),
        T.StructField("next_id", T.LongType(), True),
        T.StructField("max_seq", T.LongType(), True),
        T.StructField("note", T.StringType(), True),
        T.StructField("received_before", T.LongType(), True),
    ]
)


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written at its path yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{int(version):010d}"


def read_meta(spark: SparkSession, path: str) -> dict | None:
    """The commit record of a snapshot folder, or None when it is not committed."""
    try:
        rows = spark.read.schema(META_SCHEMA).json(f"{path}/meta/*.json").collect()
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None
    return rows[0].asDict() if rows else None


def is_committed(spark: SparkSession, path: str) -> bool:
    return read_meta(spark, path) is not None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The table of a committed snapshot, with the declared task schema."""
    return spark.read.schema(TASK_SCHEMA).parquet(f"{path}/data").select(*TASK_COLUMNS)


def write_snapshot(df: DataFrame, path: str, next_id: int | None = None, max_seq: int | None = None,
                   note: str | None = None, count: bool = True, extra: tuple[str, ...] = (),
                   received_before: int | None = None) -> DataFrame:
    """Write ``df`` as a committed snapshot at ``path`` and return it read back.

    Rewriting the same path (a rerun after a failure) replaces the data
    before the commit record, so a half-written folder is never read. With
    ``count`` the commit record also stores the row count. ``extra`` names
    further columns to store and return.
    """
    spark = df.sparkSession
    df = df.select(*TASK_COLUMNS, *extra)
    df.write.mode("overwrite").parquet(f"{path}/data")
    data = spark.read.schema(df.schema).parquet(f"{path}/data")
    rows = data.count() if count else None
    meta = spark.createDataFrame([(rows, next_id, max_seq, note, received_before)], META_SCHEMA)
    meta.coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    return data


def write_task_snapshot(df: DataFrame, path: str, next_id: int | None = None) -> DataFrame:
    """Create a snapshot only when ``path`` holds none, after checking key and title.

    A violation raises before anything is written. An existing snapshot is
    left untouched. Returns the snapshot at ``path`` read back.
    """
    spark = df.sparkSession
    check_task_constraints(df)
    if not is_committed(spark, path):
        write_snapshot(df, path, next_id=next_id)
    return read_snapshot(spark, path)


def latest_folder(spark: SparkSession, root: str, below: str | None = None) -> str | None:
    """The committed snapshot under ``root`` whose folder name sorts last (before ``below`` if given)."""
    name = F.regexp_extract("path", r"([^/]+)/meta/[^/]+$", 1)
    try:
        found = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/meta/*.json").select(name.alias("name"))
    except AnalysisException as e:
        if not is_missing(e):
            raise
        return None
    return found.where(F.lit(True) if below is None else F.col("name") < below).agg(F.max("name")).first()[0]


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest committed version number under ``root`` (below ``below`` if given)."""
    name = latest_folder(spark, root, None if below is None else version_path("", below).strip("/"))
    return None if name is None else int(name[1:])


def next_version_path(spark: SparkSession, root: str) -> str:
    """Folder for the version after the latest committed one under ``root``."""
    return version_path(root, (latest_version(spark, root) or 0) + 1)


def max_value(df: DataFrame, column: str) -> int | None:
    """The largest value of a column (one aggregation), or None for an empty table."""
    return df.agg(F.max(column).alias("m")).first()["m"]
