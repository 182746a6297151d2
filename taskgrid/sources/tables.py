"""Readers for the tracker's tables, always with their declared schema.

Parquet readers take the declared ``StructType`` so a file with a drifting
schema fails instead of silently changing types, and column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.session import table_path
from taskgrid.vocab import (
    CHANGE_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    SUBMISSION_SCHEMA,
    TASK_COLUMNS,
    TASK_SCHEMA,
)

SCHEMAS = {
    "tasks": TASK_SCHEMA,
    "task_changes": CHANGE_SCHEMA,
    "task_submissions": SUBMISSION_SCHEMA,
    "task_records": RECORD_SCHEMA,
    "worklist_requests": REQUEST_SCHEMA,
}


class TaskTableError(ValueError):
    """A task table breaks its key or non-null title constraint."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_tasks(spark: SparkSession, source: str, fmt: str = "parquet", validate: bool = False) -> DataFrame:
    """The task table from a file path (parquet, orc or json) or a catalog table name.

    With ``validate`` the key and the non-null title are checked first and a
    violation raises :class:`TaskTableError`.
    """
    if fmt == "table":
        df = spark.table(source).select(*[F.col(f.name).cast(f.dataType) for f in TASK_SCHEMA])
    else:
        df = spark.read.schema(TASK_SCHEMA).format(fmt).load(source)
    df = df.select(*TASK_COLUMNS)
    if validate:
        check_task_constraints(df)
    return df


def read_tasks_jdbc(spark: SparkSession, url: str, table: str, num_partitions: int,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """The task table from a database over JDBC, read in parallel ranges of id.

    Each of ``num_partitions`` tasks reads one id range, so no single
    connection streams the whole table. Without bounds, the id range is
    looked up first with one small query. Columns are cast to the declared
    schema.
    """
    options = dict(properties or {})
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc")
            .options(url=url, query=f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}", **options)
            .load()
            .first()
        )
        lower_bound, upper_bound = int(bounds[0] or 0), int(bounds[1] or 0)
    df = (
        spark.read.format("jdbc")
        .options(url=url, dbtable=table, partitionColumn="id", lowerBound=str(lower_bound),
                 upperBound=str(upper_bound + 1), numPartitions=str(num_partitions), **options)
        .load()
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TASK_SCHEMA])


def task_constraint_violations(df: DataFrame) -> DataFrame:
    """Rows of (id, problem) for every null or repeated id and null title.

    One aggregation keyed on id; a clean table yields no rows.
    """
    per_id = df.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
    )
    return per_id.select(
        "id",
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("n") > 1, F.lit("repeated_id"))
        .when(F.col("null_titles") > 0, F.lit("null_title"))
        .alias("problem"),
    ).where(F.col("problem").isNotNull())


def check_task_constraints(df: DataFrame) -> None:
    """Raise :class:`TaskTableError` naming the first violation, if any."""
    bad = task_constraint_violations(df).limit(1).collect()
    if bad:
        row = bad[0]
        raise TaskTableError(f"task table violates its constraints: {row['problem']} (id={row['id']})")
