"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskgrid.session import table_path, work_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later jobs then start from files that survive the loss of an executor,
    instead of repeating the work behind them.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
