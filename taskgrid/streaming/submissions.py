"""Validating and appending add-form submissions as they stream in.

Layout under ``root``:

* ``base`` — the starting table (written once);
* ``added/batch=<id>`` — the tasks created by each micro-batch;
* ``quarantine/batch=<id>`` — the submissions each batch rejected, with reasons;
* ``meta/batch=<id>`` — the next unused id after each batch.

The table is append-only: after batch k it is the base plus every
``added`` folder up to k, so no batch rewrites earlier data. Submissions
arrive in submission_id order, and each batch numbers its accepted
submissions from the next id the previous batch stored, so ids match those of
the batch job. A rerun of a batch rewrites the same folders from the same
previous next id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.operators import submissions as subs
from taskgrid.sources import snapshots
from taskgrid.vocab import SUBMISSION_SCHEMA, TASK_COLUMNS, TASK_SCHEMA


class SubmissionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def base(self) -> str:
        return f"{self.root}/base"

    def init_base(self, tasks: DataFrame, next_id: int) -> None:
        if not snapshots.is_committed(self.spark, self.base):
            snapshots.write_snapshot(tasks, self.base, next_id=next_id)

    def next_id_before(self, batch_id: int) -> int:
        """The next unused id stored by the latest batch before ``batch_id`` (or the base)."""
        try:
            meta = self.spark.read.json(f"{self.root}/meta").where(F.col("batch") < batch_id)
            row = meta.orderBy(F.col("batch").desc()).select("next_id").limit(1).collect()
        except AnalysisException as e:
            if not snapshots.is_missing(e):
                raise
            row = []
        if row:
            return int(row[0]["next_id"])
        return int(snapshots.read_meta(self.spark, self.base)["next_id"])

    def table(self) -> DataFrame:
        """The current table: base plus every appended batch."""
        base = snapshots.read_snapshot(self.spark, self.base)
        try:
            added = self.spark.read.schema(TASK_SCHEMA).parquet(f"{self.root}/added/batch=*")
        except AnalysisException as e:
            if not snapshots.is_missing(e):
                raise
            return base
        return base.unionByName(added.select(*TASK_COLUMNS))


def add_batch(store: SubmissionStore, batch: DataFrame, batch_id: int, as_of: dt.date, now: dt.datetime) -> None:
    spark = store.spark
    batch = batch.select(*SUBMISSION_SCHEMA.fieldNames())
    first = store.next_id_before(batch_id)
    subs.rejected(batch).write.mode("overwrite").parquet(f"{store.root}/quarantine/batch={batch_id}")
    rows = subs.new_task_rows(batch, as_of, first, now)
    rows.write.mode("overwrite").parquet(f"{store.root}/added/batch={batch_id}")
    written = spark.read.schema(TASK_SCHEMA).parquet(f"{store.root}/added/batch={batch_id}")
    top = snapshots.max_value(written, "id")
    nxt = first if top is None else max(first, int(top) + 1)
    meta = spark.createDataFrame([(nxt,)], "next_id long")
    meta.coalesce(1).write.mode("overwrite").json(f"{store.root}/meta/batch={batch_id}")


def submission_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of submission files in ``source_dir``."""
    return spark.readStream.schema(SUBMISSION_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def run_submission_stream(spark: SparkSession, stream: DataFrame, tasks: DataFrame, root: str, checkpoint: str,
                          as_of: dt.date, next_id: int, now: dt.datetime) -> SubmissionStore:
    """Drain the stream, appending accepted submissions; resumes from ``checkpoint``."""
    store = SubmissionStore(spark, root)
    store.init_base(tasks, next_id)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: add_batch(store, df, batch_id, as_of, now))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store
