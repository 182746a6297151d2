"""Applying the click log as a stream: one table version per micro-batch.

Layout under ``root``:

* ``base`` — the starting table (a committed snapshot, written once);
* ``log/batch=<id>`` — the changes received in each micro-batch;
* ``versions/v<id>`` — the table after each batch, with the highest seq seen;
* ``dashboard/v<id>``, ``departments/v<id>``, ``overview/<day>/v<id>`` — views
  published per batch.

Changes arrive in arrival order, not seq order. For a task whose new changes
all come after every change applied so far, the new changes are replayed onto
its row in the previous version. A task touched by a late or repeated change
is recomputed from the starting table and its whole history in the log, so
late arrivals take effect in seq order.

``foreachBatch`` may run a batch again after a failure; every write of a
batch goes to folders named by its batch id and each version is computed only
from the version before it, so a rerun rewrites the same result and no change
is applied twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.operators.metrics import active_by_department, dashboard_counters
from taskgrid.operators.refresh import advanced_tasks, row_changes, with_row_changes
from taskgrid.sources import snapshots
from taskgrid.streaming import overview
from taskgrid.vocab import CHANGE_SCHEMA


class ChangeStore:
    """Folders of a streamed task table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def base(self) -> str:
        return f"{self.root}/base"

    def version(self, batch_id: int) -> str:
        return snapshots.version_path(f"{self.root}/versions", batch_id)

    def changes(self, batch_id: int) -> str:
        """The rows that a batch changed, beside the table version it wrote."""
        return f"{self.version(batch_id)}/changes"

    def overview(self, as_of: dt.date, batch_id: int) -> str:
        return snapshots.version_path(f"{self.root}/overview/{as_of.isoformat()}", batch_id)

    def log(self) -> str:
        return f"{self.root}/log"

    def init_base(self, tasks: DataFrame) -> None:
        """Write the starting table once; later calls keep the stored one."""
        if not snapshots.is_committed(self.spark, self.base):
            snapshots.write_snapshot(tasks, self.base, max_seq=None)

    def previous(self, batch_id: int) -> tuple[str, int | None]:
        """Path and highest seq of the version a batch builds on."""
        if batch_id > 0:
            path = self.version(batch_id - 1)
            meta = snapshots.read_meta(self.spark, path)
            if meta is None:
                found = snapshots.latest_version(self.spark, f"{self.root}/versions", below=batch_id)
                path = self.version(found) if found is not None else self.base
                meta = snapshots.read_meta(self.spark, path)
            if meta is not None:
                return path, meta["max_seq"]
        meta = snapshots.read_meta(self.spark, self.base)
        return self.base, meta["max_seq"] if meta else None

    def latest(self) -> DataFrame:
        """The newest committed table version (the base before any batch)."""
        found = snapshots.latest_version(self.spark, f"{self.root}/versions")
        path = self.version(found) if found is not None else self.base
        return snapshots.read_snapshot(self.spark, path)


def apply_batch(store: ChangeStore, batch: DataFrame, batch_id: int, as_of: dt.date | None = None,
                overview_of: dt.date | None = None) -> None:
    """Apply one micro-batch of changes, write the next table version and publish the views asked for.

    Tasks whose new changes all follow the highest seq applied so far start
    from their previous row and replay only the new changes; tasks with a
    late or repeated change start from the base row and replay their whole
    history.
    """
    spark = store.spark
    batch.select(*CHANGE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{store.log()}/batch={batch_id}")
    received = spark.read.schema(CHANGE_SCHEMA).parquet(f"{store.log()}/batch={batch_id}")
    prev_path, prev_max = store.previous(batch_id)
    prev = snapshots.read_snapshot(spark, prev_path)
    is_late = F.lit(False) if prev_max is None else F.col("seq") <= F.lit(prev_max)
    stats = received.agg(F.max("seq").alias("top"), F.count_if(is_late).alias("late")).first()
    # Without late changes neither the base nor the history has to be read.
    before, after = advanced_tasks(prev, received, snapshots.read_snapshot(spark, store.base), _history(store, batch_id),
                                   prev_max if stats["late"] else None)
    row_changes(before, after).write.mode("overwrite").parquet(store.changes(batch_id))
    changed = spark.read.parquet(store.changes(batch_id))
    seen = [v for v in (prev_max, stats["top"]) if v is not None]
    out = snapshots.write_snapshot(with_row_changes(prev, changed), store.version(batch_id), max_seq=max(seen) if seen else None,
                                   count=False)
    if as_of is not None:
        dashboard_counters(out, as_of).write.mode("overwrite").parquet(f"{store.root}/dashboard/v{batch_id:010d}")
        active_by_department(out).write.mode("overwrite").parquet(f"{store.root}/departments/v{batch_id:010d}")
    if overview_of is not None:
        last = None if prev_path == store.base else store.overview(overview_of, int(prev_path.rsplit("/v", 1)[1]))
        overview.publish(prev, changed, out, overview_of, last, store.overview(overview_of, batch_id))


def _history(store: ChangeStore, batch_id: int) -> DataFrame:
    """Every change received in batches up to ``batch_id``."""
    log = store.spark.read.parquet(store.log())
    return log.where(F.col("batch") <= batch_id).select(*CHANGE_SCHEMA.fieldNames())


def change_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of click-log files in ``source_dir``, in arrival order."""
    return (
        spark.readStream.schema(CHANGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def run_change_stream(spark: SparkSession, stream: DataFrame, tasks: DataFrame, root: str, checkpoint: str,
                      as_of: dt.date | None = None, overview_of: dt.date | None = None) -> ChangeStore:
    """Drain the stream into versioned tables under ``root``; resumes from ``checkpoint``.

    After every batch ``as_of`` publishes the counters and the department
    chart of that day, and ``overview_of`` the whole Dashboard page.

    Runs with an available-now trigger: every change present when it starts
    is applied, batch by batch, and the query then stops.
    """
    store = ChangeStore(spark, root)
    store.init_base(tasks)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_batch(store, df, batch_id, as_of, overview_of))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def latest_view(store: ChangeStore, name: str) -> DataFrame | None:
    """A view ("dashboard" or "departments") published after the newest batch, if any."""
    found = snapshots.latest_version(store.spark, f"{store.root}/versions")
    if found is None:
        return None
    return store.spark.read.parquet(f"{store.root}/{name}/v{found:010d}")


def live_overview(spark: SparkSession, landing_dir: str, tasks: DataFrame, root: str, as_of: dt.date, files_per_batch: int = 1) -> DataFrame:
    """The Dashboard page (see ``overview``) after every click file that has landed in ``landing_dir`` so far.

    ``tasks`` is the table before any click. State and published pages are kept
    under ``root``; a further call takes up only new files. The page is
    published after every ``files_per_batch`` files.
    """
    store = run_change_stream(spark, change_stream(spark, landing_dir, files_per_batch), tasks, f"{root}/store", f"{root}/checkpoint", overview_of=as_of)
    found = snapshots.latest_version(spark, f"{store.root}/versions")
    page = None if found is None else overview.published(spark, store.overview(as_of, found))
    return overview.dashboard_lines(store.latest(), as_of) if page is None else page
