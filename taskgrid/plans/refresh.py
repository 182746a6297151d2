"""The stored task table, kept current night after night.

Each run writes one more version of the table, with the rows that changed
beside it. Its commit record says up to which arrival time clicks are applied,
so the next run takes up only later ones and a repeated run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.operators.changes import apply_changes
from taskgrid.operators.refresh import advanced_tasks, row_changes, with_row_changes
from taskgrid.sources import snapshots

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _arrived(log: DataFrame, until: int | None) -> DataFrame:
    return log if until is None else log.where(F.col("received_at") < F.timestamp_micros(F.lit(until)))


def _newest(log: DataFrame) -> tuple[int | None, int | None]:
    """Highest seq and latest arrival time of a log; None when it is empty."""
    return tuple(log.agg(F.max("seq"), F.max(F.unix_micros("received_at"))).first())


def _since(log: DataFrame, meta: dict) -> DataFrame:
    """The rows of a log that a stored table does not contain yet."""
    since = meta["received_before"]
    return log if since is None else log.where(F.col("received_at") >= F.timestamp_micros(F.lit(since)))


def first_table(tasks: DataFrame, log: DataFrame, path: str, before: dt.datetime | None = None) -> DataFrame:
    """Write the table after every click that arrived ``before`` a time (None: after all of them)."""
    until = None if before is None else (before.astimezone(dt.timezone.utc) - EPOCH) // dt.timedelta(microseconds=1)
    applied = _arrived(log, until)
    top, last = _newest(applied)
    bound = until if until is not None else None if last is None else last + 1
    return snapshots.write_snapshot(apply_changes(tasks, applied), path, max_seq=top, received_before=bound)


def next_table(spark: SparkSession, stored_path: str, path: str, tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Write the table stored at ``stored_path`` as it stands after the clicks received since to ``path``.

    Returns the rows that changed (see ``row_changes``), which are also kept in
    ``<path>/changes``. ``tasks`` is the table before all clicks and ``log``
    holds every click; a task's full history is read only when one of its
    clicks arrived late. A run that stops before its commit record is written
    can simply be repeated.

    A click counts as new by its arrival time, so the log must not gain rows
    that claim to have arrived before ones already applied.
    """
    done = snapshots.read_meta(spark, stored_path)
    stored = snapshots.read_snapshot(spark, stored_path)
    new = _since(log, done)
    top, last = _newest(new)
    bound = done["received_before"] if last is None else last + 1
    history = _arrived(log, bound)
    before, after = advanced_tasks(stored, _arrived(new, bound), tasks, history, done["max_seq"])
    row_changes(before, after).write.mode("overwrite").parquet(f"{path}/changes")
    changes = spark.read.parquet(f"{path}/changes")
    seqs = [s for s in (done["max_seq"], top) if s is not None]
    snapshots.write_snapshot(with_row_changes(stored, changes), path, max_seq=max(seqs, default=None), received_before=bound)
    return changes


def refresh(spark: SparkSession, root: str, tasks: DataFrame, log: DataFrame) -> DataFrame:
    """Write the next version under ``root`` and return the rows that the clicks received since the last one change.

    Without new clicks there is nothing to write, and no row is returned.
    """
    newest = snapshots.latest_version(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no stored task table under {root}")
    stored_path = snapshots.version_path(root, newest)
    if _since(log, snapshots.read_meta(spark, stored_path)).isEmpty():
        stored = snapshots.read_snapshot(spark, stored_path).where(F.lit(False))
        return row_changes(stored, stored)
    return next_table(spark, stored_path, snapshots.version_path(root, newest + 1), tasks, log)
