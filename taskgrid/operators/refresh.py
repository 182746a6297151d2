"""Bringing a stored task table up to date from only the changes that are new.

A click changes one task, so only the tasks named by new changes can differ
afterwards. Most of them can start from their stored row and replay the new
changes alone. A task with a change that belongs before something already
applied (it arrived late, or is a copy) is replayed from the starting table and
its whole history instead: a late insert, for example, brings to life the edits
that were ignored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskgrid.operators.changes import DEFAULT_BLOCK, apply_changes
from taskgrid.vocab import TASK_COLUMNS


def advanced_tasks(stored: DataFrame, new: DataFrame, start: DataFrame, history: DataFrame, applied_seq: int | None,
                   block: int = DEFAULT_BLOCK) -> tuple[DataFrame, DataFrame]:
    """The rows, before and after, of the tasks that ``new`` names.

    ``stored`` is the table after the changes applied so far, of which
    ``applied_seq`` is the highest seq (None: none). ``start`` is the table
    before all changes and ``history`` every change so far, the new ones
    included; both are read only for tasks with a late change.
    """
    late = F.lit(False) if applied_seq is None else F.col("seq") <= F.lit(applied_seq)
    named = new.where("id IS NOT NULL").groupBy("id").agg(F.max(late).alias("late"))
    before = stored.join(named, "id", "left_semi")
    if applied_seq is None:
        return before, apply_changes(before, new, block)
    again, onward = named.where("late"), named.where("NOT late")
    rows = stored.join(onward, "id", "left_semi").unionByName(start.join(again, "id", "left_semi"))
    todo = new.join(onward, "id", "left_semi").unionByName(history.join(again, "id", "left_semi"))
    return before, apply_changes(rows, todo, block)


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per id whose row differs between two task tables.

    ``change`` is 'added' (only in ``new``), 'removed' (only in ``old``) or
    'changed' (some column differs; null equals null but not ''). The other
    columns hold the new row, or null for a removed one.
    """
    row = F.struct(*TASK_COLUMNS)
    both = old.select("id", row.alias("_old")).join(new.select("id", row.alias("_new")), "id", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "removed")
        .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    )
    return both.select("id", change.alias("change"), *[F.col(f"_new.{c}").alias(c) for c in TASK_COLUMNS[1:]]).where("change IS NOT NULL")


def with_row_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` after the output of :func:`row_changes` is applied to it."""
    kept = stored.join(changes.select("id"), "id", "left_anti")
    return kept.unionByName(changes.where("change <> 'removed'").select(*TASK_COLUMNS)).select(*TASK_COLUMNS)
