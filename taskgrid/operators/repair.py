"""Bulk repair as the edit form does it, and comparison of two task tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.functions.scoring import as_date
from taskgrid.vocab import (
    DEFAULT_DEPARTMENT,
    DEFAULT_PRIORITY,
    DEFAULT_STATUS,
    DEPARTMENTS,
    EDITABLE_FIELDS,
    PRIORITIES,
    STATUSES,
    TASK_COLUMNS,
)


def repair_tasks(tasks: DataFrame, as_of: dt.date) -> DataFrame:
    """Unknown vocabulary to the form defaults, missing start/due to as_of, null text to ''.

    Title, follow-up date, id and timestamps are kept and nothing is trimmed.
    ``repaired`` tells whether department, priority, status or a date changed.
    """
    day = as_date(as_of)

    def vocab(c: str, values, default: str) -> Column:
        return F.when(F.col(c).isin(*values), F.col(c)).otherwise(F.lit(default))

    fixed = {
        "department": vocab("department", DEPARTMENTS, DEFAULT_DEPARTMENT),
        "priority": vocab("priority", PRIORITIES, DEFAULT_PRIORITY),
        "status": vocab("status", STATUSES, DEFAULT_STATUS),
        "start_date": F.coalesce("start_date", day),
        "due_date": F.coalesce("due_date", day),
        "assigned_to": F.coalesce("assigned_to", F.lit("")),
        "description": F.coalesce("description", F.lit("")),
        "remarks": F.coalesce("remarks", F.lit("")),
    }
    repaired = F.lit(False)
    for c in ("department", "priority", "status", "start_date", "due_date"):
        repaired = repaired | ~F.col(c).eqNullSafe(fixed[c])
    return tasks.select(
        *[fixed[c].alias(c) if c in fixed else F.col(c) for c in TASK_COLUMNS], repaired.alias("repaired")
    )


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def snapshot_diff(current: DataFrame, other: DataFrame) -> DataFrame:
    """(id, change) for ids added in ``other``, removed from it, or changed.

    A full outer join on id (unique on both sides); columns are compared with
    null-safe equality, so null equals null but differs from ''.
    """
    a = current.select(*[F.col(c).alias(f"_a_{c}") for c in TASK_COLUMNS])
    b = other.select(*[F.col(c).alias(f"_b_{c}") for c in TASK_COLUMNS])
    joined = a.join(b, F.col("_a_id") == F.col("_b_id"), "full_outer")
    same = F.lit(True)
    for c in TASK_COLUMNS[1:]:
        same = same & _same(f"_a_{c}", f"_b_{c}")
    change = (
        F.when(F.col("_a_id").isNull(), F.lit("added"))
        .when(F.col("_b_id").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(F.coalesce("_a_id", "_b_id").alias("id"), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def upsert(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge by id: an incoming row replaces the stored one when its updated_at is later
    (or the stored one is null while the incoming is not); new ids are added, missing ids kept.

    Whole rows are taken, never a mix; ``source`` says which side was kept.
    """
    a = snapshot.select(*[F.col(c).alias(f"_a_{c}") for c in TASK_COLUMNS])
    b = incoming.select(*[F.col(c).alias(f"_b_{c}") for c in TASK_COLUMNS])
    joined = a.join(b, F.col("_a_id") == F.col("_b_id"), "full_outer")
    newer = (F.col("_b_updated_at") > F.col("_a_updated_at")) | (
        F.col("_a_updated_at").isNull() & F.col("_b_updated_at").isNotNull()
    )
    take_b = F.col("_a_id").isNull() | (F.col("_b_id").isNotNull() & F.coalesce(newer, F.lit(False)))
    return joined.select(
        *[F.when(take_b, F.col(f"_b_{c}")).otherwise(F.col(f"_a_{c}")).alias(c) for c in TASK_COLUMNS],
        F.when(take_b, F.lit("export")).otherwise(F.lit("snapshot")).alias("source"),
    )


__all__ = ["EDITABLE_FIELDS", "repair_tasks", "snapshot_diff", "upsert"]
