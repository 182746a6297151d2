"""Per-task derived values: priority rank, lateness, overdue flag, highlight class."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskgrid.functions.status import open_or_null
from taskgrid.vocab import PRIORITIES, PRIORITY_RANK, UNRANKED_PRIORITY


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal from a date, an ISO string or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def priority_rank(priority: Column | str = "priority") -> Column:
    """Urgent 1, High 2, Medium 3, Low 4; null or any other text 5 (exact match)."""
    p = F.col(priority) if isinstance(priority, str) else priority
    rank = F.lit(UNRANKED_PRIORITY)
    for name, value in sorted(PRIORITY_RANK.items(), key=lambda kv: -kv[1]):
        rank = F.when(p == F.lit(name), F.lit(value)).otherwise(rank)
    return rank.cast("int")


def days_late(as_of, due: Column | str = "due_date") -> Column:
    """Whole calendar days from the due date to as_of (negative when ahead)."""
    d = F.col(due) if isinstance(due, str) else due
    return F.datediff(as_of_col(as_of), d).cast("long")


def as_of_col(as_of) -> Column:
    return as_date(as_of)


def overdue_flag(as_of, due: Column | str = "due_date", status: Column | str = "status") -> Column:
    """Dashboard rule: due before as_of and status null or not closed; never null."""
    d = F.col(due) if isinstance(due, str) else due
    flag = d.isNotNull() & (d < as_of_col(as_of)) & open_or_null(status)
    return F.coalesce(flag, F.lit(False))


def attention_level(as_of, priority: Column | str = "priority", due="due_date", status="status") -> Column:
    """'Overdue' when overdue, else the exact known priority, else 'Neutral'."""
    p = F.col(priority) if isinstance(priority, str) else priority
    return (
        F.when(overdue_flag(as_of, due, status), F.lit("Overdue"))
        .when(p.isin(*PRIORITIES), p)
        .otherwise(F.lit("Neutral"))
    )
