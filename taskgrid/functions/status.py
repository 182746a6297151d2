"""The four meanings of an "active" task.

The tracker uses four different rules in different places, and they disagree
on Cancelled, null and off-list statuses. Each is kept separate and named so a
caller picks the rule its view needs. None of them ever returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taskgrid.vocab import CLOSED_STATUSES, COMPLETED, LISTED_OPEN_STATUSES


def _status(status: Column | str | None) -> Column:
    if status is None:
        return F.col("status")
    return F.col(status) if isinstance(status, str) else status


def open_sql(status: Column | str | None = None) -> Column:
    """Not null and not Completed/Cancelled: the rule of the list filters."""
    s = _status(status)
    return s.isNotNull() & ~s.isin(*CLOSED_STATUSES)


def open_or_null(status: Column | str | None = None) -> Column:
    """Null, or not Completed/Cancelled: the rule of the dashboard counters."""
    s = _status(status)
    return s.isNull() | ~s.isin(*CLOSED_STATUSES)


def open_listed(status: Column | str | None = None) -> Column:
    """Exactly Not Started, In Progress or Pending: the chart and approvals rule."""
    s = _status(status)
    return F.coalesce(s.isin(*LISTED_OPEN_STATUSES), F.lit(False))


def not_completed(status: Column | str | None = None) -> Column:
    """Anything but exactly Completed, null included: the Active tab rule."""
    s = _status(status)
    return ~s.eqNullSafe(F.lit(COMPLETED))


def is_completed(status: Column | str | None = None) -> Column:
    """Exactly Completed; never null."""
    return _status(status).eqNullSafe(F.lit(COMPLETED))


def board_tab(status: Column | str | None = None) -> Column:
    """'completed' for exactly Completed, else 'active'."""
    return F.when(is_completed(status), F.lit("completed")).otherwise(F.lit("active"))
