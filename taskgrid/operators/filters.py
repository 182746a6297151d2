"""Worklist filters, search and the combined Task List filter spec.

Each filter is a boolean ``Column`` so several combine into one ``where`` that
Catalyst pushes into the Parquet scan (equality, date range and IN tests are
pushed; a regular expression runs right after the scan).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.functions.scoring import as_date
from taskgrid.functions.status import open_sql

SEARCHED_COLUMNS = ("title", "description", "assigned_to")


def filter_off(value: str | None) -> bool:
    """A choice filter is off when its value is missing, '' or 'All'."""
    return value is None or value == "" or value == "All"


def equals_filter(column: str, value: str | None) -> Column | None:
    """Exact, case-sensitive equality; None when the filter is off. Null never matches."""
    if filter_off(value):
        return None
    return F.col(column) == F.lit(value)


def due_on(as_of) -> Column:
    """Due on the day, whatever the status."""
    return F.col("due_date") == as_date(as_of)


def follow_up_on(as_of) -> Column:
    """Follow-up date exactly on the day, whatever the status."""
    return F.col("follow_up_date") == as_date(as_of)


def overdue(as_of) -> Column:
    """List rule: due before the day, status not null and not closed."""
    return (F.col("due_date") < as_date(as_of)) & open_sql()


def due_within(as_of, days: int = 7) -> Column:
    """Open (list rule) and due from the day through ``days`` days later, both ends included."""
    start = as_date(as_of)
    return F.col("due_date").between(start, F.date_add(start, days)) & open_sql()


class InvalidSearchPattern(ValueError):
    """The search term is not a valid regular expression."""


def search_pattern(term: str) -> str:
    """The lower-cased term, checked to be a valid pattern.

    Lower-casing happens before the pattern is compiled, as in the app. The
    pattern then runs in Java's regex engine with UNIX_LINES, so '.', '^' and
    '$' treat only newline as a line end.
    """
    lowered = term.lower()
    try:
        re.compile(lowered)
    except re.error as exc:
        raise InvalidSearchPattern(f"invalid search pattern {term!r}: {exc}") from exc
    return lowered


def pattern_valid(term: str | None) -> bool:
    if term is None:
        return True
    try:
        re.compile(term.lower())
        return True
    except re.error:
        return False


def search(term: str, regex: bool = True) -> Column:
    """Term found in the lower-cased title, description or assignee.

    Null text never matches and remarks are not searched. With ``regex`` the
    term is a regular expression; otherwise every character is literal.
    """
    if regex:
        pattern = "(?d)" + search_pattern(term)
        hits = [F.lower(F.col(c)).rlike(pattern) for c in SEARCHED_COLUMNS]
    else:
        needle = F.lit(term.lower())
        hits = [F.lower(F.col(c)).contains(needle) for c in SEARCHED_COLUMNS]
    cond = hits[0] | hits[1] | hits[2]
    return F.coalesce(cond, F.lit(False))


@dataclasses.dataclass(frozen=True)
class WorklistFilter:
    """One Task List filter spec.

    Text choices are off when None, '' or 'All'. ``search`` is off when None
    or ''; anything else, blanks included, is a pattern.
    """

    search: str | None = None
    status: str | None = None
    priority: str | None = None
    department: str | None = None
    assigned_to: str | None = None
    due_today: bool = False
    overdue: bool = False
    due_this_week: bool = False
    regex: bool = True

    def predicate(self, as_of: dt.date | str) -> Column:
        parts: list[Column] = []
        for column in ("status", "priority", "department", "assigned_to"):
            cond = equals_filter(column, getattr(self, column))
            if cond is not None:
                parts.append(cond)
        if self.due_today:
            parts.append(due_on(as_of))
        if self.overdue:
            parts.append(overdue(as_of))
        if self.due_this_week:
            parts.append(due_within(as_of, 7))
        if self.search:
            parts.append(search(self.search, self.regex))
        cond = F.lit(True)
        for part in parts:
            cond = cond & part
        return F.coalesce(cond, F.lit(False))

    def apply(self, tasks: DataFrame, as_of: dt.date | str) -> DataFrame:
        return tasks.where(self.predicate(as_of))


def lookup_tasks(tasks: DataFrame, ids: DataFrame) -> DataFrame:
    """Current rows of the tasks whose id is in ``ids``; unknown ids give nothing.

    The id set is reduced to distinct ids first (partial aggregation), then a
    left-semi join keeps each task once.
    """
    wanted = ids.select("id").where(F.col("id").isNotNull()).distinct()
    return tasks.join(wanted, "id", "left_semi")
