"""The app's named lists and reports, each a composition of operators.

Lists are returned with a 1-based ``position`` in worklist order; top-k
panels use a distributed top-k instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.functions.scoring import as_date, days_late
from taskgrid.functions.status import board_tab, open_listed, open_or_null, open_sql
from taskgrid.functions.text import or_placeholder
from taskgrid.operators.cards import CARD_COLUMNS, card_columns
from taskgrid.operators.changes import utc_date
from taskgrid.operators.filters import WorklistFilter, due_on, equals_filter, follow_up_on, overdue
from taskgrid.operators.ordering import top_k, with_position, with_positions, worklist_order
from taskgrid.vocab import APPROVAL_DEPARTMENT, TASK_COLUMNS


# Task columns a card or a queue row is computed from. Lists are projected to
# these before numbering, because the numbered rows are checkpointed and
# columns cannot be pruned after that.
CARD_INPUT = ("id", "title", "assigned_to", "department", "due_date", "priority", "status")


def _numbered(df: DataFrame, columns=None) -> DataFrame:
    if columns is not None:
        df = df.select(*columns)
    return with_position(df, worklist_order())


def top_overdue(tasks: DataFrame, as_of, k: int = 5) -> DataFrame:
    """First k overdue tasks (list rule) in worklist order, with days late."""
    best = top_k(tasks.where(overdue(as_of)), k)
    return best.select(
        "position",
        "id",
        "title",
        days_late(as_of).alias("days_late"),
        or_placeholder("assigned_to").alias("assigned_to"),
        or_placeholder("department").alias("department"),
    )


def top_due_today(tasks: DataFrame, as_of, k: int = 5) -> DataFrame:
    """First k tasks due today, any status, in worklist order."""
    best = top_k(tasks.where(due_on(as_of)), k)
    return best.select(
        "position", "id", "title", "priority", "status", or_placeholder("assigned_to").alias("assigned_to")
    )


def _cards(df: DataFrame, as_of) -> DataFrame:
    numbered = _numbered(df, CARD_INPUT)
    return numbered.select(F.col("position"), *card_columns(as_of))


def task_cards(tasks: DataFrame, as_of) -> DataFrame:
    """Every task as a card, numbered in worklist order."""
    return _cards(tasks, as_of)


def follow_up_queue(tasks: DataFrame, as_of) -> DataFrame:
    """Cards of tasks whose follow-up date is today, any status."""
    return _cards(tasks.where(follow_up_on(as_of)), as_of)


def approval_queue(tasks: DataFrame, as_of) -> DataFrame:
    """Cards of listed-open tasks of the Management Approval department."""
    rows = tasks.where((F.col("department") == APPROVAL_DEPARTMENT) & open_listed())
    return _cards(rows, as_of)


def overdue_queue_columns(as_of) -> list:
    """Columns of the overdue queue, computed from a numbered task row."""
    return [
        F.col("position"),
        F.col("id"),
        F.col("title"),
        days_late(as_of).alias("days_late"),
        or_placeholder("assigned_to").alias("assigned_to"),
        or_placeholder("department").alias("department"),
        F.col("due_date"),
    ]


def overdue_queue(tasks: DataFrame, as_of) -> DataFrame:
    """Every overdue task (list rule) with days late, highest priority first."""
    return _numbered(tasks.where(overdue(as_of)), CARD_INPUT).select(*overdue_queue_columns(as_of))


def report_rows(tasks: DataFrame, status=None, priority=None, department=None) -> DataFrame:
    """Tasks matching the report's choice filters (each off when None, '' or 'All')."""
    for column, value in (("status", status), ("priority", priority), ("department", department)):
        cond = equals_filter(column, value)
        if cond is not None:
            tasks = tasks.where(cond)
    return tasks


def filtered_report(tasks: DataFrame, status=None, priority=None, department=None) -> DataFrame:
    """All 13 columns plus position, filtered by status, priority and department."""
    return _numbered(report_rows(tasks, status, priority, department)).select(*TASK_COLUMNS, "position")


def completed_report(tasks: DataFrame) -> DataFrame:
    """Tasks whose status is exactly Completed, numbered in worklist order."""
    return filtered_report(tasks, status="Completed")


def pending_report(tasks: DataFrame) -> DataFrame:
    """Tasks whose status is exactly Pending (not the dashboard's pending counter)."""
    return filtered_report(tasks, status="Pending")


def report_preview(report: DataFrame) -> DataFrame:
    """The on-screen preview of a report: every column but id."""
    return report.drop("id")


def worklist(tasks: DataFrame, spec: WorklistFilter, as_of) -> DataFrame:
    """The Task List result: the combined filter and search, numbered in worklist order."""
    return _numbered(spec.apply(tasks, as_of)).select(*TASK_COLUMNS, "position")


def task_board(tasks: DataFrame, spec: WorklistFilter, as_of) -> DataFrame:
    """The filtered worklist as cards, each labelled for the Active or Completed tab."""
    numbered = _numbered(spec.apply(tasks, as_of), CARD_INPUT)
    return numbered.select(F.col("position"), *card_columns(as_of), board_tab().alias("tab"))


def numbered_lists(tasks: DataFrame, members: dict[str, Column]) -> dict[str, DataFrame]:
    """Several lists of one table, each numbered in worklist order, from one sort (see ``with_positions``)."""
    return with_positions(tasks, worklist_order(), members)


def board_tab_counts(board: DataFrame) -> DataFrame:
    """Row count of each tab of a task board."""
    return board.groupBy("tab").agg(F.count(F.lit(1)).cast("long").alias("tasks"))


__all__ = [
    "CARD_COLUMNS",
    "approval_queue",
    "follow_up_backlog",
    "numbered_lists",
    "stale_tasks",
    "board_tab_counts",
    "completed_report",
    "filtered_report",
    "follow_up_queue",
    "overdue_queue",
    "pending_report",
    "report_preview",
    "task_board",
    "task_cards",
    "top_due_today",
    "top_overdue",
    "worklist",
]


def stale_tasks(tasks: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Open tasks (dashboard rule) not updated for more than ``days`` days, in worklist order.

    ``idle_days`` counts whole UTC days since the last update; tasks without
    an update time count as stale.
    """
    day = as_date(as_of)
    idle = F.datediff(day, utc_date("updated_at"))
    rows = tasks.where(open_or_null() & (idle.isNull() | (idle > F.lit(days)))).withColumn("idle_days", idle)
    return _numbered(rows, CARD_INPUT + ("idle_days",)).select(
        "position", "id", "title", or_placeholder("assigned_to").alias("assigned_to"), "status",
        F.col("idle_days").cast("long").alias("idle_days"),
    )


def follow_up_backlog(tasks: DataFrame, as_of) -> DataFrame:
    """Missed follow-ups per department: open tasks (list rule) whose follow-up date has passed.

    The app only lists today's follow-ups, so these drop out of sight. One row
    per stored department value (null is its own group) with at least one.
    """
    day = as_date(as_of)
    missed = tasks.where((F.col("follow_up_date") < day) & open_sql())
    return missed.groupBy("department").agg(
        F.count(F.lit(1)).cast("long").alias("missed_follow_ups"),
        F.min("follow_up_date").alias("oldest_follow_up"),
    )
