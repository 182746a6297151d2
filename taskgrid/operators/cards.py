"""Projection of tasks to the app's cards and per-task classifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.functions.scoring import attention_level, days_late, overdue_flag, priority_rank
from taskgrid.functions.status import board_tab, not_completed, open_listed, open_or_null, open_sql
from taskgrid.functions.text import date_text, is_blank, or_placeholder, strip_text

CARD_COLUMNS = ("id", "title", "assigned_to", "department", "due_date", "priority", "status", "overdue", "attention")


def card_columns(as_of) -> list[Column]:
    """id, title, assignee and department (em dash when empty), due date text,
    priority and status as stored, the overdue flag and the highlight class."""
    return [
        F.col("id"),
        F.col("title"),
        or_placeholder("assigned_to").alias("assigned_to"),
        or_placeholder("department").alias("department"),
        date_text("due_date").alias("due_date"),
        F.col("priority"),
        F.col("status"),
        overdue_flag(as_of).alias("overdue"),
        attention_level(as_of).alias("attention"),
    ]


def status_classes(tasks: DataFrame) -> DataFrame:
    """Each task under the four meanings of active."""
    return tasks.select(
        "id",
        open_sql().alias("open_sql"),
        open_or_null().alias("open_or_null"),
        open_listed().alias("open_listed"),
        not_completed().alias("not_completed"),
    )


def overdue_flags(tasks: DataFrame, as_of) -> DataFrame:
    return tasks.select("id", overdue_flag(as_of).alias("overdue"))


def days_late_of(tasks: DataFrame, as_of) -> DataFrame:
    """Days late for every task with a due date, whatever its status."""
    return tasks.where(F.col("due_date").isNotNull()).select("id", days_late(as_of).alias("days_late"))


def priority_ranks(tasks: DataFrame) -> DataFrame:
    return tasks.select("id", priority_rank().alias("priority_rank"))


def attention_levels(tasks: DataFrame, as_of) -> DataFrame:
    return tasks.select("id", attention_level(as_of).alias("attention"))


def split_by_completion(tasks: DataFrame) -> DataFrame:
    """Every task labelled for the Active or Completed tab; the tabs partition the table."""
    return tasks.select("id", board_tab().alias("tab"))


def clean_text(tasks: DataFrame) -> DataFrame:
    """Text fields with surrounding Unicode whitespace removed, plus blank markers."""
    return tasks.select(
        "id",
        strip_text("title").alias("title_clean"),
        strip_text("assigned_to").alias("assignee_clean"),
        strip_text("description").alias("description_clean"),
        strip_text("remarks").alias("remarks_clean"),
        is_blank("title").alias("title_blank"),
        is_blank("assigned_to").alias("assignee_blank"),
    )
