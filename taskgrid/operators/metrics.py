"""Counters, group-bys and table profiles.

Every counter set is a single aggregation: one scan of the needed columns, a
partial aggregate per partition and a tiny final merge, so a hot group (or the
whole table) never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.functions.scoring import as_date, days_late
from taskgrid.functions.status import is_completed, not_completed, open_listed, open_or_null, open_sql
from taskgrid.functions.text import is_blank, utc_timestamp_text
from taskgrid.operators.ordering import with_position
from taskgrid.vocab import (
    APPROVAL_DEPARTMENT,
    DATE_FIELDS,
    DEPARTMENTS,
    PRIORITIES,
    STATUSES,
    TASK_COLUMNS,
    TIMESTAMP_FIELDS,
)

DASHBOARD_COUNTERS = ("total", "pending", "completed", "overdue", "high_pri", "due_today", "due_week", "follow_today")


def _count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def dashboard_counter_columns(as_of, due: str = "due_date", follow: str = "follow_up_date",
                              status: str = "status", priority: str = "priority",
                              weight: Column | None = None) -> list[Column]:
    """The eight dashboard counters as aggregate columns.

    'Active' is the dashboard rule: status null or not Completed/Cancelled.
    With ``weight`` each row counts that many times (for pre-aggregated input).
    """
    day = as_date(as_of)
    active = open_or_null(status)
    d = F.col(due)
    conds = {
        "total": F.lit(True),
        "pending": active,
        "completed": is_completed(status),
        "overdue": active & (d < day),
        "high_pri": active & F.col(priority).isin("High", "Urgent"),
        "due_today": active & (d == day),
        "due_week": active & d.between(day, F.date_add(day, 7)),
        "follow_today": active & (F.col(follow) == day),
    }
    if weight is None:
        return [_count(conds[name]).cast("long").alias(name) for name in DASHBOARD_COUNTERS]
    return [
        F.coalesce(F.sum(F.when(F.coalesce(conds[name], F.lit(False)), weight)), F.lit(0)).cast("long").alias(name)
        for name in DASHBOARD_COUNTERS
    ]


def dashboard_counters(tasks: DataFrame, as_of) -> DataFrame:
    """Exactly one row with the eight counters; zeros for an empty table."""
    return tasks.agg(*dashboard_counter_columns(as_of))


def dashboard_by_department(tasks: DataFrame, as_of) -> DataFrame:
    """The eight counters per stored department value (null is one group)."""
    return tasks.groupBy("department").agg(*dashboard_counter_columns(as_of))


def active_by_department(tasks: DataFrame) -> DataFrame:
    """Listed-open tasks per non-null department, largest first, numbered.

    Departments are taken as stored, so '' and off-list spellings are groups
    of their own; null departments and idle departments do not appear.
    """
    return ranked_departments(department_counts(tasks))


def department_counts(tasks: DataFrame, weight: Column | None = None) -> DataFrame:
    """(department, active_tasks): listed-open tasks per non-null department; with ``weight`` a row counts so many times."""
    active = tasks.where(open_listed() & F.col("department").isNotNull())
    return active.groupBy("department").agg(F.sum(F.lit(1) if weight is None else weight).alias("active_tasks"))


def ranked_departments(counts: DataFrame) -> DataFrame:
    """Departments with their ``position``, largest first, then by name in code-point order."""
    ranked = with_position(counts, [F.col("active_tasks").desc(), F.col("department").asc()])
    return ranked.select("department", "active_tasks", "position")


def assignee_list(tasks: DataFrame) -> DataFrame:
    """Distinct non-blank assignees as stored, numbered in code-point order."""
    names = tasks.where(~is_blank("assigned_to")).select("assigned_to").distinct()
    return with_position(names, [F.col("assigned_to").asc()]).select("assigned_to", "position")


def assignee_workload(tasks: DataFrame, as_of) -> DataFrame:
    """Open, overdue, due-this-week and completed counts per non-blank assignee."""
    day = as_date(as_of)
    active = open_or_null()
    d = F.col("due_date")
    return (
        tasks.where(~is_blank("assigned_to"))
        .groupBy("assigned_to")
        .agg(
            _count(active).cast("long").alias("open_tasks"),
            _count(active & (d < day)).cast("long").alias("overdue"),
            _count(active & d.between(day, F.date_add(day, 7))).cast("long").alias("due_week"),
            _count(is_completed()).cast("long").alias("completed"),
        )
    )


def due_date_calendar(tasks: DataFrame, as_of, days: int = 8) -> DataFrame:
    """Dashboard-active tasks due on each of the ``days`` days from as_of; zero-filled."""
    day = as_date(as_of)
    spark = tasks.sparkSession
    counts = (
        tasks.where(open_or_null() & F.col("due_date").between(day, F.date_add(day, days - 1)))
        .groupBy("due_date")
        .agg(F.count(F.lit(1)).cast("long").alias("open_tasks"))
    )
    calendar = spark.range(days).select(F.date_add(day, F.col("id").cast("int")).alias("due_date"))
    # The calendar has ``days`` rows and the counts at most as many.
    return (
        calendar.join(F.broadcast(counts), "due_date", "left")
        .select("due_date", F.coalesce("open_tasks", F.lit(0)).cast("long").alias("open_tasks"))
    )


def view_counts(tasks: DataFrame, as_of) -> DataFrame:
    """Row counts of every list the app shows for one day, in one row."""
    day = as_date(as_of)
    s = F.col("status")
    return tasks.agg(
        _count(F.col("follow_up_date") == day).cast("long").alias("follow_up_today"),
        _count((F.col("due_date") < day) & open_sql()).cast("long").alias("overdue_list"),
        _count((F.col("department") == APPROVAL_DEPARTMENT) & open_listed()).cast("long").alias("approvals"),
        _count(s == "Completed").cast("long").alias("completed_report"),
        _count(s == "Pending").cast("long").alias("pending_report"),
        _count(not_completed()).cast("long").alias("active_tab"),
        _count(is_completed()).cast("long").alias("completed_tab"),
    )


def approx_assignee_count(tasks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-blank assignees per department (HyperLogLog++).

    With ``rsd`` 0.01 the standard error is about 1%; small groups are counted
    almost exactly. Departments with only blank assignees report 0.
    """
    name = F.when(~is_blank("assigned_to"), F.col("assigned_to"))
    return tasks.groupBy("department").agg(F.approx_count_distinct(name, rsd).cast("long").alias("assignees"))


def approx_days_late_quantiles(tasks: DataFrame, as_of, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median / 90th percentile of days late per department.

    Overdue follows the list rule (status not null and not closed). The
    quantile sketch keeps the rank error under 1/accuracy of the group size and
    always returns a value present in the group.
    """
    late = tasks.where(F.col("due_date") < as_date(as_of)).where(open_sql()).select(
        "department", days_late(as_of).alias("days_late")
    )
    q = F.percentile_approx("days_late", [0.5, 0.9], accuracy)
    return late.groupBy("department").agg(
        F.count(F.lit(1)).cast("long").alias("overdue_tasks"), q.alias("_q")
    ).select(
        "department",
        "overdue_tasks",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


VOCABULARIES = {"department": DEPARTMENTS, "priority": PRIORITIES, "status": STATUSES}


def data_quality_profile(tasks: DataFrame) -> DataFrame:
    """Per column: nulls, blank text and off-vocabulary values, in one scan.

    All 39 counts are computed by one aggregation and then unpivoted to one
    row per column.
    """
    aggs = []
    text_types = {f.name for f in tasks.schema.fields if f.dataType.simpleString() == "string"}
    for c in TASK_COLUMNS:
        col = F.col(c)
        aggs.append(_count(col.isNull()).cast("long").alias(f"{c}__null"))
        if c in text_types:
            aggs.append(_count(col.isNotNull() & is_blank(col)).cast("long").alias(f"{c}__blank"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"{c}__blank"))
        if c in VOCABULARIES:
            aggs.append(_count(col.isNotNull() & ~col.isin(*VOCABULARIES[c])).cast("long").alias(f"{c}__off"))
        else:
            aggs.append(F.lit(None).cast("long").alias(f"{c}__off"))
    wide = tasks.agg(*aggs)
    rows = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`, `{c}__off`" for c in TASK_COLUMNS)
    return wide.selectExpr(
        f"stack({len(TASK_COLUMNS)}, {rows}) AS (column_name, null_count, blank_count, off_list_count)"
    )


def value_text(df: DataFrame, column: str) -> Column:
    """How a value is printed in an exported report: dates ISO, timestamps UTC."""
    if column in DATE_FIELDS:
        return F.date_format(F.col(column), "yyyy-MM-dd")
    if column in TIMESTAMP_FIELDS:
        return utc_timestamp_text(column)
    return F.col(column).cast("string")


def column_widths(report: DataFrame, columns=TASK_COLUMNS, pad: int = 4, cap: int = 40) -> DataFrame:
    """Column widths of an exported report: longest text (header included) plus pad, capped.

    Lengths are in code points and null counts as empty. One aggregation of
    max lengths, unpivoted to one row per column.
    """
    columns = list(columns)
    longest = report.agg(
        *[F.coalesce(F.max(F.length(value_text(report, c))), F.lit(0)).alias(c) for c in columns]
    )
    rows = ", ".join(f"'{c}', `{c}`" for c in columns)
    stacked = longest.selectExpr(f"stack({len(columns)}, {rows}) AS (column_name, longest)")
    width = F.least(F.greatest(F.length("column_name"), F.col("longest")) + F.lit(pad), F.lit(cap))
    return stacked.select("column_name", width.cast("int").alias("width"))
