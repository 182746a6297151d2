"""Dashboard counters over time, from the starting table and the click log.

Instead of replaying the log once per day, every task's state is computed
once per day on which it changed (a "version"), each version is valid until
the task's next change day, and the counters of each day are summed over the
versions valid on it. Versions are first collapsed into the few profiles the
counters can tell apart (status class, high priority, due and follow-up
dates, validity span), so the per-day expansion works on a small table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.functions.scoring import priority_rank
from taskgrid.functions.status import is_completed, open_or_null
from taskgrid.operators.changes import (
    DEFAULT_BLOCK,
    change_summary,
    last_before,
    resolve_state,
    utc_date,
    with_effect,
)
from taskgrid.functions.text import is_blank
from taskgrid.operators.metrics import DASHBOARD_COUNTERS
from taskgrid.vocab import CLOSED_STATUSES, COMPLETED


# The task fields the dashboard counters read.
COUNTED_FIELDS = ("priority", "due_date", "follow_up_date", "status")


def log_day_span(changes: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC day of the click log (one small aggregation)."""
    row = changes.agg(F.min(utc_date("changed_at")).alias("a"), F.max(utc_date("changed_at")).alias("b")).first()
    return row["a"], row["b"]


def daily_versions(tasks: DataFrame, changes: DataFrame, first_day, last_day, block: int = DEFAULT_BLOCK,
                   fields=COUNTED_FIELDS) -> DataFrame:
    """Each task state (``fields`` only) with the days [day_from, day_to] on which it held at day end."""
    first_day, last_day = F.lit(first_day), F.lit(last_day)
    effects = with_effect(tasks, changes, block).withColumn("day", utc_date("changed_at"))
    effects = effects.where(F.col("day") <= last_day)
    daily = change_summary(effects, keys=("id", "day"), fields=fields)
    upto = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = daily.select(
        "id",
        "day",
        F.last("_setter", ignorenulls=True).over(upto).alias("_setter"),
        F.last("_ins", ignorenulls=True).over(upto).alias("_ins"),
        F.last("_upd", ignorenulls=True).over(upto).alias("_upd"),
        F.max("_cmp_seq").over(upto).alias("_cmp_seq"),
        F.last("_last_at", ignorenulls=True).over(upto).alias("_last_at"),
        F.lead("day").over(Window.partitionBy("id").orderBy("day")).alias("_next_day"),
    )
    # Tasks that only appear in the log need a row on the task side too, so
    # states come from a join of all tasks with their per-day summaries.
    changed = resolve_state(tasks, cumulative, keep=("day", "_next_day"), fields=fields)
    changed = changed.where(F.col("day").isNotNull())
    start = F.greatest(F.col("day"), first_day)
    end = F.coalesce(F.date_sub(F.col("_next_day"), 1), last_day)
    changed = changed.select("*", start.alias("day_from"), F.least(end, last_day).alias("day_to"))
    first_change = daily.groupBy("id").agg(F.min("day").alias("_first"))
    untouched = tasks.join(first_change, "id", "left").select(
        *changed.drop("day", "_next_day", "day_from", "day_to").columns,
        first_day.alias("day_from"),
        F.coalesce(F.date_sub(F.col("_first"), 1), last_day).alias("day_to"),
    )
    versions = changed.drop("day", "_next_day").unionByName(untouched)
    return versions.where(F.col("day_from") <= F.col("day_to"))


def dashboard_history(tasks: DataFrame, changes: DataFrame, first_day=None, last_day=None,
                      block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per day: the eight counters of the table as it stood at that day's end."""
    if first_day is None or last_day is None:
        a, b = log_day_span(changes)
        first_day, last_day = first_day or a, last_day or b
    versions = daily_versions(tasks, changes, first_day, last_day, block)
    status = F.col("status")
    profile = versions.select(
        F.when(status == COMPLETED, F.lit("done"))
        .when(status.isNull() | ~status.isin(*CLOSED_STATUSES), F.lit("open"))
        .otherwise(F.lit("closed"))
        .alias("cls"),
        F.coalesce(F.col("priority").isin("High", "Urgent"), F.lit(False)).alias("high"),
        "due_date",
        "follow_up_date",
        "day_from",
        "day_to",
    )
    collapsed = profile.groupBy(*profile.columns).agg(F.count(F.lit(1)).alias("n"))
    per_day = collapsed.withColumn("day", F.explode(F.sequence("day_from", "day_to")))
    d, due, fup, n = F.col("day"), F.col("due_date"), F.col("follow_up_date"), F.col("n")
    active = F.col("cls") == "open"

    def total(cond):
        return F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), n)), F.lit(0)).cast("long")

    counters = per_day.groupBy("day").agg(
        total(F.lit(True)).alias("total"),
        total(active).alias("pending"),
        total(F.col("cls") == "done").alias("completed"),
        total(active & (due < d)).alias("overdue"),
        total(active & F.col("high")).alias("high_pri"),
        total(active & (due == d)).alias("due_today"),
        total(active & due.between(d, F.date_add(d, 7))).alias("due_week"),
        total(active & (fup == d)).alias("follow_today"),
    )
    spark = tasks.sparkSession
    days = spark.range(0, (last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day")
    )
    # The calendar has one row per reported day.
    out = days.join(F.broadcast(counters), "day", "left")
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in DASHBOARD_COUNTERS])


def completion_cycles(tasks: DataFrame, changes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per task life that was completed: (id, department, started_at, completed_at, days).

    A life starts at the effective insert that created the task, or at
    ``created_at`` for a task already in the starting table; it is completed
    by the first effective complete click after that start. The department
    is the one the task had when it was created. Completions are reduced per
    (task, life) by a partial aggregation, so a hot task costs one row per
    life.
    """
    effects = with_effect(tasks, changes, block).where("effective").select("id", "seq", "op", "changed_at", "department")
    # An insert that found its task present started nothing, so only effective ones are looked up.
    start = F.when(F.col("op") == "insert", F.struct("seq", F.col("changed_at").alias("at"), "department"))
    done = last_before(effects, start, block).where(F.col("op") == "complete")
    logged = (
        done.where(F.col("_before").isNotNull())
        .groupBy("id", F.col("_before.seq").alias("_start_seq"))
        .agg(
            F.min_by("changed_at", "seq").alias("completed_at"),
            F.any_value("_before").alias("_start"),
        )
        .select(
            "id",
            F.col("_start.department").alias("department"),
            F.col("_start.at").alias("started_at"),
            "completed_at",
        )
    )
    first_done = (
        done.where(F.col("_before").isNull())
        .groupBy("id")
        .agg(F.min_by("changed_at", "seq").alias("completed_at"))
    )
    initial = first_done.join(tasks.select("id", "department", F.col("created_at").alias("started_at")), "id").select(
        "id", "department", "started_at", "completed_at"
    )
    lives = logged.unionByName(initial)
    micros = F.unix_micros("completed_at") - F.unix_micros("started_at")
    return lives.withColumn("days", micros.cast("double") / F.lit(86_400_000_000.0))


def department_cycle_time(tasks: DataFrame, changes: DataFrame, accuracy: int = 10000,
                          block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per creation department: completed task lives, approximate median and 90th percentile days.

    Lives with an unknown start time are counted but have no duration. The
    quantiles come from a mergeable sketch with rank error under
    1/accuracy of the group size.
    """
    lives = completion_cycles(tasks, changes, block)
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return lives.groupBy("department").agg(
        F.count(F.lit(1)).cast("long").alias("completed"), q.alias("_q")
    ).select(
        "department", "completed", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days")
    )


# The task fields the per-assignee history reads.
ASSIGNEE_FIELDS = ("assigned_to", "due_date", "status")


def assignee_history(tasks: DataFrame, changes: DataFrame, first_day=None, last_day=None,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per day of the log and non-blank assignee: open, completed and overdue tasks at day end.

    Open follows the dashboard rule (status null or not Completed/Cancelled);
    overdue is open with a due date before that day. An assignee appears on a
    day when any task is assigned to them at that day's end. Versions are
    collapsed into (assignee, status class, due date, span) profiles before
    the expansion over days.
    """
    if first_day is None or last_day is None:
        a, b = log_day_span(changes)
        first_day, last_day = first_day or a, last_day or b
    versions = daily_versions(tasks, changes, first_day, last_day, block, fields=ASSIGNEE_FIELDS)
    status = F.col("status")
    profile = versions.where(~is_blank("assigned_to")).select(
        "assigned_to",
        F.when(status == COMPLETED, F.lit("done"))
        .when(status.isNull() | ~status.isin(*CLOSED_STATUSES), F.lit("open"))
        .otherwise(F.lit("closed"))
        .alias("cls"),
        "due_date",
        "day_from",
        "day_to",
    )
    collapsed = profile.groupBy(*profile.columns).agg(F.count(F.lit(1)).alias("n"))
    per_day = collapsed.withColumn("day", F.explode(F.sequence("day_from", "day_to")))
    n, is_open = F.col("n"), F.col("cls") == "open"

    def total(cond):
        return F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), n)), F.lit(0)).cast("long")

    return per_day.groupBy("day", "assigned_to").agg(
        total(is_open).alias("open_tasks"),
        total(F.col("cls") == "done").alias("completed"),
        total(is_open & (F.col("due_date") < F.col("day"))).alias("overdue"),
    )


def priority_escalations(tasks: DataFrame, changes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Effective edits that raised a task's priority (a smaller worklist rank), with their day.

    The priority before an edit is that of the latest earlier effective
    insert or edit of the task, or the starting table's when there is none;
    it is found with the same blocked as-of scan as the replay. Off-list and
    null priorities rank last, so setting any listed priority on them counts.
    """
    edits = (
        with_effect(tasks, changes, block)
        .where(F.col("effective") & F.col("op").isin("insert", "update"))
        .select("seq", "id", "op", "changed_at", "priority", "assigned_to")
        .distinct()
    )
    initial = tasks.select("id", F.struct(F.col("priority").alias("priority")).alias("_initial"))
    scanned = last_before(edits, F.struct(F.col("priority").alias("priority")), block, defaults=initial)
    before = F.when(F.col("_before").isNotNull(), F.col("_before.priority")).otherwise(F.col("_initial.priority"))
    out = scanned.select(
        utc_date("changed_at").alias("day"),
        "seq",
        "id",
        before.alias("from_priority"),
        F.col("priority").alias("to_priority"),
        "assigned_to",
        "op",
    )
    raised = (F.col("op") == "update") & (priority_rank(F.col("to_priority")) < priority_rank(F.col("from_priority")))
    return out.where(raised).drop("op")


def backlog_flow(tasks: DataFrame, changes: DataFrame, first_day: dt.date, last_day: dt.date,
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Open tasks per day and department: at the start and end of the day, entered, departed and completed.

    A day compares the table at its start with that at its end (UTC). Open is
    the dashboard rule. A task enters a department's open work when it is new,
    reopened or moved in, and departs when it is closed, deleted or moved away;
    what happens and is undone within the day doesn't count. ``completed``
    counts departed tasks that end the day as Completed, in any department.

    A task's states at the day ends are compared with their neighbours, at most
    one row per task and day; these collapse into few (department, span)
    profiles before they are spread over the days.
    """
    eve = first_day - dt.timedelta(days=1)
    states = daily_versions(tasks, changes, eve, last_day, block, fields=("department", "status"))
    by_day = Window.partitionBy("id").orderBy("day_from")
    seen = F.struct("day_from", "day_to", "department", open_or_null().alias("open"), is_completed().alias("done"))
    near = states.select("id", "day_from", seen.alias("own")).select(
        "own", F.lag("own").over(by_day).alias("last"), F.lead("own").over(by_day).alias("next"))
    went_on = F.col("next.day_from") == F.date_add("own.day_to", 1)
    came_from = F.col("last.day_to") == F.date_sub("own.day_from", 1)
    same = lambda other: F.col(f"{other}.open") & F.col(f"{other}.department").eqNullSafe(F.col("own.department"))
    spans = near.where("own.open").select(
        "own.department", "own.day_from", "own.day_to",
        (~F.coalesce(came_from & same("last"), F.lit(False))).alias("enters"),
        (~F.coalesce(went_on & same("next"), F.lit(False))).alias("departs"),
        F.coalesce(went_on & F.col("next.done"), F.lit(False)).alias("done"),
    )
    few = spans.groupBy(*spans.columns).agg(F.count(F.lit(1)).alias("n"))
    until = F.least(F.date_add("day_to", 1), F.lit(last_day))
    from_day = F.greatest("day_from", F.lit(first_day))
    days = few.where(from_day <= until).withColumn("day", F.explode(F.sequence(from_day, until)))
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")
    started, over = F.col("day") == F.col("day_from"), F.col("day") > F.col("day_to")
    return days.groupBy("day", "department").agg(
        total(~started).alias("opening"),
        total(started & F.col("enters")).alias("entered"),
        total(over & F.col("departs")).alias("departed"),
        total(over & F.col("done")).alias("completed"),
        total(~over).alias("closing"),
    )
