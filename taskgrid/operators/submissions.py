"""The Add Task form at scale: validate, normalise, number and append submissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.functions.scoring import as_date
from taskgrid.functions.text import is_blank, strip_text
from taskgrid.operators.ordering import with_position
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


def reject_reason() -> Column:
    """First failing check of a submission, or null when it is accepted.

    Blank title, then blank assignee (null counts as blank), then a non-null
    department, priority or status outside the form's vocabulary.
    """
    def off_list(c: str, values) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).isin(*values)

    return (
        F.when(is_blank("title"), F.lit("blank_title"))
        .when(is_blank("assigned_to"), F.lit("blank_assignee"))
        .when(off_list("department", DEPARTMENTS), F.lit("bad_department"))
        .when(off_list("priority", PRIORITIES), F.lit("bad_priority"))
        .when(off_list("status", STATUSES), F.lit("bad_status"))
    )


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """(submission_id, reject_reason) for every submission; double submits are checked alone."""
    return submissions.select("submission_id", reject_reason().alias("reject_reason"))


def accepted(submissions: DataFrame) -> DataFrame:
    return submissions.where(reject_reason().isNull())


def rejected(submissions: DataFrame) -> DataFrame:
    """The quarantine: rejected submissions with their reason."""
    return submissions.withColumn("reject_reason", reject_reason()).where(F.col("reject_reason").isNotNull())


def normalize_submissions(submissions: DataFrame, as_of: dt.date) -> DataFrame:
    """Strip text (null becomes ''), fill form defaults; off-list values are kept."""
    day = as_date(as_of)

    def text(c: str) -> Column:
        return F.coalesce(strip_text(c), F.lit("")).alias(c)

    return submissions.select(
        "submission_id",
        text("title"),
        text("description"),
        F.coalesce("department", F.lit(DEFAULT_DEPARTMENT)).alias("department"),
        text("assigned_to"),
        F.coalesce("priority", F.lit(DEFAULT_PRIORITY)).alias("priority"),
        F.coalesce("start_date", day).alias("start_date"),
        F.coalesce("due_date", day).alias("due_date"),
        F.col("follow_up_date"),
        F.coalesce("status", F.lit(DEFAULT_STATUS)).alias("status"),
        text("remarks"),
    )


def assign_ids(submissions: DataFrame, next_id: int) -> DataFrame:
    """(submission_id, id) for accepted submissions: next_id, next_id + 1, ... in submission order.

    Numbering is distributed (range-partitioned by submission_id), so no
    single task numbers all submissions.
    """
    ranked = with_position(accepted(submissions).select("submission_id"), [F.col("submission_id").asc()], name="_n")
    return ranked.select("submission_id", (F.lit(int(next_id)) + F.col("_n") - F.lit(1)).cast("long").alias("id"))


def new_task_rows(submissions: DataFrame, as_of: dt.date, next_id: int, now: dt.datetime) -> DataFrame:
    """Accepted submissions as task rows with fresh ids and both timestamps = now."""
    ids = assign_ids(submissions, next_id)
    rows = normalize_submissions(accepted(submissions), as_of).join(ids, "submission_id")
    stamp = F.lit(now).cast("timestamp")
    return rows.select("id", *EDITABLE_FIELDS, stamp.alias("created_at"), stamp.alias("updated_at"))


def add_tasks(tasks: DataFrame, submissions: DataFrame, as_of: dt.date, next_id: int, now: dt.datetime) -> DataFrame:
    """The next snapshot: every task unchanged plus the accepted submissions."""
    return tasks.select(*TASK_COLUMNS).unionByName(new_task_rows(submissions, as_of, next_id, now))


def double_submits(submissions: DataFrame, window: int = 10, block_seconds: int = 3600) -> DataFrame:
    """(submission_id, original_id) for every submission that repeats an equal one sent at most ``window`` seconds before.

    Equal means all ten form fields as submitted: null differs from '', and
    case and white space count. Each repeat names the first submission of its
    chain, so three clicks with 8 seconds between them give two rows with the
    same ``original_id``.

    A form that very many people send is cut into blocks of ``block_seconds``.
    Only the last time and the last first-of-chain pass from block to block, so
    chains may cross blocks and no task holds every copy of a common form.
    """
    form = F.sha2(F.to_json(F.struct(*EDITABLE_FIELDS), {"ignoreNullFields": "false"}), 256)
    sent = submissions.select("submission_id", form.alias("form"), F.unix_micros("submitted_at").alias("at"))
    sent = sent.withColumn("block", F.floor(F.col("at") / F.lit(block_seconds * 1_000_000)).cast("long"))
    order = Window.partitionBy("form", "block").orderBy("at", "submission_id")
    apart = F.lit(window * 1_000_000)
    rows = sent.withColumn("gap", F.col("at") - F.lag("at").over(order))
    # Whether the first row of a block starts a chain is known only from the blocks before.
    blocks = rows.groupBy("form", "block").agg(
        F.min(F.struct("at", "submission_id")).alias("first"),
        F.max("at").alias("last_at"),
        F.max(F.when(F.col("gap") > apart, F.struct("at", "submission_id"))).alias("start"),
    )
    by_block = Window.partitionBy("form").orderBy("block")
    opens = F.coalesce(F.col("first.at") - F.lag("last_at").over(by_block) > apart, F.lit(True))
    blocks = blocks.withColumn("opens", opens).withColumn("start", F.coalesce("start", F.when(F.col("opens"), F.col("first"))))
    carried = blocks.select(
        "form", "block", F.when(F.col("opens"), F.col("first.submission_id")).alias("opened"),
        F.last("start.submission_id", ignorenulls=True).over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    starts = F.when(F.col("gap") > apart, F.col("submission_id"))
    in_block = F.last(starts, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    chained = rows.withColumn("start", in_block).join(carried, ["form", "block"])
    return chained.select("submission_id", F.coalesce("start", "opened", "before").alias("original_id")).where("submission_id <> original_id")
