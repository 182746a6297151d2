"""The version history of every task, rebuilt from the starting table and the click log.

The tracker overwrites a task at every click. Here each click that takes effect
starts a version of its task's row, and the next one ends it. A version needs
what came before it (its number, the last full edit, the creation time) and
what comes next. As in the replay, the log is cut into (id, seq block) groups:
each block reports what it hands on, a small scan over a task's blocks carries
that across, and a window inside each block does the rest. A task with a third
of all clicks is so spread over many Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.operators.changes import DEFAULT_BLOCK, with_effect
from taskgrid.vocab import COMPLETED, EDITABLE_FIELDS, OP_COMPLETE, OP_DELETE, OP_INSERT, TASK_COLUMNS


def task_versions(tasks: DataFrame, changes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per version of a task: id, version, from_seq, to_seq, valid_from, valid_to and the other task columns.

    ``tasks`` rows are first versions and start at no known time. Inserts,
    updates and completes that take effect start a version even if they alter
    no value; a delete only ends one. ``version`` counts from 1 per id and
    counts on when a deleted id is inserted again. The versions without
    ``to_seq`` are the table after all changes. Repeated rows of a change and
    changes without effect leave no trace.
    """
    op = F.col("op")
    click = F.struct("seq", F.col("changed_at").alias("at"))
    edit = F.when(~op.isin(OP_COMPLETE, OP_DELETE), F.struct(*EDITABLE_FIELDS))
    created = F.when(op == OP_INSERT, F.col("changed_at"))
    in_block = Window.partitionBy("id", "_blk").orderBy("seq")
    events = (
        with_effect(tasks, changes, block)
        .where("effective")
        .select("id", F.floor(F.col("seq") / F.lit(block)).cast("long").alias("_blk"), "seq", "op", click.alias("_click"), edit.alias("_edit"), created.alias("_created"))
        .withColumn("_copy", F.lag("seq").over(in_block).eqNullSafe(F.col("seq")))
        .where("NOT _copy")
    )

    blocks = events.groupBy("id", "_blk").agg(
        F.count_if(op != OP_DELETE).alias("_n"),
        F.min("_click").alias("_first"),
        F.max_by("_edit", F.when(F.col("_edit").isNotNull(), F.col("seq"))).alias("_edit"),
        F.max_by("_created", F.when(F.col("_created").isNotNull(), F.col("seq"))).alias("_created"),
    )
    by_block = Window.partitionBy("id").orderBy("_blk")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        "id", "_blk",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n_before"),
        F.last("_edit", ignorenulls=True).over(earlier).alias("_edit_before"),
        F.last("_created", ignorenulls=True).over(earlier).alias("_created_before"),
        F.lead("_first").over(by_block).alias("_next_block"),
    )
    base = tasks.select("id", F.struct(*EDITABLE_FIELDS).alias("_base"), F.col("created_at").alias("_base_created"))
    carried = carried.join(base, "id", "left").select(
        "id", "_blk", "_next_block",
        (F.col("_n_before") + F.col("_base").isNotNull().cast("long")).alias("_n_before"),
        F.coalesce("_edit_before", "_base").alias("_edit_before"),
        # Only an insert gives a time here, and a starting row may lack one.
        F.coalesce("_created_before", "_base_created").alias("_created_before"),
    )

    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    state = events.join(carried, ["id", "_blk"]).select(
        "id", "op", "_click",
        (F.col("_n_before") + F.count_if(op != OP_DELETE).over(upto)).alias("version"),
        F.coalesce(F.lead("_click").over(in_block), F.col("_next_block")).alias("_end"),
        F.coalesce(F.last("_edit", ignorenulls=True).over(upto), F.col("_edit_before")).alias("_row"),
        F.coalesce(F.last("_created", ignorenulls=True).over(upto), F.col("_created_before")).alias("created_at"),
    )
    value = {c: F.col(f"_row.{c}") for c in EDITABLE_FIELDS}
    value["status"] = F.when(op == OP_COMPLETE, COMPLETED).otherwise(value["status"])
    clicked = state.where(op != OP_DELETE).select(
        "id", "version", F.col("_click.seq").alias("from_seq"), F.col("_end.seq").alias("to_seq"), F.col("_click.at").alias("valid_from"), F.col("_end.at").alias("valid_to"),
        *[value[c].alias(c) for c in EDITABLE_FIELDS], "created_at", F.col("_click.at").alias("updated_at"),
    )
    first = tasks.join(events.groupBy("id").agg(F.min("_click").alias("_end")), "id", "left").select(
        "id", F.lit(1).cast("long").alias("version"), F.lit(None).cast("long").alias("from_seq"), F.col("_end.seq").alias("to_seq"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.col("_end.at").alias("valid_to"), *TASK_COLUMNS[1:],
    )
    return first.unionByName(clicked)
