"""Replaying the click log onto the task table.

Changes apply one at a time in ascending ``seq`` (rows with equal seq are one
change delivered several times). An insert creates an absent task, an update
overwrites the ten editable fields, a complete sets the status, a delete
removes the task; a change that finds its task in the wrong state (present for
an insert, absent for the others) does nothing.

Whether a task exists just before a change depends only on the latest earlier
insert or delete of that task (an insert always leaves it present, a delete
always absent), or on the starting table when there is none. That as-of value
is found with a blocked scan (``last_before``): the log is cut into (id, seq block) groups,
each block reports its last insert/delete, a small per-id scan over blocks
carries the state across blocks, and a window inside each block finishes the
job. A task with a third of all changes is thus spread over many blocks and
no task ever holds a whole id.

Once each change knows whether it took effect, the final table is a plain
per-id aggregation (latest effective insert, update and complete by seq),
which Spark pre-aggregates on the map side, so hot ids cost nothing extra.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.vocab import COMPLETED, EDITABLE_FIELDS, OP_COMPLETE, OP_DELETE, OP_INSERT, OP_UPDATE, TASK_COLUMNS

# Seq values per scan block; bounds the rows one window task sees per id.
DEFAULT_BLOCK = 1 << 20

def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz")))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per seq with the number of copies delivered.

    Rows sharing a seq are exact copies, so any copy represents the change.
    """
    cols = [c for c in changes.columns if c != "seq"]
    return changes.groupBy("seq").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    )


def last_before(events: DataFrame, value: Column, block: int = DEFAULT_BLOCK, key: str = "id",
                defaults: DataFrame | None = None) -> DataFrame:
    """``events`` with ``_before``: the last non-null ``value`` of the same key at a strictly smaller seq.

    A blocked scan: events are cut into (key, seq block) groups; each block
    reports its last value, a small per-key scan over blocks carries values
    across blocks, and a window inside each block finishes the job, so no task
    holds all events of a hot key. ``defaults`` (one row per key) is joined to
    the per-block table, never to the events themselves.
    """
    ev = events.withColumn("_blk", F.floor(F.col("seq") / F.lit(block)).cast("long")).withColumn("_val", value)
    block_last = ev.where(F.col("_val").isNotNull()).groupBy(key, "_blk").agg(
        F.max_by("_val", F.col("seq")).alias("_state")
    )
    pairs = ev.select(key, "_blk").distinct()
    state_type = block_last.schema["_state"].dataType
    marks = pairs.select(key, "_blk", F.lit(0).alias("_kind"), F.lit(None).cast(state_type).alias("_state"))
    marks = marks.unionByName(block_last.select(key, "_blk", F.lit(1).alias("_kind"), "_state"))
    earlier = Window.partitionBy(key).orderBy("_blk", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        marks.withColumn("_carry", F.last("_state", ignorenulls=True).over(earlier))
        .where(F.col("_kind") == 0)
        .select(key, "_blk", "_carry")
    )
    if defaults is not None:
        carry = carry.join(defaults, key, "left")
    before = Window.partitionBy(key, "_blk").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    scanned = ev.join(carry, [key, "_blk"]).withColumn(
        "_before", F.coalesce(F.last("_val", ignorenulls=True).over(before), F.col("_carry"))
    )
    return scanned.drop("_blk", "_val", "_carry")


def with_effect(tasks: DataFrame, changes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The changes with ``setter_before``, ``exists_before`` and ``effective``.

    ``setter_before`` is the latest earlier insert or delete of the same task
    as a struct (present, seq, at, department), null when there is none;
    ``exists_before`` follows from it, or from the starting table ``tasks``
    (only its ids are read) when it is null. Delivered copies of a change
    (equal seq) may be present: the scan looks only at strictly smaller seq
    values, so copies get the same flags as the original.
    """
    setter = F.when(
        F.col("op").isin(OP_INSERT, OP_DELETE),
        F.struct(
            (F.col("op") == F.lit(OP_INSERT)).alias("present"),
            F.col("seq").alias("seq"),
            F.col("changed_at").alias("at"),
            F.col("department").alias("department"),
        ),
    )
    initial = tasks.select("id").distinct().withColumn("_initial", F.lit(True))
    scanned = last_before(changes, setter, block, defaults=initial).withColumnRenamed("_before", "setter_before")
    exists = F.coalesce(F.col("setter_before.present"), F.col("_initial"), F.lit(False))
    effective = (
        F.when(F.col("op") == OP_INSERT, ~F.col("exists_before"))
        .when(F.col("op").isin(OP_UPDATE, OP_COMPLETE, OP_DELETE), F.col("exists_before"))
        .otherwise(F.lit(False))
    )
    return (
        scanned.withColumn("exists_before", exists)
        .withColumn("effective", F.coalesce(effective, F.lit(False)))
        .drop("_initial")
    )


def _fields_struct(extra: list[str], fields=EDITABLE_FIELDS) -> Column:
    return F.struct(*[F.col(c) for c in tuple(fields) + tuple(extra)])


def _latest(cond: Column, value: Column) -> Column:
    """Value of the row with the highest seq among rows meeting ``cond``."""
    return F.max_by(F.when(cond, value), F.when(cond, F.col("seq")))


def change_summary(effects: DataFrame, keys: tuple[str, ...] = ("id",), fields=EDITABLE_FIELDS) -> DataFrame:
    """Per key: the latest effective insert/delete, insert, update and complete.

    ``fields`` limits the editable fields carried (a caller that needs only a
    few, such as the counters, keeps the shuffled rows small).
    """
    eff = effects.where(F.col("effective"))
    op = F.col("op")
    return eff.groupBy(*keys).agg(
        _latest(op.isin(OP_INSERT, OP_DELETE), F.struct((op == OP_INSERT).alias("present"), F.col("seq"))).alias(
            "_setter"
        ),
        _latest(op == OP_INSERT, _fields_struct(["changed_at", "seq"], fields)).alias("_ins"),
        _latest(op == OP_UPDATE, _fields_struct(["seq"], fields)).alias("_upd"),
        F.max(F.when(op == OP_COMPLETE, F.col("seq"))).alias("_cmp_seq"),
        F.max_by(F.col("changed_at"), F.col("seq")).alias("_last_at"),
    )


def resolve_state(tasks: DataFrame, summary: DataFrame, keep: tuple[str, ...] = (), fields=EDITABLE_FIELDS) -> DataFrame:
    """The table after the summarised changes: 13 columns, existing tasks only.

    ``keep`` names extra summary columns to carry through (for example the day
    of a per-day summary, which then yields one state per task and day).
    ``fields`` must match the summary's; only those editable fields are output.
    """
    columns = ("id",) + tuple(fields) + TASK_COLUMNS[-2:]
    t = tasks.select(*[F.col(c).alias(f"_t_{c}") for c in columns])
    joined = t.join(summary, F.col("_t_id") == F.col("id"), "full_outer")
    task_id = F.coalesce(F.col("id"), F.col("_t_id"))
    present = F.coalesce(F.col("_setter.present"), F.col("_t_id").isNotNull())
    from_insert = F.col("_setter").isNotNull()
    base_seq = F.when(from_insert, F.col("_ins.seq")).otherwise(F.lit(None).cast("long"))
    upd_applies = F.col("_upd").isNotNull() & (base_seq.isNull() | (F.col("_upd.seq") > base_seq))
    last_edit_seq = F.greatest(F.when(upd_applies, F.col("_upd.seq")), base_seq)
    completes = F.col("_cmp_seq").isNotNull() & (last_edit_seq.isNull() | (F.col("_cmp_seq") > last_edit_seq))

    def field(name: str) -> Column:
        base = F.when(from_insert, F.col(f"_ins.{name}")).otherwise(F.col(f"_t_{name}"))
        value = F.when(upd_applies, F.col(f"_upd.{name}")).otherwise(base)
        if name == "status":
            value = F.when(completes, F.lit(COMPLETED)).otherwise(value)
        return value.alias(name)

    created = F.when(from_insert, F.col("_ins.changed_at")).otherwise(F.col("_t_created_at"))
    updated = F.coalesce(F.col("_last_at"), F.col("_t_updated_at"))
    return joined.where(present).select(
        task_id.alias("id"),
        *[field(c) for c in fields],
        created.alias("created_at"),
        updated.alias("updated_at"),
        *[F.col(c) for c in keep],
    )


def apply_changes(tasks: DataFrame, changes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The table after replaying ``changes`` onto ``tasks`` in seq order.

    Copies of a change need no removal first: every summary keeps the latest
    change by seq, which copies do not alter.
    """
    effects = with_effect(tasks, changes, block)
    return resolve_state(tasks, change_summary(effects))


def snapshot_at(tasks: DataFrame, changes: DataFrame, t: dt.datetime, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The table as it stood at time ``t``: only changes with changed_at <= t apply."""
    return apply_changes(tasks, changes.where(F.col("changed_at") <= F.lit(t)), block)


def change_audit(tasks: DataFrame, changes: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per distinct seq: id, op, copies delivered and whether it took effect."""
    effects = with_effect(tasks, distinct_changes(changes), block)
    return effects.select("seq", "id", "op", F.col("copies").cast("long").alias("copies"), "effective")


# --- bulk forms of single mutations ---------------------------------------

def update_tasks(tasks: DataFrame, updates: DataFrame) -> DataFrame:
    """Per id the update with the highest seq overwrites all ten fields (null clears).

    Updates to unknown ids do nothing. The latest update per id is found by a
    partial aggregation, so the join below sees one row per id.
    """
    latest = updates.groupBy("id").agg(
        F.max_by(_fields_struct(["changed_at"]), F.col("seq")).alias("_upd")
    )
    joined = tasks.join(latest, "id", "left")
    hit = F.col("_upd").isNotNull()
    return joined.select(
        "id",
        *[F.when(hit, F.col(f"_upd.{c}")).otherwise(F.col(c)).alias(c) for c in EDITABLE_FIELDS],
        "created_at",
        F.when(hit, F.col("_upd.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


class DuplicatePatchError(ValueError):
    """A patch table names the same task more than once."""


def apply_patches(tasks: DataFrame, patches: DataFrame, now) -> DataFrame:
    """Overwrite, per id, the editable columns a patch table supplies, and stamp updated_at.

    Only the editable columns present in ``patches`` change; a null in them
    clears the value; no trimming or checks. Unknown ids do nothing. Patch
    ids must be unique (a repeated id would make the result depend on which
    patch wins), which is checked with one aggregation first.
    """
    supplied = [c for c in EDITABLE_FIELDS if c in patches.columns]
    repeated = patches.groupBy("id").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicatePatchError(f"patch table names task {repeated[0]['id']} more than once")
    p = patches.select("id", *[F.col(c).alias(f"_p_{c}") for c in supplied], F.lit(True).alias("_hit"))
    joined = tasks.join(p, "id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    stamp = F.lit(now).cast("timestamp")
    return joined.select(
        *[
            F.when(hit, F.col(f"_p_{c}")).otherwise(F.col(c)).alias(c) if c in supplied
            else F.when(hit, stamp).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in TASK_COLUMNS
        ]
    )


def complete_tasks(tasks: DataFrame, completions: DataFrame) -> DataFrame:
    """Named tasks become Completed (whatever the old status), stamped with the latest click."""
    latest = completions.groupBy("id").agg(F.max("changed_at").alias("_done_at"))
    joined = tasks.join(latest, "id", "left")
    hit = F.col("_done_at").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.lit(COMPLETED)).otherwise(F.col(c)).alias(c) if c == "status"
            else F.when(hit, F.col("_done_at")).otherwise(F.col(c)).alias(c) if c == "updated_at"
            else F.col(c)
            for c in TASK_COLUMNS
        ]
    )


def delete_tasks(tasks: DataFrame, deletions: DataFrame) -> DataFrame:
    """Tasks whose id is named by no deletion; repeated deletions count once."""
    ids = deletions.select("id").where(F.col("id").isNotNull()).distinct()
    return tasks.join(ids, "id", "left_anti")


def ops(changes: DataFrame, op: str) -> DataFrame:
    return changes.where(F.col("op") == F.lit(op))
