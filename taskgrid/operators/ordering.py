"""Worklist order, distributed row numbering and top-k.

The worklist order is priority rank, then due date with nulls last, then id.
Because id is unique the order is total, which makes every numbering below
deterministic and repeatable after a lost executor.

``with_position`` numbers rows 1..n in a given order without moving all rows
into one partition (which a window with only an ORDER BY would do): rows are
range-partitioned and sorted, each partition numbers its rows locally, and a
tiny table of per-partition counts turns local numbers into global ones.

The range partitioner samples its bounds at random, so two evaluations of the
same range shuffle may cut the data differently. The numbered rows are
therefore one checkpointed dataset (written to the shared checkpoint folder
on the first action): the counts and the final rows both come from that one
RDD, whose partitioning is fixed once, and later reads or retries use the
written copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.functions.scoring import priority_rank
from taskgrid.session import checkpoint_root


def worklist_order(prefix: str = "") -> list[Column]:
    """Sort keys of the worklist: priority rank, due date (nulls last), id."""
    return [
        priority_rank(F.col(f"{prefix}priority")).asc(),
        F.col(f"{prefix}due_date").asc_nulls_last(),
        F.col(f"{prefix}id").asc(),
    ]


def _num_partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column numbering rows in ``order`` (within each ``by`` group).

    ``order`` must be a total order within each group (end it with a unique key).
    Cost: one range shuffle (the one a global sort needs), one checkpoint
    write of the sorted rows, and an aggregate of one row per (partition,
    group) that is joined back. A hot group is spread over several range
    partitions, so no task holds a whole group. Nothing runs until an action.
    """
    by = list(by)
    n = _num_partitions(df, num_partitions)
    keys = [F.col(c).asc() for c in by] + list(order)
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_row", F.monotonically_increasing_id())
        .checkpoint(eager=False)
    )
    stats = ranged.groupBy("_pos_part", *by).agg(
        F.count(F.lit(1)).alias("_pos_n"), F.min("_pos_row").alias("_pos_first")
    )
    # Running totals over the counts: per group at most one row per partition
    # (without groups, exactly one row per partition), so this window is small.
    before = Window.partitionBy(*by).orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_pos_offset", F.coalesce(F.sum("_pos_n").over(before), F.lit(0))).drop("_pos_n")
    if not by:
        # One row per partition: the size is bounded by the partition count.
        joined = ranged.join(F.broadcast(stats), "_pos_part")
    else:
        s = stats.alias("_pos_stats")
        cond = F.col("_pos_r._pos_part") == F.col("_pos_stats._pos_part")
        for c in by:
            cond = cond & F.col(f"_pos_r.{c}").eqNullSafe(F.col(f"_pos_stats.{c}"))
        joined = ranged.alias("_pos_r").join(s, cond).select(
            "_pos_r.*", "_pos_stats._pos_first", "_pos_stats._pos_offset"
        )
    position = F.col("_pos_offset") + (F.col("_pos_row") - F.col("_pos_first")) + F.lit(1)
    return joined.withColumn(name, position.cast("long")).drop(
        "_pos_part", "_pos_row", "_pos_first", "_pos_offset"
    )


def with_positions(df: DataFrame, order: Sequence[Column], members: dict[str, Column], name: str = "position",
                   num_partitions: int | None = None) -> dict[str, DataFrame]:
    """Several lists of one table, each with a 1-based ``name`` column in ``order``, from a single sort.

    ``members`` says which rows belong to each list; a row in several lists is
    sorted and stored once. Each partition of the sorted rows numbers the
    members of a list as it reads them, and the list's counts in the partitions
    before are added. Cost: as :func:`with_position` without groups, whatever
    the number of lists.
    """
    flags = {label: f"_pos_in_{i}" for i, label in enumerate(members)}
    flagged = df.select("*", *[F.coalesce(members[label], F.lit(False)).alias(flag) for label, flag in flags.items()])
    checkpoint_root(df.sparkSession)
    ranged = (
        flagged.where(F.array_contains(F.array(*flags.values()), True))
        .repartitionByRange(_num_partitions(df, num_partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos_part", F.spark_partition_id())
        .checkpoint(eager=False)
    )
    counts = ranged.groupBy("_pos_part").agg(*[F.count_if(flag).alias(flag) for flag in flags.values()])
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the size is bounded by the partition count.
    offsets = counts.select("_pos_part", *[F.coalesce(F.sum(flag).over(before), F.lit(0)).alias(flag) for flag in flags.values()])
    in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # its upper bits number the partition

    def numbered(flag: str) -> DataFrame:
        rows = ranged.where(flag).drop(*flags.values()).withColumn("_pos_row", in_partition)
        offset = offsets.select("_pos_part", F.col(flag).alias("_pos_offset"))
        position = (F.col("_pos_offset") + F.col("_pos_row") + 1).cast("long")
        return rows.join(F.broadcast(offset), "_pos_part").withColumn(name, position).drop("_pos_part", "_pos_row", "_pos_offset")

    return {label: numbered(flag) for label, flag in flags.items()}


def order_worklist(tasks: DataFrame, name: str = "position", columns=("id", "priority", "due_date")) -> DataFrame:
    """Tasks (projected to ``columns``) with their 1-based position in worklist order."""
    return with_position(tasks.select(*columns), worklist_order(), name=name)


def top_k(df: DataFrame, k: int, order: Sequence[Column] | None = None, name: str = "position") -> DataFrame:
    """The first k rows in ``order`` (default worklist order), numbered 1..k.

    Planned as a distributed top-k (each partition keeps its best k), so only
    k rows per partition ever reach the final step.
    """
    order = list(order) if order is not None else worklist_order()
    best = df.orderBy(*order).limit(int(k))
    # The numbering window sees only the k rows kept by the top-k.
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
