"""Comparing a set of queries with a whole table, block by block.

Both sides are cut into blocks of bounded size, and each Spark task compares one
block of queries with one block of the table. So no task holds a side whole,
and many rows that are alike only spread over more blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.llm.arrow_tools import run_starts

MOST_TASKS = 20_000


def leading(row: np.ndarray, score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores of each row stand, highest first and equal ones by ``tie``."""
    order = np.lexsort((tie, -score, row))
    starts = run_starts(row[order])
    return order[np.arange(len(row)) - np.repeat(starts, np.diff(np.append(starts, len(row)))) < k]


def block_of(row: Column, rows: int, size: int) -> tuple[Column, int]:
    """A block for each row, chosen by hash so that ``rows`` rows give about ``size`` each, and the number of blocks."""
    blocks = max(1, math.ceil(rows / size))
    return F.pmod(F.xxhash64(row), F.lit(blocks)).cast("int"), blocks


def compared_blocks(queries: DataFrame, table: DataFrame, by: list[str], pairs: int, kernel: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``kernel(queries, rows)`` for each value of the columns ``by``, which name a pair of blocks on both sides; about ``pairs`` of them."""
    tasks = max(1, min(pairs, MOST_TASKS))
    fresh = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # both sides may come from one table
    left, right = (side.repartition(tasks, *by).groupBy(*by) for side in (fresh, table))
    return left.cogroup(right).applyInArrow(kernel, schema)


def every_pair(queries: DataFrame, table: DataFrame, query_row: str, table_row: str, sizes: tuple[int, int], kernel, schema: str, by: tuple[str, ...] = ()) -> DataFrame:
    """``kernel`` for every block of ``queries`` with every block of ``table``; only rows equal in ``by`` meet."""
    own, queries_in = block_of(F.col(query_row), queries.count(), sizes[0])
    other, table_in = block_of(F.col(table_row), table.count(), sizes[1])
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.withColumn("query_block", own).withColumn("table_block", every(table_in))
    right = table.withColumn("table_block", other).withColumn("query_block", every(queries_in))
    return compared_blocks(left, right, [*by, "query_block", "table_block"], queries_in * table_in, kernel, schema)
