"""Nearest neighbours by randomly rotated one-bit codes.

A random rotation spreads a vector's length evenly over its coordinates; only
their signs are kept, packed into bits. The inner product of a vector with its
own code is stored as the correction: divided by it, the product of the code
with a rotated query estimates the cosine without bias, and the error has a known
size. For each query the bounds show which vectors can still be among the
nearest, and only these are computed from the vectors themselves.

Short vectors are padded with zeros before the rotation, since the error shrinks
with the number of bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.llm.block_pairs import every_pair, leading
from taskgrid.llm.tables import saved

LEAST_BITS = 256
DEVIATIONS = 3.5  # width of the error bound in standard deviations of the estimate
QUERIES, VECTORS = 1024, 8192  # rows in a block
AT_ONCE = 64  # queries whose estimates are held at once
FOUND = "query long, node long, first long, score double"


@lru_cache
def rotation(size: int) -> np.ndarray:
    """The first ``size`` columns of a random rotation in LEAST_BITS dimensions or more; always the same for a size."""
    bits = max(LEAST_BITS, -(-size // 8) * 8)
    return np.linalg.qr(np.random.default_rng(size).standard_normal((bits, size)))[0].astype(np.float32)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]).astype(np.float64).reshape(len(column), -1)


def lengths(v: np.ndarray) -> np.ndarray:
    most = np.abs(v).max(axis=1)
    return most * np.linalg.norm(v / most[:, None], axis=1)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the packed sign bits and the correction of each vector."""
    for batch in batches:
        bits, factor = [], []
        for v in batch.column("vector"):
            v = v.values.to_numpy().astype(np.float64)
            turned = rotation(len(v)) @ (v / lengths(v[None])[0])
            bits.append(np.packbits(turned > 0).tobytes())
            factor.append(np.abs(turned).sum() / math.sqrt(len(turned)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bits, pa.binary()), pa.array(factor, pa.float64())], [*batch.schema.names, "bits", "factor"])


def index_vectors(rows: DataFrame, vec_id: str, vector: str, ids: int) -> DataFrame:
    """The stored index: one row per different vector, with its code, its correction and its ``ids`` smallest ids.

    Left out are rows without an id and vectors that are null, empty or zero or
    hold null or non-finite components.
    """
    parts = F.col("vector")
    sound = (F.size(parts) > 0) & F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(parts, lambda x: x != 0)
    given = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(F.col("id").isNotNull() & sound)
    # The rank limit also holds before the shuffle, so a vector that very many rows share is not gathered.
    few = given.withColumn("place", F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= ids)
    nodes = few.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")).select(
        F.monotonically_increasing_id().alias("node"), F.size("vector").alias("size"), "ids", "vector")
    return saved(nodes.mapInArrow(_encoded, "node long, size int, ids array<long>, vector array<double>, bits binary, factor double"), "vector-index")


def _nearest(queries: pa.Table, table: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows of a block that are nearest to each query; of equally near ones those with the smallest ids."""
    out: list[list[np.ndarray]] = [[], [], [], []]
    if len(queries) and len(table):
        q, v = matrix(queries["vector"]), matrix(table["vector"])
        q_length, v_length, turn = lengths(q), lengths(v), rotation(v.shape[1])
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(len(v), -1)
        codes = (np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(len(turn)))
        factor, first = table["factor"].to_numpy(), table["first"].to_numpy()
        error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(len(turn) - 1)
        nodes, asked = table["node"].to_numpy(), queries["node"].to_numpy()
        for at in range(0, len(q), AT_ONCE):
            part = q[at : at + AT_ONCE]
            estimate = ((part / q_length[at : at + AT_ONCE, None]).astype(np.float32) @ turn.T @ codes.T) / factor
            surely = np.partition(estimate - error, -min(k, len(v)), axis=1)[:, -min(k, len(v))]
            row, col = np.nonzero(estimate + error >= surely[:, None])
            score = np.concatenate([np.einsum("ij,ij->i", part[row[i : i + 65536]], v[col[i : i + 65536]]) for i in range(0, len(row), 65536)])
            score /= q_length[at + row] * v_length[col]
            best = leading(row, score, first[col], k)
            for values, more in zip(out, (asked[at + row[best]], nodes[col[best]], first[col[best]], score[best])):
                values.append(more)
    kinds = (np.int64, np.int64, np.int64, np.float64)
    return pa.table({f.split()[0]: np.concatenate([np.zeros(0, t), *x]) for f, x, t in zip(FOUND.split(", "), out, kinds)})


def nearest(rows: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other rows with the largest cosine, ties to the smaller id.

    Queries are the rows whose ``is_query`` holds. The scores are computed from
    the vectors in double precision; a neighbour is missed only if its estimate
    is off by more than DEVIATIONS standard deviations. Each different vector is
    compared once, however many rows carry it. A row that repeats an id and
    vector counts once, and a query never finds its own id. Vectors that are
    null, empty or zero or hold null or non-finite components take no part, and
    vectors of another length than the query's are not compared with it. A
    query with fewer than ``k`` candidates returns them all.
    """
    index = index_vectors(rows, vec_id, vector, k + 1)
    asked = rows.where(is_query).select(F.col(vec_id).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("vector")).distinct()
    asked = saved(asked.where("query_id IS NOT NULL").join(index.select("vector", "node"), "vector").select("query_id", "node"), "vector-queries")
    queries = index.join(asked.select("node").distinct(), "node", "left_semi").select("node", "size", "vector")
    table = index.select("node", "size", F.col("ids")[0].alias("first"), "vector", "bits", "factor")
    # A query's own vector is among the k + 1 nearest, with other rows that carry it.
    found = every_pair(queries, table, "node", "node", (QUERIES, VECTORS), partial(_nearest, k=k + 1), FOUND, by=("size",))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    lists = best.join(index.select("node", "ids"), "node").groupBy(F.col("query").alias("node")).agg(F.collect_list(F.struct("score", "ids")).alias("near"))
    # At most (k + 1) ** 2 ids per query are left, so they are ranked inside its row.
    each = F.flatten(F.transform("near", lambda n: F.transform(n["ids"], lambda i: F.struct((-n["score"]).alias("far"), i.alias("id")))))
    ranked = asked.join(lists, "node").select("query_id", F.array_sort(each).alias("near")).select(
        "query_id", F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k).alias("near"))
    return ranked.select("query_id", F.posexplode("near").alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("found.id").alias("vec_id"), (-F.col("found.far")).alias("score"))
