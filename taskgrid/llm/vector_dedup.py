"""Near-duplicate embeddings by randomly rotated binary codes.

A random rotation spreads a vector's length evenly over its coordinates, and
the signs of these are its code. With one stored factor per vector, the inner
product of a code and a rotated query estimates the cosine without bias, and a
bound on the error is known. Only pairs whose upper bound reaches the limit are
computed again from the vectors, in double precision.

Groups of sign bits from several rotations also serve as keys: vectors that
agree in one whole group are compared. The number of bits grows with the table,
so groups stay small; the number of keys follows from the recall wanted at the
limit itself. Closer pairs are found more surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskgrid.llm.arrow_tools import run_starts, whole_runs
from taskgrid.llm.components import components
from taskgrid.llm.tables import saved

BLOCK = 1024
GROUP_SIZE = 16
DEVIATIONS = 4.0  # width of the confidence bound in standard deviations of the estimate


def rotation(size: int, number: int) -> np.ndarray:
    """A random orthogonal matrix; the same for the same size and number."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def key_plan(rows: int, least: float, recall: float) -> tuple[int, int]:
    """(bits, keys): bits per key for groups of about GROUP_SIZE, and keys enough to find pairs at the limit."""
    bits = max(4, math.ceil(math.log2(max(rows, 1) / GROUP_SIZE + 1)))
    agree = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def unit(vectors: list, kind=np.float64) -> np.ndarray:
    v = np.array(vectors, np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return (v / np.linalg.norm(v, axis=1, keepdims=True)).astype(kind)


def _keys(batches: Iterator[pa.RecordBatch], bits: int, keys: int) -> Iterator[pa.RecordBatch]:
    """One row per vector and key."""
    turns: dict[int, np.ndarray] = {}
    for batch in batches:
        nodes, vectors = batch.column("node").to_numpy(), batch.column("vector").to_pylist()
        sizes = np.array([len(v) for v in vectors], np.int64)
        for size in np.unique(sizes):
            if size not in turns:
                turns[size] = np.concatenate([rotation(int(size), i + 1) for i in range(-(-bits * keys // int(size)))])[: bits * keys]
            rows = np.flatnonzero(sizes == size)
            signs = (unit([vectors[i] for i in rows]) @ turns[size].T > 0).reshape(len(rows), keys, bits)
            values = signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))
            values = (values << 16) + size * 0x9E3779B97F4A + np.arange(keys)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(nodes[rows], keys)), pa.array(values.ravel()), pa.array(np.repeat(values, keys, axis=0).astype("<i8").view(f"V{8 * keys}").ravel().tolist(), pa.binary())],
                ["node", "key", "keys"])


def compared(v: np.ndarray, turn: np.ndarray, least: float) -> np.ndarray:
    """Boolean matrix of the pairs with cosine ``least`` or more: estimated from codes, then computed where that can't decide."""
    turned = v @ turn.T
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(v.shape[1])
    factor = (codes * turned).sum(axis=1)
    spread = np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, v.shape[1] - 1))
    near = (turned @ codes.T) / factor + DEVIATIONS * spread >= least
    near &= near.T
    left, right = np.nonzero(np.triu(near, 1))
    linked = np.zeros(near.shape, bool)
    for i in range(0, len(left), 1 << 16):
        a, b = left[i : i + (1 << 16)], right[i : i + (1 << 16)]
        linked[a, b] = np.einsum("ij,ij->i", v[a], v[b]) >= least
    return linked | linked.T


def tree(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the matrix connects, one fewer than the members of each part."""
    apart, reached, out = np.arange(len(linked)), [], []
    while len(apart):
        here = reached.pop() if reached else apart[0]
        apart = apart[apart != here]
        near = linked[here, apart]
        found = apart[near]
        out += [(here, x) for x in found]
        reached.extend(found)
        apart = apart[~near]
    return out


def _links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each group the number of vectors each node links to, and a tree of links; a pair counts under its first common key."""
    turns: dict[int, np.ndarray] = {}
    for table in whole_runs(batches, ["key", "low", "high"]):
        key, low, high = (table[c].to_numpy() for c in ("key", "low", "high"))
        starts = run_starts(key, low, high)
        a, b, n = [], [], []
        for start, stop in zip(starts, np.append(starts[1:], len(key))):
            if stop - start < 2:
                continue
            run = table.slice(start, stop - start)
            v = unit(run["vector"].to_pylist())
            if v.shape[1] not in turns:
                turns[v.shape[1]] = rotation(v.shape[1], 0)
            linked = compared(v, turns[v.shape[1]], least)
            if low[start] != high[start]:
                mine = run["mine"].to_numpy()
                linked &= mine[:, None] != mine
            i, j = np.nonzero(np.triu(linked))
            if not len(i):
                continue
            keys = np.frombuffer(b"".join(run["keys"].to_pylist()), "<i8").reshape(stop - start, -1)
            for at in range(0, len(i), 1 << 16):
                x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
                same = keys[x] == keys[y]
                late = keys[x, same.argmax(axis=1)] != key[start]
                linked[x[late], y[late]] = linked[y[late], x[late]] = False
            nodes, copies = run["node"].to_numpy(), run["copies"].to_numpy()
            counts = linked @ copies
            some, pairs = np.flatnonzero(counts), np.array(tree(linked), np.int64).reshape(-1, 2)
            a += [nodes[some], nodes[pairs[:, 0]]]
            b += [np.full(len(some), -1), nodes[pairs[:, 1]]]
            n += [counts[some], np.zeros(len(pairs), np.int64)]
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (a, b, n)], ["a", "b", "links"])


def near_duplicate_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", least: float = 0.9, recall: float = 0.98) -> DataFrame:
    """One row per row of ``rows``: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows whose cosine with this one is at least
    ``least``; ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks the rows that carry it. No pair below ``least`` is linked.
    A pair exactly at the limit is found with probability ``recall``. Vectors
    that are null, empty or zero or have null or non-finite parts, and vectors
    of different lengths, link with nothing. Equal vectors are compared once
    and count as often as they occur.
    """
    parts = F.col("vector")
    sound = F.size(parts) > 0, F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.exists(parts, lambda x: x != 0)
    given = rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    good = F.coalesce(sound[0] & sound[1] & sound[2], F.lit(False))
    distinct = saved(
        given.where(good).groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least_id"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")
    bits, keys = key_plan(distinct.count(), least, recall)
    keyed = distinct.select("node", "vector").mapInArrow(partial(_keys, bits=bits, keys=keys), "node long, key long, keys binary")
    shared = keyed.groupBy("key").count().where("count > 1")
    # A key with more than BLOCK vectors is split: each pair of its blocks is a group of its own.
    groups = (
        keyed.join(shared, "key")
        .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", "key", "keys", "mine", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"))
        .join(distinct, "node")
    )
    by = ["key", "low", "high"]
    found = saved(groups.repartition(*by).sortWithinPartitions(*by).mapInArrow(partial(_links, least=least), "a long, b long, links long"), "vector-links")
    counts = found.where("b < 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts_of = components(found.where("b >= 0").select("a", "b"))
    named = distinct.join(counts, "node", "left").join(parts_of, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    result = named.join(smallest, "component").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = given.where(~good).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = given.where(good).join(result, "vector").select("id", "n_links", "component_id")
    return linked.union(alone).select(F.col("id").alias(vec_id), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
