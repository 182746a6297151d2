"""Hard negatives: rows of another label that score almost as high for an anchor as one of its positives.

The rows of each label are ordered along a Hilbert curve, so that neighbours in
space come to lie together, and cut into Parquet blocks. Each block has a zone
map, the smallest and largest value in every dimension. Interval arithmetic on
these gives the lowest and highest score that any row of the block can have for
an anchor, and an anchor reads only blocks that can hold a score it looks for.
The bounds are exact, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.llm.block_pairs import block_of, compared_blocks, every_pair, leading
from taskgrid.llm.tables import saved
from taskgrid.llm.vector_search import lengths, matrix, rotation
from taskgrid.operators.ordering import with_position

BLOCK = 4096
ANCHORS, ZONES = 1024, 1024  # rows in a block when anchors meet zone maps
AT_ONCE = 64  # anchors whose scores are held at once
AXES, BITS = 8, 7  # the curve runs through so many random directions with so many bits each
ROW = "id long, size int, label string, vector array<double>"
ZONE = "size int, label string, no long, low array<double>, high array<double>"
WANTED = ROW + ", least double, most double, positives array<struct<id: long, score: long>>"
CHOSEN = WANTED + ", of string, no long"
SCORED = "anchor long, positive long, positive_score long, id long, score long"


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of integers below 2**bits) on a Hilbert curve, by Skilling's method."""
    x = [c.astype(np.int64) for c in points.T]
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            inside = (x[i] & q) > 0
            swapped = np.where(inside, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] = np.where(inside, x[0] ^ (q - 1), x[0] ^ swapped)
            if i:
                x[i] = x[i] ^ swapped
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turned = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turned ^= np.where(x[-1] & q, q - 1, 0)
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | (((axis ^ turned) >> b) & 1)
    return place


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each vector's place on the curve, from its direction alone."""
    for batch in batches:
        places = np.zeros(batch.num_rows, np.int64)
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            v = matrix(pa.chunked_array([batch.column("vector").take(pa.array(rows))]))
            some = np.flatnonzero(np.abs(v).max(axis=1))
            axes = np.zeros((len(v), AXES))
            axes[some] = (v[some] / lengths(v[some])[:, None]) @ rotation(int(size))[:AXES].T
            steps = (axes * np.sqrt(len(rotation(int(size)))) / 3 + 1) * (1 << (BITS - 1))  # three standard deviations to each side
            places[rows] = hilbert(np.clip(steps, 0, (1 << BITS) - 1), BITS)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])


def _zone(block: pa.Table) -> pa.Table:
    v = matrix(block["vector"])
    ends = [pa.array([x], pa.list_(pa.float64())) for x in (v.min(axis=0), v.max(axis=0))]
    return pa.table([*(block[c].slice(0, 1) for c in ("size", "label", "no")), *ends], ["size", "label", "no", "low", "high"])


def _to_read(anchors: pa.Table, zones: pa.Table, same: bool) -> pa.Table:
    """Each anchor once for every block of its own label, or of the others, in which a score from ``least`` to ``most`` is possible."""
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if len(anchors) and len(zones):
        v, low, high = matrix(anchors["vector"]), matrix(zones["low"]), matrix(zones["high"])
        up, down = np.maximum(v, 0), np.minimum(v, 0)
        possible = (up @ high.T + down @ low.T >= anchors["least"].to_numpy()[:, None]) & (up @ low.T + down @ high.T <= anchors["most"].to_numpy()[:, None])
        own = np.array(anchors["label"].to_pylist(), object)[:, None] == np.array(zones["label"].to_pylist(), object)
        found = np.nonzero(possible & (own == same))
        a, b = [found[0]], [found[1]]
    left, right = anchors.take(pa.array(a[0])), zones.take(pa.array(b[0]))
    names = [f.split()[0] for f in ROW.split(", ")] + ["least", "most", "positives"]
    return pa.table([*(left[c] for c in names), right["label"], right["no"]], [*names, "of", "no"])


def _scored(anchors: pa.Table, block: pa.Table, k: int, share: int | None) -> pa.Table:
    """The ``k`` best rows of a block for each anchor, or with ``share`` for each of its positives, scoring from ``share`` percent of it up to as much."""
    out = [[np.zeros(0, np.int64)] for _ in range(5)]
    if len(anchors) and len(block):
        v, w, ids, own = matrix(anchors["vector"]), matrix(block["vector"]), block["id"].to_numpy(), anchors["id"].to_numpy()
        given = anchors["positives"].to_pylist()
        for at in range(0, len(v), AT_ONCE):
            scores = v[at : at + AT_ONCE] @ w.T
            mine = own[at : at + AT_ONCE]
            for j in range(1 if share is None else max(map(len, given[at : at + AT_ONCE]))):
                if share is None:
                    fits, positive = ids != mine[:, None], np.zeros((len(mine), 2), np.int64)
                else:
                    has = np.array([len(p) > j for p in given[at : at + AT_ONCE]])
                    positive = np.array([(p[j]["id"], p[j]["score"]) if len(p) > j else (0, 0) for p in given[at : at + AT_ONCE]], np.int64)
                    most = positive[:, 1:]
                    fits = has[:, None] & (100 * scores >= share * most) & (scores <= most)
                held = np.where(fits, scores, -np.inf)
                least = np.partition(held, -min(k, len(w)), axis=1)[:, -min(k, len(w))]
                row, col = np.nonzero(fits & (held >= least[:, None]))
                best = leading(row, scores[row, col], ids[col], k)
                row, col = row[best], col[best]
                for values, more in zip(out, (mine[row], positive[row, 0], positive[row, 1], ids[col], scores[row, col].astype(np.int64))):
                    values.append(more)
    return pa.table({f.split()[0]: np.concatenate(x) for f, x in zip(SCORED.split(", "), out)})


def _read(chosen: DataFrame, blocks: DataFrame, anchors: int, k: int, share: int | None = None) -> DataFrame:
    """The best rows of the chosen blocks for each anchor (and positive)."""
    part, parts = block_of(F.col("id"), anchors, ANCHORS)
    left = chosen.withColumn("part", part)
    right = blocks.withColumnRenamed("label", "of").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = compared_blocks(left, right, ["size", "of", "no", "part"], parts * max(1, blocks.count() // BLOCK), partial(_scored, k=k, share=share), SCORED)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, row_id: str, label: str, vector: str, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    A row's score is its inner product with the anchor; higher ones come first,
    ties by smaller id. An anchor's positives are the first ``positives`` other
    rows of its label. For each of them come the first ``negatives`` rows of
    other labels that score at most as high and at least ``share`` percent of
    it; fewer, if there are not as many.

    Vectors must hold whole numbers, and scores stay below 2**53, so that sums
    are exact in any order. Rows without an id or label, and vectors that are null or
    empty or hold null or non-finite components, take no part. Vectors of
    different length are not compared. Ids are expected to be unique.
    """
    sound = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    given = rows.select(F.col(row_id).cast("long").alias("id"), F.size(vector).alias("size"), F.col(label).cast("string").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    placed = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & sound).mapInArrow(_placed, ROW + ", anchor boolean, place long")
    ordered = with_position(placed, [F.col("place").asc(), F.col("id").asc()], by=["size", "label"])
    blocks = saved(ordered.withColumn("no", F.floor((F.col("position") - 1) / BLOCK)).select("id", "size", "label", "vector", "no", "anchor"), "candidate-blocks")
    zones = saved(blocks.groupBy("size", "label", "no").applyInArrow(_zone, ZONE).withColumn("zone", F.xxhash64("size", "label", "no")), "zone-maps")
    table = blocks.drop("anchor")
    anchors = blocks.where("anchor").select(*[f.split()[0] for f in ROW.split(", ")], "no")
    count = anchors.count()
    none = F.array().cast("array<struct<id: long, score: long>>")
    unbounded = F.lit(float("inf"))

    def wanted(scores: DataFrame, least: Column, most: Column, found: Column) -> DataFrame:
        """The anchors with the range of scores to look for, given what was found so far."""
        return anchors.join(scores, F.col("id") == F.col("anchor"), "left").select(
            *[f.split()[0] for f in ROW.split(", ")], least.alias("least"), most.alias("most"), found.alias("positives"), "no")

    # An anchor's own block gives a first score to beat, which rules out other blocks of its label.
    home = anchors.select(*[f.split()[0] for f in ROW.split(", ")], F.lit(0.0).alias("least"), F.lit(0.0).alias("most"), none.alias("positives"), F.col("label").alias("of"), "no")
    near = _read(home, table, count, positives)
    to_beat = near.groupBy("anchor").agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("n"))
    least = F.when(F.col("n") >= positives, F.col("worst").cast("double")).otherwise(-unbounded)
    searching = saved(wanted(to_beat, least, unbounded, none).drop("no"), "anchors")
    chosen = every_pair(searching, zones, "id", "zone", (ANCHORS, ZONES), partial(_to_read, same=True), CHOSEN, by=("size",))
    best = saved(_read(chosen, table, count, positives), "positives")

    lists = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("found"), F.min("score").alias("lowest"), F.max("score").alias("highest"))
    searching = saved(wanted(lists, F.col("lowest") * share / 100 - 1, F.col("highest").cast("double"), F.col("found")).drop("no").where("positives IS NOT NULL"), "anchors")
    chosen = every_pair(searching, zones, "id", "zone", (ANCHORS, ZONES), partial(_to_read, same=False), CHOSEN, by=("size",))
    return _read(chosen, table, count, negatives, share).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
