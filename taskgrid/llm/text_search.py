"""Ranked text search with whole-number scores, over posting lists cut into blocks of similar documents.

Documents are put in an order in which similar ones lie together, and cut into
blocks. This cuts every term's posting list the same way. A block's summary
holds, for each term, the highest share of score that any of its documents
gets from it. Summed over a query's terms, that is a bound which no document of
the block exceeds. The most promising blocks are scored first; then only those
whose bound reaches the last place of the ranking so far.

Only terms that occur in queries are indexed. Terms are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.llm.arrow_tools import RollingHash, joined_bytes, mixed, ragged, run_starts, text_slices
from taskgrid.llm.block_pairs import block_of, compared_blocks, every_pair, leading
from taskgrid.llm.quality_model import bit_map, may_hold
from taskgrid.llm.tables import saved

BLOCK = 256  # documents in a block
QUERIES, SUMMARIES = 256, 64  # rows in a block when queries meet summaries
AT_ONCE = 32  # queries scored at once in a task
FIRST_BLOCKS = 3  # blocks scored for each query before bounds are compared
TERMS = "id long, n long, keys array<long>, times array<long>, likeness long"
BLOCKS = "docs array<long>, keys array<long>, doc array<long>, gains array<long>, top_keys array<long>, top_gains array<long>"
BOUNDS = "query long, block long, bound long"
RANKED = "query long, doc_id long, score long"
TERM_BYTES = np.array([chr(b).isalnum() or b > 127 for b in range(128)] + [True] * 128)
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
HASH = RollingHash(0x9E3779B97F4A7C15)


def lists(counts: np.ndarray, *values: np.ndarray) -> list[pa.Array]:
    """Each array as a column of lists with ``counts`` entries."""
    ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int64, copy=False))) for v in values]


def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a column of lists, and how many each row has."""
    counts = np.concatenate([np.diff(c.offsets.to_numpy()) for c in column.chunks])
    return np.concatenate([c.flatten().to_numpy() for c in column.chunks]), counts


def _terms(batches: Iterator[pa.RecordBatch], held=None) -> Iterator[pa.RecordBatch]:
    """Per text its number of terms and how often each term occurs that ``held`` may hold (None: each)."""
    for part in text_slices(batches, "text"):
        data, starts = joined_bytes(part.column("text").to_pylist())
        edge = np.diff(np.concatenate([[0], TERM_BYTES[data].view(np.int8), [0]]))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        key = HASH.ranges(LOWER[data], begin, end).view(np.int64)
        text = np.searchsorted(starts, begin, side="right") - 1
        n = np.bincount(text, minlength=part.num_rows)
        likeness = np.zeros(part.num_rows, np.int64)
        firsts = run_starts(text)
        if len(firsts):
            # Texts agree in the upper half about as often as they share terms, and so again in the lower half.
            high, low = (np.minimum.reduceat(mixed(key.view(np.uint64) + np.uint64(seed)), firsts) for seed in (1, 2))
            likeness[text[firsts]] = (((high >> np.uint64(33)) << np.uint64(32)) | (low >> np.uint64(32))).view(np.int64)
        if held is not None:
            known = may_hold(held.value, key)
            key, text = key[known], text[known]
        order = np.lexsort((key, text))
        key, text = key[order], text[order]
        firsts = run_starts(text, key)
        times = np.diff(np.append(firsts, len(key)))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n), *lists(np.bincount(text[firsts], minlength=part.num_rows), key[firsts], times), pa.array(likeness)],
                                         [f.split()[0] for f in TERMS.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch], documents: int, terms: int) -> Iterator[pa.RecordBatch]:
    """One row per block of documents: its postings with the gain of each, and the highest gain per term."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = pa.Table.from_batches([batch.slice(at, BLOCK)])
            (key, counts), times, n = flat(part["keys"]), flat(part["times"])[0], part["n"].to_numpy()
            doc = np.repeat(np.arange(len(part)), counts)
            length = 75 + 25 * n * documents // max(terms, 1)
            gain = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
            order = np.argsort(key, kind="stable")
            key, doc, gain = key[order], doc[order], gain[order]
            firsts = run_starts(key)
            tops = np.maximum.reduceat(gain, firsts) if len(firsts) else gain
            one = lambda *values: lists(np.array([len(values[0])]), *values)
            yield pa.RecordBatch.from_arrays([*one(part["id"].to_numpy()), *one(key, doc, gain), *one(key[firsts], tops)], [f.split()[0] for f in BLOCKS.split(", ")])


def _bounds(queries: pa.Table, blocks: pa.Table) -> pa.Table:
    """The highest score that a document of each block can have for each query, where it is above zero."""
    out = [[np.zeros(0, np.int64)] for _ in range(3)]
    if len(queries) and len(blocks):
        (key, counts), weight, name = flat(queries["keys"]), flat(queries["weights"])[0], queries["query"].to_numpy()
        query = np.repeat(np.arange(len(queries)), counts)
        for block, keys, gains in zip(blocks["block"].to_pylist(), blocks["top_keys"], blocks["top_gains"]):
            keys, gains = keys.values.to_numpy(), gains.values.to_numpy()
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            bound = np.zeros(len(queries), np.int64)
            np.add.at(bound, query, np.where(keys[at] == key, weight * gains[at], 0))
            some = np.flatnonzero(bound)
            for values, more in zip(out, (name[some], np.full(len(some), block), bound[some])):
                values.append(more)
    return pa.table({f.split()[0]: np.concatenate(x) for f, x in zip(BOUNDS.split(", "), out)})


def _scores(queries: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    """The ``k`` best documents of a block for each query."""
    out = [[np.zeros(0, np.int64)] for _ in range(3)]
    if len(queries) and len(blocks):
        docs, key, doc, gain = (flat(blocks[c])[0] for c in ("docs", "keys", "doc", "gains"))
        name = queries["query"].to_numpy()
        for at in range(0, len(queries), AT_ONCE):
            part = queries.slice(at, AT_ONCE)
            (asked, counts), weight = flat(part["keys"]), flat(part["weights"])[0]
            first, last = np.searchsorted(key, asked), np.searchsorted(key, asked, side="right")
            hit = ragged(first, last - first)
            score = np.zeros((len(part), len(docs)), np.int64)
            np.add.at(score, (np.repeat(np.repeat(np.arange(len(part)), counts), last - first), doc[hit]), np.repeat(weight, last - first) * gain[hit])
            row, col = np.nonzero(score)
            best = leading(row, score[row, col], docs[col], k)
            for values, more in zip(out, (name[at + row[best]], docs[col[best]], score[row[best], col[best]])):
                values.append(more)
    return pa.table({f.split()[0]: np.concatenate(x) for f, x in zip(RANKED.split(", "), out)})


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text") -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` documents with the highest score above zero for each query, ties by smaller id.

    Terms are runs of letters and digits (any character beyond ASCII counts as a
    letter), with A to Z in lower case. With N documents that have terms, L
    terms in all of them, n in a document and df documents that hold a term, its
    weight is floor(1000 ln((2N + 2) / (2df + 1))). A document in which it
    occurs tf times gains weight * (10^9 tf div (1000 tf + 12 m)), where m is
    75 + 25 n N div L; repeated terms of a query count repeatedly.

    Null and empty texts have no terms: such documents are never found, and such
    queries find nothing. Equal rows of ``queries`` count once. A document
    without an id counts in N, L and df but is not returned; rows that repeat an
    id are documents of their own.
    """
    rows = saved(queries.select(F.col(query_id).alias("_id"), F.col(text).cast("string").alias("text")).distinct().withColumn("id", F.monotonically_increasing_id()), "queries")
    asked = saved(rows.select("id", "text").mapInArrow(_terms, TERMS).select(F.col("id").alias("query"), F.explode(F.arrays_zip("keys", "times")).alias("t")).select(
        "query", F.col("t.keys").alias("key"), F.col("t.times").alias("times")), "query-terms")
    held = docs.sparkSession.sparkContext.broadcast(bit_map(asked.select("key").distinct()))
    given = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    found = saved(given.mapInArrow(partial(_terms, held=held), TERMS).where("n > 0"), "document-terms")
    documents, terms = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    holders = found.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    weights = asked.join(holders, "key").select("query", "key", (weight * F.col("times")).alias("weight")).where("weight > 0")
    weighted = saved(weights.groupBy("query").agg(F.collect_list(F.struct("key", "weight")).alias("t")).select("query", F.col("t.key").alias("keys"), F.col("t.weight").alias("weights")), "weighted-queries")

    alike = found.where("id IS NOT NULL AND size(keys) > 0").repartitionByRange("likeness", "id").sortWithinPartitions("likeness", "id")
    blocks = saved(alike.select("id", "n", "keys", "times").mapInArrow(partial(_blocks, documents=documents, terms=terms), BLOCKS).withColumn("block", F.monotonically_increasing_id()), "posting-blocks")
    bounds = saved(every_pair(weighted, blocks.select("block", "top_keys", "top_gains"), "query", "block", (QUERIES, SUMMARIES), _bounds, BOUNDS), "block-bounds")

    part, parts = block_of(F.col("query"), weighted.count(), QUERIES)
    postings = blocks.select("block", "docs", "keys", "doc", "gains").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    count = blocks.count() * parts

    def scored(pairs: DataFrame) -> DataFrame:
        chosen = pairs.select("query", "block").join(weighted, "query").withColumn("part", part)
        return compared_blocks(chosen, postings, ["block", "part"], count // 8 + 1, partial(_scores, k=k), RANKED)

    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"), "block")
    first = saved(bounds.withColumn("place", F.row_number().over(by_bound)).where(F.col("place") <= FIRST_BLOCKS), "first-blocks")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = lambda df: df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    early = saved(best(scored(first)), "first-scores")
    to_reach = early.where(F.col("rank") == k).select("query", F.col("score").alias("least"))
    rest = bounds.join(first, ["query", "block"], "left_anti").join(to_reach, "query", "left").where("least IS NULL OR bound >= least")
    ranked = best(early.drop("rank").unionByName(scored(rest)))
    return ranked.join(rows.select(F.col("id").alias("query"), "_id"), "query").select(F.col("_id").alias(query_id), "rank", "doc_id", "score")
