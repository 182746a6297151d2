"""Near-duplicate documents by SimHash, with deletion-variant signatures.

Two 64-bit fingerprints with at most three differing bits have a half with at
most one differing bit. Each half is therefore indexed 32 times, each time with
another bit left out. Halves that differ in one bit agree once that bit is
gone, so an equality join on these variants finds every pair. The whole
fingerprints are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.llm.arrow_tools import run_starts, text_slices, whole_runs
from taskgrid.llm.components import components
from taskgrid.llm.spans import LAST, document_key
from taskgrid.llm.tables import saved

MOST_BITS = 3
GROUP = 4096
SMALL = 8


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for w in words:
        at += 1 + len(w)
        ends.append(at)
    starts = [0, *[e + 1 for e in ends[:-1]]]
    stops = ends[shingle - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(stops), 1 << 14):  # bounds the memory that a very long text takes
        hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[i : i + (1 << 14)], stops[i : i + (1 << 14)])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "_text"):
        prints = np.array([fingerprint(t, shingle) for t in part.column("_text").to_pylist()], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(prints)], [*part.schema.names[:-1], "fingerprint"])


def fingerprints(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle: int = 3) -> DataFrame:
    """The ``keep`` columns and the fingerprint of each row, as a signed long."""
    chosen = docs.select(*keep, F.col(text).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[: len(keep)])
    return chosen.mapInArrow(partial(_fingerprints, shingle=shingle), f"{fields}, fingerprint long")


def variants(prints: DataFrame) -> DataFrame:
    """64 rows per distinct fingerprint: ``variant`` packs the half's number, the bit left out and the other 31 bits."""
    # Fingerprints are small, but not their variants: a fixed number of partitions keeps Spark from joining them into one task.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    apart = prints.select("fingerprint").repartition(parts, "fingerprint").distinct()
    return apart.select("fingerprint", F.explode(F.expr("""
        transform(sequence(0, 63), i -> shiftleft(cast(i AS bigint), 32)
            | (shiftrightunsigned(fingerprint, cast(i div 32 AS int) * 32) & 4294967295L & ~shiftleft(1L, i % 32)))
    """)).alias("variant"))


def _linked(a: np.ndarray, b: np.ndarray, variant: np.ndarray) -> np.ndarray:
    """Whether pairs that share a variant are within the limit, and this is the one variant that reports them."""
    differs = a ^ b
    number = variant >> np.uint64(32)
    bit = np.uint64(1) << (number % np.uint64(32))
    low = differs & np.uint64(0xFFFFFFFF)
    half = np.where(number < 32, low, differs >> np.uint64(32))
    first = (half == bit) | ((half == 0) & (number % np.uint64(32) == 0))
    return first & ((number < 32) | (np.bitwise_count(low) > 1)) & (np.bitwise_count(differs) <= MOST_BITS)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all near fingerprints of each variant; a large group gives a tree, not all its pairs."""
    for table in whole_runs(batches, ["variant", "low", "high"]):
        variant, low, high = (table[c].to_numpy() for c in ("variant", "low", "high"))
        variant, prints = variant.view(np.uint64), table["fingerprint"].to_numpy().view(np.uint64)
        starts = run_starts(variant, low, high)
        sizes = np.diff(np.append(starts, len(prints)))
        left, right = [], []
        for ahead in range(1, SMALL):
            i = np.flatnonzero(np.repeat(sizes <= SMALL, sizes) & (np.arange(len(prints)) + ahead < np.repeat(starts + sizes, sizes)))
            i = i[_linked(prints[i], prints[i + ahead], variant[i])]
            left.append(prints[i])
            right.append(prints[i + ahead])
        for start, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL]):
            apart, key, reached = np.unique(prints[start : start + size]), variant[start], []
            while len(apart):
                here = reached.pop() if reached else apart[0]
                near = _linked(apart, here, key) & (apart != here)
                found = apart[near]
                left.append(np.full(len(found), here))
                right.append(found)
                reached.extend(found)
                apart = apart[~near & (apart != here)]
        a, b = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """(a, b) links between distinct fingerprints within three bits; what they connect is all that is near."""
    shared = variants(prints).withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("variant"))).where("count > 1")
    # A variant with more than GROUP fingerprints is split: each pair of its blocks is a group of its own.
    split = (
        shared
        .withColumn("blocks", F.ceil(F.col("count") / GROUP).cast("int"))
        .withColumn("mine", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("variant", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "fingerprint")
    )
    keys = ["variant", "low", "high"]
    return split.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_links, "a long, b long")


def grouped(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """Per row its document key (see ``spans``), ``fingerprint`` and ``component``, the fingerprint that names its group.

    Tables of groups grow with the documents. Here and below they are merged
    and never broadcast, which would gather them in the driver's memory.
    """
    prints = saved(fingerprints(docs.select(*document_key(doc_id, text), F.col(text).alias("text")), keep=("doc", "twin"), shingle=shingle), "fingerprints")
    groups = components(near_links(prints)).withColumnRenamed("node", "fingerprint")
    return prints.join(groups.hint("merge"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed long), ``component_id`` and ``kept``.

    Documents are linked when their fingerprints differ in at most three bits;
    ``component_id`` is the smallest id reachable through links. ``kept`` marks
    the rows that carry it. Null and empty texts have fingerprint 0 and are
    linked like any other. Null ids take part and are never the smallest, so a
    group in which all ids are null has a null ``component_id``. Repeated rows
    stay repeated; an empty table gives no rows.
    """
    rows = grouped(docs, text, doc_id, shingle).withColumn("id", F.nullif("doc", F.lit(LAST)))
    smallest = rows.groupBy("component").agg(F.min("id").alias("component_id"))
    return rows.join(smallest.hint("merge"), "component").select(
        F.col("id").alias(doc_id), "fingerprint", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, nulls last."""
    first = grouped(docs, text, doc_id, shingle).groupBy("component").agg(F.min(F.struct("doc", "twin")).alias("first")).select("first.*")
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), *document_key(doc_id, text))
    return keyed.join(first.hint("merge"), ["doc", "twin"], "left_semi").dropDuplicates(["doc", "twin"]).select("_row.*")
