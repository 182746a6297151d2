"""Removal of repeated passages: a de Bruijn graph of word windows.

Every window of 20 words is an edge of the graph. A document's edges are cut
into short paths that share a minimiser, the smallest hash among the six-word
sequences inside a window, so equal windows always travel with the same key.
Edges met again become paths with the coordinates of their first copy. A join
by document compacts the paths that continue each other into long spans. The
words at both coordinates of a span are then compared before it is cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.llm.arrow_tools import RollingHash, joined_bytes, mixed, ragged, run_starts, text_slices, whole_runs, word_bounds
from taskgrid.llm.spans import document_key, without_spans
from taskgrid.llm.tables import saved

WINDOW, INNER = 20, 6
EDGE_BYTES = 6
LETTERS, WORDS, EDGES = (RollingHash(b) for b in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
PATHS = "minimiser long, doc long, twin int, start int, length int, edges binary, source_doc long, source_twin int, source_start int"
SPANS = "doc long, twin int, start int, length int, source_doc long, source_twin int, source_start int"

DIGESTS = "doc long, twin int, start int, length int, digest binary"


def _columns(schema: str, *columns) -> pa.RecordBatch:
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    types = [kinds[f.split()[1]] for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, types)], names)


def _earlier(group: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items in document order: the first item of the same group, and whether it lies truly earlier."""
    _, first, which = np.unique(group, return_index=True, return_inverse=True)
    source = first[which]
    return source, (doc[source] != doc) | (start[source] != start)


def _paths(batches: Iterator[pa.RecordBatch], window: int, inner: int) -> Iterator[pa.RecordBatch]:
    """Paths of edges that share a minimiser; edges that this slice already holds leave as finished paths.

    A passage that fills a third of the corpus so reaches its key's task once
    for each slice, not once for each copy.
    """
    for part in text_slices(batches, "_text"):
        doc, twin = part.column("doc").to_numpy(), part.column("twin").to_numpy()
        order = np.lexsort((twin, doc))
        part, doc, twin = part.take(pa.array(order)), doc[order], twin[order]
        data, texts = joined_bytes(part.column("_text").to_pylist())
        begins, ends = word_bounds(data)
        if len(begins) < window:
            continue
        words = LETTERS.ranges(data + np.uint64(1), begins, ends)
        row = np.searchsorted(texts, begins, side="right") - 1
        first_word = np.searchsorted(row, row)
        at = np.arange(len(words) - window + 1)
        small = WORDS.ranges(words, np.arange(len(words) - inner + 1), np.arange(inner, len(words) + 1))
        least = at + sliding_window_view(small, window - inner + 1).argmin(axis=1)
        at = at[row[at] == row[at + window - 1]]
        if not len(at):
            continue
        least, edges = least[at], EDGES.ranges(words, at, at + window)
        row, start = row[at], at - first_word[at]
        document = np.cumsum(np.isin(np.arange(len(doc)), run_starts(doc, twin))) - 1
        source, again = _earlier(edges, document[row], start)
        # Fresh edges: one path for each minimiser. Repeated ones: one for each stretch with one source.
        cuts = run_starts(row, np.where(again, -1, least), np.where(again, start[source] - start, 0), np.where(again, row[source], -1), start - np.arange(len(start)))
        sizes = np.diff(np.append(cuts, len(start)))
        done, at_row = again[cuts], row[cuts]
        offsets = np.concatenate([[0], np.cumsum(np.where(done, 0, sizes))]) * EDGE_BYTES
        packed = edges[~again].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :EDGE_BYTES]
        binary = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(packed))])
        spread = mixed(mixed(doc[at_row].view(np.uint64)) + start[cuts].astype(np.uint64))
        key = np.where(done, spread, small[least[cuts]]).view(np.int64)
        known = source[cuts]
        yield _columns(PATHS, key, doc[at_row], twin[at_row], start[cuts].astype(np.int32), sizes.astype(np.int32), binary,
                       np.where(done, doc[row[known]], 0), np.where(done, twin[row[known]], 0).astype(np.int32), np.where(done, start[known], -1).astype(np.int32))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of edges that another path with the same minimiser holds earlier in document order."""
    for table in whole_runs(batches, ["minimiser"]):
        table = table.combine_chunks()
        key, start, length, known = (table[c].to_numpy() for c in ("minimiser", "start", "length", "source_start"))
        names = [f.split()[0] for f in SPANS.split(", ")]
        done = np.flatnonzero(known >= 0)
        if len(done):
            yield table.select(names).take(pa.array(done)).combine_chunks().to_batches()[0]
        sizes = np.diff(np.append(run_starts(key), len(key)))
        rows = np.flatnonzero((np.repeat(sizes, sizes) > 1) & (known < 0))
        if not len(rows):
            continue
        table, key, start, length = table.take(pa.array(rows)).combine_chunks(), key[rows], start[rows], length[rows]
        doc, twin = table["doc"].to_numpy(), table["twin"].to_numpy()
        flat = np.frombuffer(b"".join(table["edges"].to_pylist()), np.uint8).reshape(-1, EDGE_BYTES)
        edges = np.zeros((len(flat), 8), np.uint8)
        edges[:, :EDGE_BYTES] = flat
        row = np.repeat(np.arange(len(rows)), length)
        at = ragged(start.astype(np.int64), length.astype(np.int64))
        document = np.zeros(len(rows), np.int64)
        document[run_starts(doc, twin)] = 1
        document = np.cumsum(document)
        source, again = _earlier(mixed(key.view(np.uint64))[row] + edges.view("<u8").ravel(), document[row], at)
        i = np.flatnonzero(again)
        if not len(i):
            continue
        source = source[i]
        cuts = run_starts(row[i], i - np.arange(len(i)), row[source], at[source] - at[i])
        size = np.diff(np.append(cuts, len(i))).astype(np.int32)
        i, source = i[cuts], source[cuts]
        yield _columns(SPANS, doc[row[i]], twin[row[i]], at[i].astype(np.int32), size, doc[row[source]], twin[row[source]], at[source].astype(np.int32))


def repeated_paths(docs: DataFrame, doc_id: str, text: str, window: int = WINDOW) -> DataFrame:
    """(doc, twin, start, length, source…): ``length`` windows from word ``start`` that also start earlier, at the source."""
    keyed = docs.select(*document_key(doc_id, text), F.col(text).alias("_text"))
    paths = keyed.mapInArrow(partial(_paths, window=window, inner=min(INNER, window)), PATHS)
    return paths.repartition("minimiser").sortWithinPartitions("minimiser", "doc", "twin", "start").mapInArrow(_repeated, SPANS)


def compacted(paths: DataFrame, window: int = WINDOW) -> DataFrame:
    """Paths that continue each other in both the document and the source, as one span counted in words."""
    gap = F.col("source_start") - F.col("start")
    line = Window.partitionBy("doc", "twin", "source_doc", "source_twin", "gap").orderBy("start")
    return (
        paths.withColumn("gap", gap)
        .withColumn("new", (F.col("start") > F.lag(F.col("start") + F.col("length")).over(line)).cast("int"))
        .withColumn("part", F.sum(F.coalesce("new", F.lit(0))).over(line))
        .groupBy("doc", "twin", "source_doc", "source_twin", "gap", "part")
        .agg(F.min("start").alias("start"), (F.max(F.col("start") + F.col("length")) - F.min("start") + window - 1).cast("int").alias("length"))
        .withColumn("source_start", F.col("start") + F.col("gap"))
        .drop("gap", "part")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, twin, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc", "twin", "text", "places"))):
            words = text.encode("utf-8", "surrogatepass").split()
            rows += [(doc, twin, p["start"], p["length"], hashlib.blake2b(b" ".join(words[p["start"] : p["start"] + p["length"]]), digest_size=16).digest()) for p in places]
        yield _columns(DIGESTS, *(zip(*rows) if rows else [[]] * 5))


def verified(spans: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """The spans whose words are those at their source.

    Each stretch of a document is read once, however many spans name it as
    their source.
    """
    here, source = ["doc", "twin", "start", "length"], ["source_doc", "source_twin", "source_start", "length"]
    wanted = spans.select(*here).union(spans.select(*source)).distinct()
    places = wanted.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    texts = docs.where(F.col(text).isNotNull()).select(*document_key(doc_id, text), F.col(text).alias("text")).join(places, ["doc", "twin"])
    digests = saved(texts.mapInArrow(_digests, DIGESTS).distinct(), "span-digests")
    at_source = digests.select(*[F.col(a).alias(b) for a, b in zip(here, source)], F.col("digest").alias("source_digest"))
    return spans.join(digests, here).join(at_source, source).where("digest = source_digest").select(*here)


def split_words(text: str) -> tuple[list[str], str]:
    """Words between ASCII white space."""
    return [w.decode("utf-8", "surrogatepass") for w in text.encode("utf-8", "surrogatepass").split()], " "


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the words of repeated passages cut out, and ``n_words`` and ``n_removed``.

    A word goes if any ``window`` consecutive words around it also start
    earlier: in a document with a smaller id, or further up in the same one.
    Passages are judged on the texts as given. The words left are joined by one
    space. A null text has no words and stays null; texts shorter than the
    window lose nothing. Exact repeats of a row count as one document and each
    keeps the same text. Columns named n_words or n_removed are replaced.
    """
    rest = docs.select(*[c for c in docs.columns if c not in ("n_words", "n_removed")])
    paths = saved(repeated_paths(docs, doc_id, text, window), "repeated-paths")
    spans = verified(saved(compacted(paths, window), "repeated-spans"), docs, doc_id, text)
    return without_spans(rest, spans, split_words, doc_id, text).withColumnRenamed("n_units", "n_words")
