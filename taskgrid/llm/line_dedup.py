"""Removal of repeated runs of lines: suffix ranks by prefix doubling.

The suffixes of all documents' line sequences are ranked by their first 1, 2,
4, … lines: a rank of 2n lines is made from two ranks of n. Ranks are 128-bit
fingerprints, so they agree between tasks without a shuffle for each doubling.
Suffixes with equal ranks are an interval of the suffix array whose common
prefix has at least that many lines, so it is a repeated run. The first copy
in document order stays and the later ones are cut; intervals that overlap
make up the maximal runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskgrid.llm.arrow_tools import WHITE, RollingHash, joined_bytes, mixed, text_slices
from taskgrid.llm.spans import document_key, without_spans
from taskgrid.llm.tables import saved

MIN_CHARS = 1  # any line that is not blank
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def windows(chars: np.ndarray, doc: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, lines) of the shortest runs with ``least`` characters that begin, or end, at each line of its document.

    Every repeated run of at least that many characters is a union of such windows.
    """
    n = len(chars)
    ends = np.concatenate([[0], np.cumsum(chars)])
    here = np.arange(n)
    stop = np.searchsorted(ends, ends[:-1] + least)
    ahead = stop <= n
    ahead[ahead] = doc[stop[ahead] - 1] == doc[ahead]
    start = np.searchsorted(ends, ends[1:] - least, side="right") - 1
    behind = start >= 0
    behind[behind] = doc[start[behind]] == doc[behind]
    both = np.unique(np.concatenate([here[ahead] * (n + 1) + stop[ahead], start[behind] * (n + 1) + here[behind] + 1]))
    return both // (n + 1), both % (n + 1) - both // (n + 1)


def prefix_ranks(lines: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rank of ``lines[start:start + length]`` for each window, by prefix doubling."""
    ranks, out, size = lines, np.zeros(len(starts), np.uint64), 1
    pair = lambda a, b, n: mixed(a * np.uint64(BASES[0]) + mixed(b + np.uint64(n)))
    while len(lengths):
        now = (lengths >= size) & (lengths < 2 * size)
        out[now] = pair(ranks[starts[now]], ranks[starts[now] + lengths[now] - size], 0) + lengths[now].astype(np.uint64)
        if not (lengths >= 2 * size).any():
            break
        ranks = np.concatenate([pair(ranks[:-size], ranks[size:], size), ranks[len(ranks) - size :]])
        size *= 2
    return out


def _ranked(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    hashes = [RollingHash(b) for b in BASES]
    for part in text_slices(batches, "_text"):
        data, texts = joined_bytes(part.column("_text").to_pylist())
        stops = np.flatnonzero(data == 10)
        starts = np.concatenate([[0], stops[:-1] + 1])
        doc = np.searchsorted(texts, starts, side="right") - 1
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ink = np.concatenate([[0], np.cumsum(~WHITE[data])])
        at, length = windows(np.where(ink[stops] > ink[starts], points[stops] - points[starts], 0), doc, least)
        ranks = [prefix_ranks(h.ranges(data + np.uint64(1), starts, stops), at, length).view(np.int64) for h in hashes]
        first = np.searchsorted(doc, doc[at])
        rows = pa.array(doc[at])
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, ranks), part.column("doc").take(rows), part.column("twin").take(rows), pa.array((at - first).astype(np.int32)), pa.array(length.astype(np.int32))],
            ["rank", "rank2", "doc", "twin", "start", "length"])


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, twin, start, length) of windows of lines whose sequence also starts earlier, in the same or another document."""
    keyed = docs.select(*document_key(doc_id, text), F.col(text).alias("_text"))
    ranked = saved(keyed.mapInArrow(partial(_ranked, least=min_chars), "rank long, rank2 long, doc long, twin int, start int, length int"), "line-ranks")
    place = F.struct("doc", "twin", "start")
    intervals = ranked.groupBy("rank", "rank2").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")).where("copies > 1")
    return ranked.join(intervals, ["rank", "rank2"]).where(place > F.col("first")).select("doc", "twin", "start", "length")


def split_lines(text: str) -> tuple[list[str], str]:
    return text.split("\n"), "\n"


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without later copies of repeated line runs, with ``n_lines`` and ``n_removed``.

    A run counts when its lines have at least ``min_chars`` characters
    together, where blank lines have none. So by default any line goes that
    stands earlier too, and blank lines go only as part of a repeated run with
    another line. The earliest copy (smallest id, then first line) stays. A text of which every
    line goes becomes empty; a null text stays null. Exact repeats of a row
    count as one document and each keeps the same text. Columns of ``docs``
    named n_lines or n_removed are replaced.
    """
    rest = docs.select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")])
    return without_spans(rest, repeated_runs(docs, doc_id, text, min_chars), split_lines, doc_id, text).withColumnRenamed("n_units", "n_lines")
