"""Benchmark passages in documents, found by the q-gram lemma.

Two texts of length n within e edits share at least n + 1 - q(e + 1) character
q-grams, and these lie within e diagonals of each other. So the q-grams that a
document shares with a passage are counted in overlapping bands of diagonals.
Only regions with enough of them are aligned, in a band as wide as the edits
allowed. The length q is chosen for each passage so that at least one q-gram
must be shared. Passages too short for an edit are searched as they are. Both
sides are compared as lower-case letters and digits, with one space for
anything else between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskgrid.llm.arrow_tools import ragged, run_starts, text_slices

LONGEST_GRAM = 12
EDIT_SHARE = 0.07
BETWEEN = "\U0010ffff"  # stands between texts that are searched together
BLOCK_CHARS = 4 << 20
LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())]))


@lru_cache
def _letters() -> np.ndarray:
    """For each code point of the basic plane its lower-case form, or a space if it is neither letter nor digit."""
    lower = [c.lower() if c.isalnum() else " " for c in map(chr, range(1 << 16))]
    return np.array([ord(x) if len(x) == 1 else i for i, x in enumerate(lower)], np.uint32)


def simplified(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Code points as compared, and where each one stands in ``text``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    points = _letters().take(points, mode="clip") if len(points) and points.max() < 1 << 16 else np.where(points < 1 << 16, _letters()[points & 0xFFFF], points)
    spaces = points == 32
    keep = np.flatnonzero(~(spaces & np.concatenate([[True], spaces[:-1]])))
    return points[keep], keep


def grams(points: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` characters from each position, put together from runs of 1, 2, 4, … characters."""
    count = max(0, len(points) - size + 1)
    out, done, run, part = np.zeros(count, np.uint64), 0, 1, points.astype(np.uint64)
    power = lambda n: np.uint64(pow(0x9E3779B97F4A7C15, n, 1 << 64))
    while count and done < size:
        if size & run:
            out = out * power(run) + part[done : done + count]
            done += run
        part = part[:-run] * power(run) + part[run:]
        run *= 2
    return out ^ (out >> np.uint64(29))


def gram_length(size: int) -> int:
    """The q for a passage of ``size`` characters: whole if it allows no edit, else at most 12 and short enough that a copy shares a q-gram."""
    edits = int(size * EDIT_SHARE)
    return min(LONGEST_GRAM, size // (edits + 1)) if edits else size


@dataclass
class Passages:
    """The q-grams of benchmark items with the same q, sorted for search."""

    size: int
    ids: list[int | None]
    texts: list[np.ndarray]

    def __post_init__(self) -> None:
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = (self.sizes * EDIT_SHARE).astype(np.int64)
        self.needed = self.sizes + 1 - self.size * (self.edits + 1)
        each = [grams(t, self.size) for t in self.texts]
        all_grams = np.concatenate(each)
        order = np.argsort(all_grams, kind="stable")
        self.grams = all_grams[order]
        self.item = np.repeat(np.arange(len(each)), [len(g) for g in each])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in each])[order]
        bits = min(22, len(all_grams).bit_length() + 6)
        self.shift = np.uint64(64 - bits)
        self.held = np.zeros(1 << bits, bool)
        self.held[self.grams >> self.shift] = True

    def shared(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each q-gram of ``points`` that an item has too: its position, and its index in ``grams``."""
        found = grams(points, self.size)
        at = np.flatnonzero(self.held[found >> self.shift])
        first, last = (np.searchsorted(self.grams, found[at], side) for side in ("left", "right"))
        return np.repeat(at, last - first), ragged(first, last - first)


def by_gram_length(items: list[tuple[int | None, str]]) -> list[Passages]:
    """The items that have a letter or digit, in one group for each q."""
    groups: dict[tuple[bool, int], list] = {}
    for key, text in items:
        points = simplified(text)[0]
        points = points[: len(points) - int(len(points) > 0 and points[-1] == 32)]
        if len(points):
            groups.setdefault((len(points) * EDIT_SHARE >= 1, gram_length(len(points))), []).append((key, points))
    return [Passages(size, *map(list, zip(*group))) for (_, size), group in sorted(groups.items(), key=lambda g: g[0])]


def aligned(passage: np.ndarray, text: np.ndarray, low: int, high: int) -> tuple[int, int, int]:
    """(edits, start, end) of the part of ``text`` closest to ``passage`` on the diagonals ``low`` to ``high``.

    Each row of the table holds the band only. A cell is one number: its cost
    above, the start of its path below, so ties take the earliest start.
    """
    width, one = high - low + 1, 1 << 32
    around = np.zeros(len(passage) + width, np.uint32)
    begin, end = max(0, low), min(len(text), low + len(around))
    around[begin - low : end - low] = text[begin:end]
    ramp = np.arange(width, dtype=np.int64) * one
    cells = np.append(np.arange(width, dtype=np.int64), one << 20)
    for row, letter in enumerate(passage):
        best = cells[:-1] + one * (around[row : row + width] != letter)
        np.minimum(best, cells[1:] + one, out=best)
        best -= ramp
        np.minimum.accumulate(best, out=best)
        cells[:-1] = best + ramp
    last = int(np.argmin(cells // one))
    cost, start = divmod(int(cells[last]), one)
    return cost, max(0, low + start), min(len(text), low + last + len(passage))


def _whole(points: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(item, start, end, edits) of the places where an item stands unchanged and as whole words."""
    at, hit = passages.shared(points)
    item = passages.item[hit]
    around = np.concatenate([[32], points, [32]])
    bound = lambda places: (around[places] == 32) | (around[places] == ord(BETWEEN))
    same = bound(at) & bound(at + passages.size + 1)
    at, item = at[same], item[same]
    for a, k in zip(at.tolist(), item.tolist()):
        if np.array_equal(points[a : a + passages.size], passages.texts[k]):
            yield k, a, a + passages.size, 0


def _edited(points: np.ndarray, bounds: np.ndarray, passages: Passages) -> Iterator[tuple[int, int, int, int]]:
    """(item, start, end, edits) of the copies within the edits allowed; text d is ``points[bounds[d]:bounds[d + 1] - 1]``."""
    at, hit = passages.shared(points)
    doc, item, diagonal = np.searchsorted(bounds, at, side="right") - 1, passages.item[hit], at - passages.at[hit]
    # Bands of twice the width needed, in two sets that overlap by half: one band holds all of any copy's q-grams.
    half = 2 * passages.edits[item] + 1
    tried = set()
    for offset in (0, 1):
        band = (diagonal + offset * half) // (2 * half)
        order = np.lexsort((band, item, doc))
        starts = run_starts(doc[order], item[order], band[order])
        sizes = np.diff(np.append(starts, len(order)))
        enough = sizes >= passages.needed[item[order[starts]]]
        for i, size in zip(starts[enough], sizes[enough]):
            run = order[i : i + size]
            d, k, edits = int(doc[run[0]]), int(item[run[0]]), int(passages.edits[item[run[0]]])
            begin, end = int(bounds[d]), int(bounds[d + 1]) - 1
            low, high = int(diagonal[run].min()) - edits - begin, int(diagonal[run].max()) + edits - begin
            if (d, k, low, high) not in tried:
                tried.add((d, k, low, high))
                cost, start, stop = aligned(passages.texts[k], points[begin:end], low, high)
                if cost <= edits:
                    yield k, begin + start, begin + stop, cost


def leaks(texts: list[str | None], groups: list[Passages]) -> list[list[dict]]:
    """For each text the items of which it holds a copy within the edits allowed; spans are in its code points."""
    ends = np.cumsum([len(t or "") + 1 for t in texts])
    points, places = simplified(BETWEEN.join([*(t or "" for t in texts), ""]))
    bounds = np.searchsorted(places, np.concatenate([[0], ends]))
    out: list[set] = [set() for _ in texts]
    for passages in groups:
        for k, start, stop, cost in _edited(points, bounds, passages) if passages.edits.any() else _whole(points, passages):
            d = int(np.searchsorted(bounds, start, side="right")) - 1
            shift = int(ends[d - 1]) if d else 0
            out[d].add((passages.ids[k], int(places[start]) - shift, int(places[stop - 1]) + 1 - shift, cost))
    rows = [sorted(found, key=lambda x: (x[1], x[2], x[0] is None, x[0] or 0, x[3])) for found in out]
    return [[dict(zip(("item_id", "start", "end", "edits"), x)) for x in row] for row in rows]


def _marked(batches: Iterator[pa.RecordBatch], block: list[tuple[int, str]], text: str) -> Iterator[pa.RecordBatch]:
    groups = by_gram_length(block)
    for part in text_slices(batches, text, 1 << 20):
        new = [a + b for a, b in zip(part.column("leaks").to_pylist(), leaks(part.column(text).to_pylist(), groups))]
        yield part.set_column(part.schema.get_field_index("leaks"), "leaks", pa.array(new, LEAKS))


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items whose text a document holds, with span and number of edits.

    A copy may differ in 7 of 100 characters; case, punctuation and white
    space do not count. Documents are read once and never shuffled; the
    benchmark goes to the tasks in blocks of bounded size. An item of fewer than
    15 characters allows no edit and must stand as whole words. Null and empty
    texts hold nothing, and items without a letter or digit are in no document.
    Repeated items are each reported. A column named leaks is replaced, and an
    empty document table gives an empty result.
    """
    kind = "array<struct<item_id:bigint,start:bigint,end:bigint,edits:bigint>>"
    marked = docs.withColumn("leaks", F.array().cast(kind))
    block, held = [], 0
    for row in benchmark.select(F.col(item_id).cast("long"), item_text).toLocalIterator():
        if row[1]:
            block.append((row[0], row[1]))
            held += len(row[1])
        if held >= BLOCK_CHARS:
            marked, block, held = marked.mapInArrow(partial(_marked, block=block, text=text), marked.schema), [], 0
    return marked.mapInArrow(partial(_marked, block=block, text=text), marked.schema) if block else marked
