"""Helpers for the Arrow functions that run inside Spark tasks.

Tasks receive Arrow record batches. ``text_slices`` cuts them so that the
NumPy arrays built from one slice stay small, whatever the number or length of
the texts; ``whole_runs`` regroups a sorted partition so that rows with equal
keys are seen together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``max_bytes`` of text; a longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, re-cut so that no run of equal keys is split between two tables."""
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        last_key = tuple(c[-1] for c in columns)
        differs = np.zeros(batch.num_rows, bool)
        for c, last in zip(columns, last_key):
            differs |= c != last
        cut = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
        if cut or last_key != held_key:
            if cut:
                held.append(batch.slice(0, cut))
            if held:
                yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
        held_key = last_key
    if held:
        yield pa.Table.from_batches(held)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Index of the first row of each run of equal values in sorted, equally long columns."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    if n:
        new[0] = True
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``starts[i] … starts[i] + lengths[i] - 1``."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)


def mixed(values: np.ndarray) -> np.ndarray:
    """Each unsigned 64-bit value scrambled so that every bit depends on all bits (SplitMix64's finaliser)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


class RollingHash:
    """Polynomial hashes modulo 2**64 of any range of a sequence, from one running sum.

    The base is odd, so it has an inverse and a range's hash does not depend
    on where the range lies.
    """

    def __init__(self, base: int):
        self.base = base | 1
        self.inverse = pow(self.base, -1, 1 << 64)
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            self._powers, self._inverses = (self._series(x, 1 << (n - 1).bit_length()) for x in (self.base, self.inverse))

    @staticmethod
    def _series(factor: int, size: int) -> np.ndarray:
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    def ranges(self, values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Scrambled hash of ``values[starts[i]:stops[i]]`` for each i."""
        self._grow(len(values) + 1)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * self._powers[: len(values)], out=sums[1:])
        return mixed((sums[stops] - sums[starts]) * self._inverses[starts])


WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word in UTF-8 bytes; words are divided by ASCII white space."""
    white = WHITE[data]
    edge = np.diff(np.concatenate([[1], white.view(np.int8), [1]]))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def joined_bytes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, each followed by a line feed, and the start of each text in it."""
    values = [t.encode("utf-8", "surrogatepass") if t is not None else b"" for t in texts]
    starts = np.cumsum([0] + [len(v) + 1 for v in values], dtype=np.int64)
    return np.frombuffer(b"\n".join(values) + b"\n", np.uint8) if values else np.zeros(0, np.uint8), starts
