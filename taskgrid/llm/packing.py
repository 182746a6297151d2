"""Packing of tokenised examples into training sequences: vector bin packing by dot product.

A sequence has three limits at once: tokens, segments (pieces of examples) and
tokens that bear loss. Each waiting piece is a vector of those three sizes. The
next piece is the one whose vector has the largest dot product with the room
left in the open sequence, both measured in shares of the limits. When no
waiting piece fits, the best one is cut, so sequences end full.

Each task packs its own part of the table, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from taskgrid.llm.arrow_tools import joined_bytes, ragged, text_slices, word_bounds

SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long, loss_tokens long"


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


SIGNS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"
PLAIN = re.compile(rb"(?:[a-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+|[" + re.escape(SIGNS).encode() + rb"]+")
# Byte-level vocabularies write printable bytes as themselves and the others, in order, as the letters from code point 256.
HIDDEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(HIDDEN_BYTES)}


class WordTokenizer:
    """Token ids of texts for tokenizers that ignore case and never join text across white space, or letters with signs.

    Parts of words repeat, so each one is encoded once and remembered. The
    memory is emptied when it holds ``most`` parts.
    """

    def __init__(self, path: str, most: int = 250_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.sizes = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)

    def _learn(self, parts: list[bytes]) -> None:
        for i in range(0, len(parts), 4096):
            encoded = [self._ids(p) for p in parts[i : i + 4096]]
            sizes, first = np.array([len(e) for e in encoded]), len(self.places)
            last, used = first + len(encoded), self.used + int(sizes.sum())
            while used > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            while last > len(self.sizes):
                self.sizes, self.starts = (np.concatenate([x, np.zeros_like(x)]) for x in (self.sizes, self.starts))
            self.ids[self.used : used] = [x for e in encoded for x in e]
            self.sizes[first:last], self.starts[first:last] = sizes, self.used + np.cumsum(sizes) - sizes
            self.places.update(zip(parts[i : i + 4096], range(first, last)))
            self.used = used

    def _ids(self, part: bytes) -> list[int]:
        """Plain parts go straight to the merges, in the byte alphabet that the tokenizer writes them in."""
        if not PLAIN.fullmatch(part):
            return self.tokenizer.encode(part.decode("utf-8", "replace"), add_special_tokens=False).ids
        text = part.decode() if part.isascii() else part.decode().lower().encode().decode("latin-1").translate(BYTE_LETTERS)
        return [t.id for t in self.model.tokenize(text)]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.places) > self.most:
            self._forget()
        data, at = joined_bytes(texts)
        data, begins, ends = word_parts(data)
        sizes = ends - begins
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data[ragged(begins, sizes)])]).dictionary_encode()
        parts = found.dictionary.to_pylist()
        self._learn([p for p in parts if p not in self.places])
        places = np.fromiter(map(self.places.__getitem__, parts), np.int64, len(parts))[found.indices.to_numpy()]
        ids, counts = self.ids[ragged(self.starts[places], self.sizes[places])], np.concatenate([[0], np.cumsum(self.sizes[places])])
        return np.split(ids, counts[np.searchsorted(begins, at[1:-1])]) if len(texts) > 1 else [ids]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def _kinds() -> np.ndarray:
    """Kind of each byte: 0 white space, 1 letters, 2 signs, 3 what may belong with its neighbours."""
    kinds = np.full(256, 3, np.int8)
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[[*range(65, 91), *range(97, 123)]] = 1
    kinds[[ord(c) for c in SIGNS]] = 2
    return kinds


KINDS = _kinds()


def word_parts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(data, starts, ends) of runs of letters and of signs; plain words in lower case.

    A word with digits, apostrophes, ``<`` or letters beyond Latin-1 stays one
    part as written, since the tokenizer may treat these together.
    """
    kinds = KINDS[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kinds[accented] = kinds[accented + 1] = 1
    begins, ends = word_bounds(data)
    odd = np.concatenate([[0], np.cumsum(kinds == 3)])
    whole = odd[ends] > odd[begins]
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    kept = ragged(begins[whole], (ends - begins)[whole])
    lower[kept] = data[kept]
    cuts = np.flatnonzero((kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)) + 1
    cuts = cuts[~whole[np.searchsorted(begins, cuts, side="right") - 1]]
    return lower, np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))


@dataclass
class Piece:
    """Part of an example that waits for a place: ids from ``start``; those from ``loss_from`` on bear loss."""

    row: tuple
    ids: np.ndarray
    start: int
    loss_from: int
    total: int

    def loss(self, length: int | None = None) -> int:
        length = len(self.ids) if length is None else length
        return length - min(length, max(0, self.loss_from - self.start))

    def fitting(self, tokens: int, loss: int) -> int:
        """Length of the longest first part within both limits."""
        return min(len(self.ids), tokens, max(0, self.loss_from - self.start) + loss)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        make = lambda ids, start: Piece(self.row, ids, start, self.loss_from, self.total)
        return make(self.ids[:length], self.start), make(self.ids[length:], self.start + length)


@dataclass
class Packer:
    limits: Limits
    first_id: int
    waiting_most: int = 1024
    sequences: int = 0
    waiting: list[Piece] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.whole = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Whole sequences cut from a long example at once; the rest waits for company."""
        while (n := piece.fitting(self.limits.tokens, self.limits.loss_tokens)) < len(piece.ids) or n == self.limits.tokens:
            head, piece = piece.cut(n)
            if n == self.limits.tokens:
                yield from self.emit([head], n)
            else:
                self.waiting.append(head)
        if len(piece.ids):
            self.waiting.append(piece)
        while len(self.waiting) >= self.waiting_most:
            yield from self.fill(self.waiting_most // 2)

    def fill(self, leave: int) -> Iterator[tuple]:
        """Sequences from the waiting pieces until ``leave`` are left."""
        sizes = np.array([[len(p.ids), 1, p.loss()] for p in self.waiting], float).reshape(-1, 3)
        here = np.ones(len(self.waiting), bool)
        while here.sum() > leave:
            room, taken = self.whole.copy(), []
            while room[0] > 0 and room[1] > 0 and here.any():
                score = np.where(here, (sizes / self.whole) @ (room / self.whole), -1.0)
                fits, long = here & (sizes <= room).all(axis=1), here & (sizes[:, 0] >= room[0])
                if room[1] == 1 and long.any():  # the last segment has to fill what is left
                    fits = long
                best = int(np.argmax(np.where(fits, score, -1.0) if fits.any() else score))
                piece = self.waiting[best]
                n = piece.fitting(int(room[0]), int(room[2]))
                if not n:
                    break
                head, rest = piece.cut(n)
                taken.append(head)
                room -= (n, 1, head.loss())
                self.waiting[best], here[best] = rest, len(rest.ids) > 0
                sizes[best] = len(rest.ids), 1, rest.loss()
            yield from self.emit(taken, self.limits.tokens) if room[0] == 0 else self.tail(taken)
        self.waiting = [p for p, x in zip(self.waiting, here) if x]

    def tail(self, pieces: list[Piece]) -> Iterator[tuple]:
        """A sequence that its pieces can't fill, cut into sequences of falling powers of two: none is padded."""
        left = sum(len(p.ids) for p in pieces)
        while left:
            size, room, taken = 1 << (left.bit_length() - 1), 1 << (left.bit_length() - 1), []
            while room:
                head, rest = pieces[0].cut(min(room, len(pieces[0].ids)))
                taken.append(head)
                room -= len(head.ids)
                pieces = [rest, *pieces[1:]] if len(rest.ids) else pieces[1:]
            yield from self.emit(taken, size)
            left -= size

    def emit(self, pieces: list[Piece], size: int) -> Iterator[tuple]:
        at, sequence = 0, self.first_id + self.sequences
        self.sequences += 1
        for p in pieces:
            yield (*p.row, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.total, sequence, at, size, p.loss())
            at += len(p.ids)


def pack(examples: DataFrame, tokenizer_path: str, limits: Limits = Limits(), text: str = "text", prompt: str | None = None,
         keep: tuple[str, ...] = ("doc_id",), end_id: int = 2) -> DataFrame:
    """One row per piece: the ``keep`` columns, its place in its example and in its sequence, and its token ids.

    An example is the ids of ``prompt`` (which bear no loss), those of
    ``text``, then ``end_id``. A null or empty text is ``end_id`` alone.
    Examples may be cut anywhere; every id lies in exactly one piece. ``ids``
    holds little-endian unsigned 32-bit numbers, ``sequence_tokens`` the length
    to pad the sequence to. That is the token limit, but for sequences that
    another limit or the end of a task leaves part-filled, which are cut into
    powers of two. Repeated rows are packed each for
    itself; an empty table gives no rows. ``sequence_id`` is unique, with gaps.
    """
    chosen = examples.select(*keep, F.col(text).alias("_text"), (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("_prompt"))
    schema = StructType([*chosen.schema[: len(keep)], *StructType.fromDDL(SCHEMA)])
    return chosen.mapInArrow(partial(_packed, path=tokenizer_path, limits=limits, kept=len(keep), end_id=end_id, schema=to_arrow_schema(schema)), schema)


def _packed(batches: Iterator[pa.RecordBatch], path: str, limits: Limits, kept: int, end_id: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(path)
    packer = Packer(limits, TaskContext.get().partitionId() << 33)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    rows: list[tuple] = []
    for part in text_slices(batches, "_text", 1 << 20):
        keys = list(zip(*[part.column(i).to_pylist() for i in range(kept)]))
        texts, prompts = part.column("_text").to_pylist(), part.column("_prompt").to_pylist()
        asked = tokenizer.encode(prompts) if any(prompts) else [np.zeros(0, np.uint32)] * len(prompts)
        for key, before, ids in zip(keys, asked, tokenizer.encode(texts)):
            whole = np.concatenate([before, ids, np.array([end_id], np.uint32)])
            rows += packer.add(Piece(key, whole, 0, len(before), len(whole)))
        if len(rows) >= 2000:
            yield batch(rows)
            rows = []
    rows += packer.fill(0)
    if rows:
        yield batch(rows)
