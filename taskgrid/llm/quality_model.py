"""Text quality by perplexity under an interpolated modified Kneser-Ney model.

The model predicts whole words, and falls back on n-grams of their letters, so
words that the trusted texts lack are judged too. All words of the trusted
texts are counted, in a table that grows with them. Only the spelling part has
a fixed size: 40 character classes in runs of four.

The bits that a text costs are those of its spelling plus a correction for each
word that the model knows. So each document asks once for each of its words,
and a join on these gives the perplexity. The commonest words need no join: at
most 1 / COMMON_SHARE of them are sent to all tasks.

A document is rejected when its perplexity lies far above the usual range of
its language: the limit comes from quantiles of the trusted documents there.

A few insults hardly change the perplexity of a long text. So the words of
texts known to be toxic are counted too, and a document is also rejected when
its telling words, which are far likelier in those texts than in trusted ones,
add up to more than is usual for trusted documents of its language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.llm.arrow_tools import RollingHash, mixed, run_starts, text_slices
from taskgrid.llm.spans import document_key
from taskgrid.llm.tables import saved

CLASSES, ORDER = 40, 4
SPACE = 28
ONLY_SPACES = sum(SPACE * CLASSES**i for i in range(ORDER))  # the n-gram at the end of a text
UNIT = 1 << 16  # bits are summed as whole numbers of this fraction, so that the order of rows never matters
EDGE = np.uint64(0x5851F42D4C957F2D)  # stands after the last word of a text
LETTERS = RollingHash(0x9E3779B97F4A7C15)
PRIOR_CHARS = 200  # characters of usual text that every document is credited with, so that short texts are not judged by chance
LEAST_CHARS = 100  # shorter texts do not take part in setting the limits
LEAST_SHARE = 0.001
COMMON_SHARE = 1e-6
TELLING_BITS = 4.0  # a word is telling when toxic texts are over 2**4 times as likely to have it
DOUBT = 0.15  # of a text, credited to both sides of that comparison, so that it takes three toxic texts to make a word telling


@lru_cache
def character_classes() -> np.ndarray:
    """Class of each code point of the basic plane: letters, capitals, digits, white space and kinds of signs."""

    def of(c: str) -> int:
        if "a" <= c <= "z":
            return ord(c) - ord("a")
        if "A" <= c <= "Z":
            return 26
        if c.isdigit():
            return 27
        if c.isspace():
            return SPACE
        if c.isalpha():
            return 34 + ord(c) % 5
        return {".": 29, ",": 30, "!": 33, "?": 33}.get(c, 31 if c in "'\"-():;" else 32 if c < "\x80" else 39)

    return np.array([of(chr(i)) for i in range(1 << 16)], np.int64)


@dataclass
class Letters:
    """The letters of some texts, with three spaces between words and four after the last."""

    points: np.ndarray
    codes: np.ndarray  # number of the n-gram that ends at each letter
    counted: np.ndarray  # letters, one space after each word and one at the end of the text
    ends: np.ndarray  # where each text ends


def letters(texts: list[str | None]) -> Letters:
    spaced = ["   ".join(words) + "    " if (words := (t or "").split()) else "" for t in texts]
    points = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32)
    c = np.concatenate([np.full(ORDER - 1, SPACE), np.where(points < 1 << 16, character_classes()[points & 0xFFFF], 39)])
    codes = np.zeros(len(points), np.int64)
    for i in range(ORDER):
        codes = codes * CLASSES + c[i : i + len(points)]
    ends, letter = np.cumsum([len(s) for s in spaced]), points != 32
    counted = letter.copy()
    counted[1:] |= letter[:-1]
    counted[ends[ends > 0] - 1] = True
    return Letters(points, codes, counted, ends)


COUNTS = "word string, times long, texts long"


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs and in how many texts; the empty word stands for the end of each text that has words."""
    for part in text_slices(batches, "text"):
        texts = [found for t in part.column("text").to_pylist() if (found := (t or "").split())]
        times = Counter(chain.from_iterable(texts))
        holding = Counter(chain.from_iterable(map(set, texts)))
        times[""] = holding[""] = len(texts)
        yield pa.RecordBatch.from_arrays([pa.array(times.keys(), pa.string()), pa.array(times.values(), pa.int64()), pa.array([holding[w] for w in times], pa.int64())],
                                         ["word", "times", "texts"])


def _spelling_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of the letters of all words, each as often as its word occurs."""
    counts, ends = np.zeros(CLASSES**ORDER, np.int64), 0
    for part in text_slices(batches, "word"):
        spelled, times = part.column("word").to_pylist(), part.column("times").to_numpy()
        found = letters(spelled)
        weights = np.repeat(times, np.diff(found.ends, prepend=0))
        np.add.at(counts, found.codes[found.counted], weights[found.counted])
        ends += sum(int(n) for w, n in zip(spelled, times) if not w)
    counts[ONLY_SPACES] = ends
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["ngram", "count"])


@dataclass
class SpellingModel:
    """Bits of each character of a word given the three before it, in UNITs."""

    bits: np.ndarray

    @staticmethod
    def from_counts(ngrams: np.ndarray, counts: np.ndarray) -> SpellingModel:
        """Interpolated modified Kneser-Ney: lower orders count the different characters seen before an n-gram."""
        table = np.zeros(CLASSES**ORDER, np.float32)
        table[ngrams] = counts
        tables = [table]
        for _ in range(ORDER - 1):
            tables.append((tables[-1].reshape(CLASSES, -1) > 0).sum(axis=0).astype(np.float32))
        chance = np.full((1, CLASSES), 1 / CLASSES, np.float32)
        for table in reversed(tables):
            table = table.reshape(-1, CLASSES)
            n = [max(1, int((table == k).sum())) for k in (1, 2, 3, 4)]
            y = n[0] / (n[0] + 2 * n[1])
            cut = np.array([0.0, *(min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))], np.float32)
            taken = cut[np.minimum(table, 3).astype(np.int8)]
            total = table.sum(axis=1, keepdims=True)
            lower = np.tile(chance, (len(table) // len(chance), 1))
            share = np.divide(taken.sum(axis=1, keepdims=True), total, out=np.ones_like(total), where=total > 0)
            chance = np.divide(table - taken, total, out=np.zeros_like(table), where=total > 0) + share * lower
        return SpellingModel(np.rint(-np.log2(chance) * UNIT).astype(np.int32).ravel())


@dataclass
class Words:
    """Every word of some texts, with the edge as the last word of each text."""

    text: np.ndarray
    word: np.ndarray
    spelling: np.ndarray  # bits, in UNITs


def words(found: Letters, spelling: SpellingModel) -> Words:
    letter = np.concatenate([[0], (found.points != 32).view(np.int8), [0]])
    starts, stops = (np.flatnonzero(np.diff(letter) == d) for d in (1, -1))
    bits = np.concatenate([[0], np.cumsum(np.where(found.counted, spelling.bits[found.codes], 0), dtype=np.int64)])
    text = np.searchsorted(found.ends, starts, side="right")
    whole = np.unique(text)
    end = found.ends[whole]
    return Words(np.concatenate([text, whole]), np.concatenate([LETTERS.ranges(found.points + np.uint32(1), starts, stops), np.full(len(whole), EDGE)]),
                 np.concatenate([bits[stops + 1] - bits[starts], bits[end] - bits[end - 1]]))


def _spelled(batches: Iterator[pa.RecordBatch], spelling) -> Iterator[pa.RecordBatch]:
    """The hash and the spelling's bits of each word, and its other columns; the empty word has the bits of a text's end."""
    for part in text_slices(batches, "word"):
        w = words(letters(part.column("word").to_pylist()), spelling.value)
        key, bits = np.full(part.num_rows, EDGE), np.full(part.num_rows, spelling.value.bits[ONLY_SPACES], np.int64)
        inner = w.word != EDGE
        key[w.text[inner]], bits[w.text[inner]] = w.word[inner], w.spelling[inner]
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(bits), *part.columns[1:]], ["key", "spelling", *part.schema.names[1:]])


def discount(counts: DataFrame, column: str) -> Column:
    """What modified Kneser-Ney takes from a count of 1, 2, and 3 or more, from how many words occur 1 to 4 times."""
    n = [max(1, x or 0) for x in counts.agg(*[F.count_if(F.col(column) == k) for k in (1, 2, 3, 4)]).first()]
    y = n[0] / (n[0] + 2 * n[1])
    one, two, more = (min(k - 0.05, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))
    return F.when(F.col(column) == 1, one).when(F.col(column) == 2, two).otherwise(more)


@dataclass
class WordModel:
    """``table`` has, for each known word, its ``key``, the bits it adds to the spelling, its count and how telling it is.

    ``fair_telling`` is the latter as if one trusted text with the word were
    missing. ``common`` marks the words that all tasks hold. ``unknown`` are
    the bits it costs to fall back on the spelling of a word.
    """

    spelling: SpellingModel
    unknown: int
    table: DataFrame


def train(trusted: DataFrame, text: str = "text") -> WordModel:
    """The model of all texts of ``trusted``; without any, every character is as likely."""
    return fitted(trusted.select(F.col(text).alias("text")).mapInArrow(_word_counts, COUNTS))


def telling(known: DataFrame, texts: Column) -> Column:
    """Bits above TELLING_BITS by which toxic texts are likelier than trusted ones to have a word that ``texts`` trusted ones have."""
    whole = known.where("word = ''").select("texts", "toxic").first()
    ratio = whole.toxic / whole.texts if whole and whole.texts else 1.0
    doubt = DOUBT * max(1.0, ratio)
    bits = F.log2((F.col("toxic") + doubt) / (F.greatest(texts, F.lit(0)) * ratio + doubt)) - TELLING_BITS
    return F.round(F.greatest(bits, F.lit(0.0)) * UNIT).cast("long")


def fitted(counted: DataFrame, toxic: DataFrame | None = None) -> WordModel:
    """The model of a table of word counts, in which a word may have several rows, and of those of toxic texts."""
    none = F.lit(0).cast("long")
    rows = counted.select("word", "times", "texts", none.alias("toxic"))
    if toxic is not None:
        rows = rows.union(toxic.select("word", none, none, "texts"))
    known = saved(rows.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("times", "texts", "toxic")]).where("times > 0 OR toxic > 0"), "known-words")
    trusted = known.where("times > 0")
    counts = trusted.select("word", "times").mapInArrow(_spelling_counts, "ngram long, count long").groupBy("ngram").agg(F.sum("count").alias("count"))
    spelling = SpellingModel.from_counts(*fetched(counts, "ngram", "count"))
    sent = counted.sparkSession.sparkContext.broadcast(spelling)
    cut = discount(trusted, "times")
    tokens, taken = trusted.agg(F.sum("times"), F.sum(cut)).first()
    share = taken / tokens if tokens else 1.0
    unknown = float(-np.log2(share))
    spelled = F.col("spelling") / UNIT
    chance = (F.col("times") - cut) / float(tokens or 1) + share * F.pow(F.lit(2.0), -spelled)
    size = known.agg(F.sum(F.col("times") + F.col("toxic"))).first()[0] or 0
    words_known = known.select("word", "times", telling(known, F.col("texts")).alias("telling"), telling(known, F.col("texts") - 1).alias("fair_telling"),
                               (F.col("times") + F.col("toxic") >= COMMON_SHARE * size).alias("common"))
    table = words_known.mapInArrow(partial(_spelled, spelling=sent), "key long, spelling long, times long, telling long, fair_telling long, common boolean").select(
        "key", F.when(F.col("times") > 0, F.round((-F.log2(chance) - spelled - unknown) * UNIT).cast("long")).otherwise(0).alias("bits"), "times", "telling", "fair_telling", "common")
    return WordModel(spelling, round(unknown * UNIT), saved(table, "word-model"))


def fetched(df: DataFrame, *columns: str) -> list[np.ndarray]:
    """Columns of whole numbers, brought to the driver as arrays and not row by row."""
    found = df.select(*[F.col(c).cast("long").alias(c) for c in columns]).toArrow()
    return [found[c].to_numpy() for c in columns]


def bit_map(keys: DataFrame) -> np.ndarray:
    """2**25 bits, with those set that belong to the hashes in column ``key``: 4 MB for a table of any size."""
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(key, 39) & 63 AS int))")
    slots = keys.groupBy(F.shiftrightunsigned("key", 45).alias("slot")).agg(F.bit_or(bit).alias("held"))
    held = np.zeros(1 << 19, np.int64)
    at, bits = fetched(slots, "slot", "held")
    held[at] = bits
    return held.view(np.uint64)


def may_hold(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly not in the table that ``held`` was made of."""
    keys = keys.view(np.uint64)
    return (held[keys >> np.uint64(45)] >> ((keys >> np.uint64(39)) & np.uint64(63))) & np.uint64(1) > 0


def _sifted(batches: Iterator[pa.RecordBatch], inside, outside=None) -> Iterator[pa.RecordBatch]:
    """Rows whose key may be in all of the bit maps ``inside`` and is certainly not in ``outside``."""
    for batch in batches:
        key = batch.column("key").to_numpy()
        chosen = np.logical_and.reduce([may_hold(held.value, key) for held in inside])
        yield batch.filter(pa.array(chosen & ~may_hold(outside.value, key) if outside else chosen))


def _sifted_counts(batches: Iterator[pa.RecordBatch], inside, outside) -> Iterator[pa.RecordBatch]:
    return _word_counts(_sifted(batches, inside, outside))


def counts_of(docs: DataFrame, ids: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Word counts of the documents whose id is in column ``doc`` of ``ids``, almost all without a shuffle of texts.

    One bit map holds the wanted ids, a second the other ids that the first
    lets through. What is in the first alone is wanted for certain, and only
    the few texts in both are joined with the ids.
    """
    send = docs.sparkSession.sparkContext.broadcast
    key = F.xxhash64("doc").alias("key")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL").select("doc", key, "text")
    wanted = send(bit_map(ids.select(key)))
    passed = rows.select("doc", "key").mapInArrow(partial(_sifted, inside=[wanted]), "doc long, key long")
    others = send(bit_map(passed.join(ids, "doc", "left_anti")))
    certain = rows.mapInArrow(partial(_sifted_counts, inside=[wanted], outside=others), COUNTS)
    unclear = rows.mapInArrow(partial(_sifted, inside=[wanted, others]), "doc long, key long, text string").join(ids, "doc", "left_semi")
    return certain.union(unclear.select("text").mapInArrow(_word_counts, COUNTS))


@dataclass
class TaskModel:
    """What every task holds of a model: the spelling, the commonest keys, and a bit map that rules out most unknown keys."""

    spelling: SpellingModel
    unknown: int
    keys: np.ndarray
    bits: np.ndarray
    times: np.ndarray
    telling: np.ndarray
    fair_telling: np.ndarray
    held: np.ndarray

    @staticmethod
    def of(model: WordModel) -> TaskModel:
        top = fetched(model.table.where("common"), "key", "bits", "times", "telling", "fair_telling")
        order = np.argsort(top[0])
        return TaskModel(model.spelling, model.unknown, *[c[order] for c in top], bit_map(model.table.where("NOT common")))


ASKED = "doc long, twin int, key long, times long, bits long, fair_bits long, size long, telling long, fair_telling long"


def _asked(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """One row per document with the bits known here, and one per word that has to be looked up."""
    m = model.value
    for part in text_slices(batches, "_text"):
        found = letters(part.column("_text").to_pylist())
        w, n = words(found, m.spelling), part.num_rows
        key, text = w.word.view(np.int64), w.text
        order = np.lexsort((key, text))
        starts = run_starts(text[order], key[order])
        key, text, times = key[order][starts], text[order][starts], np.diff(np.append(starts, len(order)))
        at = np.minimum(np.searchsorted(m.keys, key), max(0, len(m.keys) - 1))
        here = m.keys[at] == key if len(m.keys) else np.zeros(len(key), bool)
        bits = np.zeros(n, np.int64)
        np.add.at(bits, w.text, w.spelling + m.unknown)
        fair = bits.copy()
        np.add.at(bits, text[here], times[here] * m.bits[at[here]])
        others = here & (m.times[at] > times) if len(m.keys) else here
        np.add.at(fair, text[others], times[others] * m.bits[at[others]])
        told, fair_told = np.zeros(n, np.int64), np.zeros(n, np.int64)
        np.add.at(told, text[here], m.telling[at[here]])
        np.add.at(fair_told, text[here], m.fair_telling[at[here]])
        size = np.diff(np.concatenate([[0], np.cumsum(found.counted)])[np.concatenate([[0], found.ends])])
        ask = np.flatnonzero(~here & may_hold(m.held, key))
        row = np.concatenate([np.arange(n), text[ask]])
        none = np.zeros(len(ask), np.int64)
        doc = part.column("doc").to_numpy()
        own = mixed(doc.view(np.uint64) + np.arange(n, dtype=np.uint64)).view(np.int64)  # spreads these rows; they match nothing, as they ask zero times
        longs = [np.concatenate(x) for x in ([own, key[ask]], [np.zeros(n, np.int64), times[ask]], [bits, none], [fair, none], [size, none], [told, none], [fair_told, none])]
        yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(row)), part.column("twin").take(pa.array(row)), *[pa.array(x, pa.int64()) for x in longs]],
                                         [f.split()[0] for f in ASKED.split(", ")])


def text_bits(docs: DataFrame, model: WordModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document (doc, twin): ``bits``, ``telling`` and ``size`` in characters, summed over exact repeats of its row.

    ``fair_bits`` leaves out what the model knows from as many occurrences as
    this text has, and ``fair_telling`` one trusted text, so that a text the
    model was trained on is no evidence for itself.
    """
    sent = docs.sparkSession.sparkContext.broadcast(TaskModel.of(model))
    asked = docs.select(*document_key(doc_id, text), F.col(text).alias("_text")).mapInArrow(partial(_asked, model=sent), ASKED)
    known = model.table.where("NOT common").select("key", F.col("bits").alias("more"), F.col("times").alias("seen"), F.col("telling").alias("tells"), F.col("fair_telling").alias("fair_tells"))
    more = F.coalesce(F.col("times") * F.col("more"), F.lit(0))
    told = lambda own, found: F.sum(F.col(own) + F.when(F.col("times") > 0, F.coalesce(found, F.lit(0))).otherwise(0)).alias(own)
    return (
        asked.join(known, "key", "left").where("times = 0 OR more IS NOT NULL")
        .groupBy("doc", "twin")
        .agg(F.sum(F.col("bits") + more).alias("bits"), F.sum(F.col("fair_bits") + F.when(F.col("seen") > F.col("times"), more).otherwise(0)).alias("fair_bits"),
             told("telling", "tells"), told("fair_telling", "fair_tells"), F.sum("size").alias("size"), F.count_if(F.col("times") == 0).alias("copies"))
    )


def judge(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", toxic: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``perplexity`` (per character), ``limit`` and ``kept``, by a model of the documents whose id is in ``trusted``.

    The limit of a language lies twice as far above the median of its trusted
    documents as their 99th percentile does. A document is also not kept when
    its words are more telling of the documents whose id is in ``toxic`` than a
    limit from the 99.5th percentile allows, whatever its perplexity. A language with less than a
    thousandth of the trusted documents, and a null one, take the limits of all
    languages together. Without trusted documents nothing is rejected.

    A document is credited with PRIOR_CHARS characters of usual text. A null or
    empty text so has the usual perplexity and is kept. Repeated rows stay
    repeated. Columns of ``docs`` with the three new names are replaced.
    """
    docs = docs.drop("perplexity", "limit", "kept")
    ids_of = lambda df: df.select(F.col(doc_id).cast("long").alias("doc")).where("doc IS NOT NULL").distinct().hint("merge")  # ids grow with the corpus, so they are never sent to all tasks
    ids = ids_of(trusted)
    bad = None if toxic is None else counts_of(docs, ids_of(toxic), doc_id, text)
    sums = text_bits(docs, fitted(counts_of(docs, ids, doc_id, text), bad), doc_id, text)
    is_trusted = F.col("trusted").isNotNull()
    scores = saved(
        sums.join(ids.withColumn("trusted", F.lit(True)), "doc", "left")
        .select("doc", "twin", is_trusted.alias("trusted"), (F.when(is_trusted, F.col("fair_bits")).otherwise(F.col("bits")) / UNIT / F.col("copies")).alias("bits"),
                (F.when(is_trusted, F.col("fair_telling")).otherwise(F.col("telling")) / UNIT / F.col("copies")).alias("telling"),
                (F.col("size") / F.col("copies")).alias("size")), "text-scores")
    good = (
        docs.select(*document_key(doc_id, text), F.col(lang).alias("lang"))
        .join(scores.where(F.col("trusted") & (F.col("size") >= LEAST_CHARS)).hint("merge"), ["doc", "twin"])
        .select("lang", (F.col("bits") / F.col("size")).alias("rate"), "telling")
    )
    good = saved(good, "trusted-scores")
    marks, told = F.percentile_approx("rate", [0.5, 0.99], 1000), F.percentile_approx("telling", [0.5, 0.995], 1000)
    count, both, tells = good.agg(F.count(F.lit(1)), marks, told).first()
    usual, most, most_telling = (both[0], 2 * both[1] - both[0], 2 * tells[1] - tells[0]) if count else (0.0, float("inf"), float("inf"))
    # At most 1 / LEAST_SHARE languages have limits of their own, so the table is always small.
    limits = F.broadcast(saved(
        good.groupBy("lang").agg(F.count(F.lit(1)).alias("documents"), marks.alias("marks"), told.alias("told")).where(F.col("documents") >= LEAST_SHARE * count)
        .select(F.col("lang").alias("_lang"), F.expr("marks[0]").alias("_usual"), F.expr("2 * marks[1] - marks[0]").alias("_most"), F.expr("2 * told[1] - told[0]").alias("_most_telling")), "quality-limits"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(lang).alias("_of"), *document_key(doc_id, text))
    scored = rows.join(scores.hint("merge"), ["doc", "twin"]).join(limits, F.col("_of") == F.col("_lang"), "left")
    rate = (F.col("bits") + PRIOR_CHARS * F.coalesce("_usual", F.lit(usual))) / (F.col("size") + PRIOR_CHARS)
    limit = F.coalesce("_most", F.lit(most))
    kept = (rate <= limit) & (F.col("telling") <= F.coalesce("_most_telling", F.lit(most_telling)))
    return scored.select("_row.*", F.pow(F.lit(2.0), rate).alias("perplexity"), F.pow(F.lit(2.0), limit).alias("limit"), kept.alias("kept"))
