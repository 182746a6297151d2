"""Vector search, hard negatives and ranked text search against plain searches over all rows, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from taskgrid.llm import hard_negatives, text_search
from taskgrid.llm.vector_search import nearest

ODD_VECTORS = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]


def test_nearest_vectors_equal_a_plain_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((400, 16)).astype(np.float32)
    vectors = np.concatenate([base, np.repeat(base[:1], 300, axis=0), base[1:2] + 1e-3 * rng.standard_normal((200, 16)).astype(np.float32)])
    rows = [(int(i), v) for i, v in zip(rng.permutation(len(vectors)), vectors.tolist())]
    full = rows + [(1000 + i, v) for i, v in enumerate(ODD_VECTORS)] + [(1010, [1.0] * 8), (1020, [1.0, 2.0] * 4), (None, rows[5][1]), rows[3]]
    table = spark.createDataFrame(full, "vec_id long, embedding array<float>").withColumns({c: F.lit("extra") for c in ("node", "vector", "size", "id", "rank")}).repartition(5)
    ids = np.array([i for i, _ in rows])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    got = {}
    for r in sorted(nearest(table, F.col("vec_id") % 10 == 0).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert [(r[0], r[1]) for r in got.pop(1010)] == [(1, 1020)] and [(r[0], r[1]) for r in got.pop(1020)] == [(1, 1010)]
    hits = 0
    assert set(got) == {i for i in ids.tolist() if i % 10 == 0}
    for q in got:
        score = np.round(unit @ unit[ids == q][0], 12)
        want = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:5]
        assert [r[0] for r in got[q]] == [1, 2, 3, 4, 5]
        assert np.allclose([r[2] for r in got[q]], [unit[ids == r[1]][0] @ unit[ids == q][0] for r in got[q]], atol=1e-12)
        hits += len({r[1] for r in got[q]} & set(ids[want].tolist()))
    assert hits >= 0.99 * 5 * len(got)
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).collect() == []


def test_the_curve_visits_every_cell_and_moves_one_step_at_a_time():
    for axes, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        path = cells[np.argsort(hard_negatives.hilbert(cells, bits))]
        assert sorted(hard_negatives.hilbert(cells, bits)) == list(range(len(cells)))
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows, anchors):
    out = []
    for i, label, v in rows:
        if i not in anchors:
            continue
        score = lambda r: int(np.dot(np.array(v, np.int64), np.array(r[2], np.int64)))
        first = lambda found: sorted(found, key=lambda r: (-score(r), r[0]))[:5]
        for p in first(r for r in rows if r[1] == label and r[0] != i):
            fits = first(r for r in rows if r[1] != label and 80 * score(p) <= 100 * score(r) <= 100 * score(p))
            out += [(i, p[0], n + 1, r[0], score(p), score(r)) for n, r in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    rng = np.random.default_rng(6)
    centres = rng.integers(-40, 40, (6, 12))
    vectors = centres[rng.integers(0, 6, 300)] + rng.integers(-9, 9, (300, 12))
    vectors = [*vectors.tolist(), *[vectors[0].tolist()] * 120, [0] * 12]  # many copies under several labels, and a zero
    rows = [(i, int(rng.choice([0, 0, 0, 1, 2])), v) for i, v in enumerate(vectors)] + [(900, 7, vectors[3])]
    odd = [(1000, None, vectors[0]), (1010, 1, None), (1020, 1, [None] * 12), (1030, 1, [float("nan")] * 12), (None, 1, vectors[0])]
    table = spark.createDataFrame([(i, label, None if v is None else [None if x is None else float(x) for x in v]) for i, label, v in rows + odd], "vec_id long, label int, embedding array<double>")
    table = table.withColumns({c: F.lit("extra") for c in ("id", "vector", "no", "size", "rank", "place", "anchor")}).repartition(4)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, "vec_id", "label", "embedding")
    want = plain_negatives(rows, set(range(0, 2000, 10)))
    assert len(want) > 300 and sorted(map(tuple, got.collect())) == want
    assert hard_negatives.mine(table.where("false"), F.lit(True), "vec_id", "label", "embedding").collect() == []


def plain_ranking(docs, queries, k):
    terms = lambda text: [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    split = [(i, Counter(terms(t))) for i, t in docs]
    split = [(i, c, sum(c.values())) for i, c in split if c]
    whole, total = len(split), sum(n for _, _, n in split)
    holders = Counter(t for _, c, _ in split for t in c)
    out = []
    for q, text in set(queries):
        scores = []
        for i, c, n in split:
            m = 100 - 25 + (25 * n * whole) // total
            s = sum(math.floor(1000 * math.log((2 * whole + 2) / (2 * holders[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if s > 0 and i is not None:
                scores.append((-s, i))
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return out


def test_ranked_documents_equal_a_plain_search(spark, texts, monkeypatch):
    monkeypatch.setattr(text_search, "BLOCK", 8)
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 200])))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(60)]  # copies, whose scores tie
    docs += [(500, None), (501, ""), (502, " .,-"), (503, "W1_w2-É é É"), (504, "É" * 3000 + " w3" * 4000), (None, docs[3][1]), docs[5]]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(40)] + [(50, docs[7][1]), (51, "É É w3"), (52, None), (53, "--"), (54, "unheard"), (None, "w1")]
    items = spark.createDataFrame(queries + queries[:2], "item_id long, text string").withColumn("query", F.lit("extra"))
    got = text_search.rank_documents(texts(docs).withColumns({"id": F.lit("extra"), "n": F.lit("extra")}), items, k=10)
    want = plain_ranking(docs, queries, 10)
    assert len(want) > 300 and sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert text_search.rank_documents(texts([]), items).collect() == [] == text_search.rank_documents(texts(docs[:3]), items.where("false")).collect()
