"""SimHash groups, vector links and components against plain searches over all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F
from taskgrid.llm.components import _large_star, _small_star, components
from taskgrid.llm.simhash import near_duplicates, one_of_each, variants
from taskgrid.llm.vector_dedup import near_duplicate_vectors


def brute_groups(nodes, near):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                parent[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, x) for x in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300), (5, 6)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100), **dict.fromkeys((200, 201, 202), 200)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_equal_a_plain_search(texts):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 60, 300])))) for i in range(60)]
    base = rows[0][1].split() + rng.choices(words, k=400)
    for i in range(100, 180):  # a large group of near copies
        copy = list(base)
        copy[rng.randrange(len(copy))] = "changed"
        rows.append((i, " ".join(copy)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, rows[70][1].upper()), (204, "É é"), (204, "É é"), (None, rows[3][1]), (205, rows[3][1])]
    prints = {t: brute_fingerprint(t) for _, t in rows}
    values = sorted(set(prints.values()))
    group = brute_groups(values, lambda a, b: (a ^ b).bit_count() <= 3)
    least = {}
    for i, t in rows:
        if i is not None:
            least[group[prints[t]]] = min(i, least.get(group[prints[t]], i))
    got = near_duplicates(texts(rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in got) == sorted((str(i), prints[t], least[group[prints[t]]]) for i, t in rows)
    assert sorted(r.doc_id for r in one_of_each(texts(rows)).collect()) == sorted(least.values())
    assert near_duplicates(texts([])).collect() == []


def test_group_tables_are_not_gathered_on_the_driver(spark, texts):
    docs = texts([(i, f"text number {i % 7}") for i in range(40)])
    edges = spark.createDataFrame([(3, 2), (2, 1), (5, 4)], "u long, v long")
    for df in (near_duplicates(docs), one_of_each(docs), _large_star(edges), _small_star(edges)):
        assert df.collect()
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_variants_are_made_in_many_tasks(spark):
    rows = variants(spark.createDataFrame([(i * 7919,) for i in range(100)] * 2, "fingerprint long"))
    assert rows.count() == 6400
    assert rows.select(F.spark_partition_id()).distinct().count() > 4


def test_vector_links_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 32))
    vectors = np.concatenate([c + 0.25 * rng.standard_normal((n, 32)) for c, n in zip(centres, [1, 2, 3, 60, *[5] * 8])]).tolist()
    vectors += [vectors[0], vectors[0], vectors[40], [3 * x for x in vectors[40]]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1.0] * 8, [1.0] * 8]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = brute_groups(list(range(len(vectors))), lambda a, b: near[a, b])
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.9999).collect()}
    assert len(got) == len(rows)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), group[i], group[i] == i)
    last = len(rows)
    assert [(got[i].n_links, got[i].component_id) for i in range(len(vectors), last)] == [(0, i) for i in range(len(vectors), last - 2)] + [(1, last - 2)] * 2
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
