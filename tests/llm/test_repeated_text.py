"""Passage and line removal against plain searches over small corpora."""

import random

from taskgrid.llm.line_dedup import drop_repeated_lines
from taskgrid.llm.span_dedup import drop_repeated_passages


def corpus(seed, between=" "):
    """Made-up texts that share passages of many lengths, with an exact copy, a text that repeats itself and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    shared = [[rng.choice(words) for _ in range(n)] for n in (5, 19, 20, 21, 30, 60)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randrange(1, 6)):
            text += [rng.choice(words) for _ in range(rng.randrange(40))] + rng.choice(shared)[rng.randrange(3) :]
        rows.append((i * 3, between.join(text)))
    rows += [(500, rows[4][1]), (501, between.join(shared[5] * 3)), (502, ""), (503, None), (504, " \t\n "), (505, "the " * 100)]
    return rows + [(506, "héllo wörld " * 30), (506, "héllo wörld " * 30), (None, rows[7][1]), (507, between.join(shared[4]).upper())]


def brute_passages(rows, size=20):
    first, out = {}, {}
    order = sorted({(i is None, i or 0, t or "") for i, t in rows})
    for null, doc, text in order:
        words = text.encode().split()
        gone = set()
        for at in range(len(words) - size + 1):
            if first.setdefault(tuple(words[at : at + size]), (null, doc, text, at)) != (null, doc, text, at):
                gone |= set(range(at, at + size))
        out[None if null else doc, text] = len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
    return sorted((str(i), *out[i, t or ""]) for i, t in rows)


def test_passages_equal_a_plain_search(texts):
    for seed in (1, 2):
        rows = corpus(seed)
        got = drop_repeated_passages(texts(rows)).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text or "") for r in got) == brute_passages(rows)


def test_empty_tables_give_no_rows(texts):
    assert drop_repeated_passages(texts([])).collect() == []
    assert drop_repeated_lines(texts([])).collect() == []


def brute_lines(rows, least):
    """Cuts every line inside a run of ``least`` characters or more that also starts earlier."""
    docs = sorted({(i is None, i or 0, t or "") for i, t in rows})
    seen, out = set(), {}
    for null, doc, text in docs:
        lines, gone, mine = text.split("\n"), set(), []
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(map(len, run)) >= least:
                    if run in seen:
                        gone |= set(range(a, b))
                    seen.add(run)
        out[None if null else doc, text] = len(lines), len(gone), "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return sorted((str(i), *out[i, t or ""]) for i, t in rows)


def test_short_lines_go_and_lone_blank_lines_stay(texts):
    rows = [(1, "one\n\nAll rights reserved.\n \ntwo"), (2, "three\n\nAll rights reserved.\nfour\n \n\nfive"), (3, "six\n \n\nseven\ntwo"), (4, "two")]
    got = drop_repeated_lines(texts(rows)).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_removed) for r in got) == [
        (1, rows[0][1], 5, 0), (2, "three\nfour\n \n\nfive", 7, 2), (3, "six\n \n\nseven", 5, 1), (4, "", 1, 1)]


def test_lines_equal_a_plain_search(texts):
    rng = random.Random(5)
    pool = ["", "a", "short", "é" * 7, "a line of some length", "a long line that passes the limit on its own"]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.6 else f"line {rng.random()}" for _ in range(rng.randrange(1, 14)))) for i in range(70)]
    rows += [(100, rows[3][1]), (101, None), (102, ""), (None, rows[5][1]), (103, "x\n" * 50), (103, "x\n" * 50)]
    got = drop_repeated_lines(texts(rows), min_chars=25).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_removed, r.text or "") for r in got) == brute_lines(rows, 25)
