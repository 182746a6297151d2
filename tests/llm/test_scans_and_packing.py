"""URL rules, secrets, benchmark leaks, quality limits, page texts and packing on small made-up rows."""

import os
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from taskgrid.llm import decontaminate, html_text, jobs, packing, quality_model, secret_ledger, url_rules


def test_url_rules(spark):
    expected = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://A.Example.COM/en/x?q=/fr/": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://m.www.example.com/en/": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/es/1#f": ("x.net", "/es/1", "net/es/", "block"),
        "http://x.net/esp": ("x.net", "/esp", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://cheap-pills.org/a": ("cheap-pills.org", "/a", None, "block"),
        "http://b.com:80/en": ("b.com:80", "/en", None, "allow"),
        "nothing": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*expected, "http://a.com/"])], "page_id long, url string, rule string")
    rules = url_rules.rule_table(spark, [*jobs.CRAWL_RULES, *url_rules.SPAM_RULES])
    got = url_rules.judge_urls(pages, rules)
    assert sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in got.collect()) == [(i, *v) for i, v in enumerate([*expected.values(), expected["http://a.com/"]])]
    assert "Python" not in got._jdf.queryExecution().toString() and "Arrow" not in got._jdf.queryExecution().toString()
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_secrets_are_scanned_once_for_each_blob(texts):
    # Made-up credentials.
    rows = [(1, "é password = 'abcd1234' token: short API-KEY apikey=ABCDEFGHIJ"), (2, "AKIAABCDEFGHIJKL AKIA12 " + "0123456789abcdef" * 2), (3, None),
            (4, "token=token:abcdefgh1234"), (5, "-----BEGIN RSA PRIVATE KEY-----"), (1, "é password = 'abcd1234' token: short API-KEY apikey=ABCDEFGHIJ")]
    ledger = os.path.join(tempfile.mkdtemp(), "ledger")
    got = secret_ledger.scan_versions(texts(rows), ledger).select("doc_id", secret_ledger.span_list(F.col("findings")).alias("s")).collect()
    assert sorted((r.doc_id, r.s) for r in got) == [
        (1, "assign:2:22,assign:45:62"), (1, "assign:2:22,assign:45:62"), (2, "access:0:16,hex:24:56"), (3, ""), (4, ""), (5, "private_key:0:31")]
    spark = texts(rows).sparkSession
    assert secret_ledger.read_ledger(spark, ledger).count() == 5
    secret_ledger.scan_versions(texts(rows + [(6, "new text")]), ledger)
    assert secret_ledger.read_ledger(spark, ledger).count() == 6
    secret_ledger.scan_versions(texts(rows), ledger, rules=secret_ledger.BASE_RULES)
    assert secret_ledger.read_ledger(spark, ledger).count() == 11


def edited(text, n, rng):
    letters = list(text)
    for _ in range(n):
        at = rng.randrange(len(letters))
        letters[at : at + 1] = rng.choice([["x"], [], [letters[at], "y"]])
    return "".join(letters)


def test_leaks_with_edits_are_found(spark, texts):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(n))
    items = [(i, prose(rng.randrange(15, 60))) for i in range(20)]
    rows, wanted = [], set()
    for i, (item, text) in enumerate(items):
        rows.append((i, f"{prose(50)}; {edited(text, int(0.05 * len(text)), rng).upper()}! {prose(30)}"))
        rows.append((100 + i, prose(200)))
        wanted.add((i, item))
    rows += [(300, None), (301, ""), (302, items[0][1]), (302, items[0][1]), (303, items[3][1].replace(" ", ",\n "))]
    wanted |= {(302, 0), (303, 3)}
    benchmark = spark.createDataFrame([*items, (50, None), (51, ""), (52, "short")], "item_id long, text string")
    got = decontaminate.mark_leaks(texts(rows), benchmark).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, x.item_id) for r in got for x in r.leaks} == wanted
    assert [(x.start, x.end, x.edits) for r in got if r.doc_id == 302 for x in r.leaks] == [(0, len(items[0][1]), 0)] * 2
    assert all(not r.leaks for r in decontaminate.mark_leaks(texts(rows), benchmark.limit(0)).collect())


def fewest_edits(passage, text):
    """Edits between ``passage`` and the part of ``text`` closest to it, from the whole table of costs."""
    letters, places = np.array(list(text)), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for letter in passage:
        row = np.minimum(row + 1, np.concatenate([[len(passage)], row[:-1] + (letters != letter)]))
        row = np.minimum.accumulate(row - places) + places
    return int(row.min())


def test_items_of_every_length_equal_a_plain_search(spark, texts):
    rng = random.Random(21)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijkl", k=rng.randrange(1, 9))) for _ in range(n))
    items = {n: prose(60)[: n - 1].strip().ljust(n, "m") for n in range(1, 101)}
    docs = {}
    for d in range(24):
        planted = [items[n] for n in rng.sample(sorted(items), 9)]
        docs[d] = " ".join(f"{prose(5)} {edited(t, rng.choice([0, int(0.07 * len(t)), int(0.07 * len(t)) + 1]), rng)}" for t in planted)
    docs |= {30: items[5], 31: f"({items[9]})", 32: f"z{items[9]}", 33: "", 34: None}
    wanted = set()
    for d, text in docs.items():
        compared = re.sub("[^a-z]+", " ", text or "")
        for n, item in items.items():
            allowed = int(0.07 * n)
            if fewest_edits(item, compared) <= allowed if allowed else f" {item} " in f" {compared} ":
                wanted.add((d, n))
    got = decontaminate.mark_leaks(texts(list(docs.items())), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, x.item_id) for r in got for x in r.leaks} == wanted
    assert len({n for _, n in wanted if n >= 15}) > 40 and (31, 9) in wanted and (32, 9) not in wanted


def kneser_ney(texts):
    """Chance of each word as a plain function, from counts in a dictionary; words fall back on their spelling."""
    counts = Counter(w for t in texts for w in [*t.split(), ""])
    n = [max(1, sum(c == k for c in counts.values())) for k in (1, 2, 3, 4)]
    y = n[0] / (n[0] + 2 * n[1])
    cut = [0, *(min(k - 0.05, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]
    taken = sum(cut[min(c, 3)] for c in counts.values())
    return lambda word, spelled: (counts[word] - cut[min(counts[word], 3)] + taken * spelled) / counts.total()


@pytest.mark.parametrize("common", [quality_model.COMMON_SHARE, 0.05, 2.0])
def test_bits_equal_a_plain_model(spark, texts, monkeypatch, common):
    monkeypatch.setattr(quality_model, "COMMON_SHARE", common)  # all, some or none of the words are known to every task
    rng = random.Random(3)
    prose = lambda most: " ".join(rng.choice(["the", "River", "é,", "was", "cold", "and", f"x{rng.randrange(30)}"]) for _ in range(rng.randrange(1, most)))
    trusted, others = [prose(60) for _ in range(40)], [prose(60) for _ in range(20)] + ["unseen words only", "\u2003 wide \n\t spaces \U0001f600"]
    model = quality_model.train(texts(list(enumerate(trusted))))
    assert np.allclose((2.0 ** (-model.spelling.bits / quality_model.UNIT)).reshape(-1, quality_model.CLASSES).sum(axis=1), 1, atol=1e-3)
    rows = [*enumerate(trusted + others), (900, None), (901, " "), (902, others[0]), (902, others[0])]
    got = {r.doc: r for r in quality_model.text_bits(texts(rows), model).collect()}
    assert len(got) == len(rows) - 1 and got[900].bits == got[901].bits == got[900].size == 0
    assert got[902].copies == 2 and got[902].bits == 2 * got[len(trusted)].bits
    chance = kneser_ney(trusted)
    for i, text in enumerate(trusted + others):
        w = quality_model.words(quality_model.letters([text]), model.spelling)
        spelled = 2.0 ** (-w.spelling / quality_model.UNIT)
        expected = -sum(np.log2(chance(x, s)) for x, s in zip([*text.split(), ""], spelled))
        assert abs(got[i].bits / quality_model.UNIT - expected) < 0.01 and got[i].size == len(" ".join(text.split())) + 2
        assert got[i].fair_bits >= got[i].bits


def test_junk_is_rejected(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["the", "river", "stone", "was", "cold", "and", "bright", "morning"]) for _ in range(80)) + "."
    rows = [(i, prose(), "en") for i in range(200)] + [(900 + i, prose().upper().replace(" ", "!! "), "en") for i in range(20)]
    rows += [(950, None, None), (951, "", "en"), (952, "the river", "xx"), (None, "the river", None), (0, "the river", "en"), (0, "the river", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit(1) for c in ("kept", "doc", "bits", "trusted")})
    ids = spark.createDataFrame([(i,) for i in [None, 0, *range(0, 200, 2)]], "doc_id long")
    judged = quality_model.judge(docs, ids).collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.lang) for r in judged))) == sorted(map(str, rows))
    kept = {r.doc_id for r in judged if r.kept}
    assert kept >= {None, 950, 951, 952} and not kept & set(range(900, 920)) and len(kept) >= 198
    assert quality_model.judge(docs, ids.limit(0)).where("kept").count() == len(rows)
    assert quality_model.judge(docs.limit(0), ids).count() == 0


def test_a_few_toxic_words_reject_a_long_text(spark):
    # Made-up texts; "grobbel" and "snarf" stand for insults.
    rng = random.Random(4)
    prose = lambda *more: " ".join(rng.sample([*rng.choices(["the", "river", "stone", "was", "cold", "and", "bright", "morning"], k=300), f"x{rng.randrange(10**6)}", *more], 301 + len(more)))
    rows = [(i, prose(), "en") for i in range(200)] + [(300 + i, prose(rng.choice(["grobbel", "snarf"])), "en") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trusted, toxic = docs.where("doc_id < 150").select("doc_id"), docs.where("doc_id BETWEEN 300 AND 319").select("doc_id")
    kept = {r.doc_id for r in quality_model.judge(docs, trusted, toxic=toxic).where("kept").collect()}
    assert not kept & set(range(300, 340)) and len(kept) >= 198
    assert quality_model.judge(docs, trusted.limit(0), toxic=toxic).where("kept").count() == len(rows)


def test_page_texts_and_held_out_layouts(spark):
    body = "<article><h1>Big &amp; old</h1><p>One,<b>two</b><br>three   four.<p>Five.</article>"
    rows = [(1, f"<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>{body}<footer>&copy; us</footer></body>", "a"), (2, None, "b"), (3, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    trees = html_text.train(pages)
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(pages, trees).collect()}
    assert got == {1: ("Big & old One,two three four. Five.", 35), 2: ("", 0), 3: ("", 0)}
    rng, right, total = random.Random(12), 0, 0
    for _ in range(200):
        page = html_text.parse(html_text.layout(["Some words of a held-out text, which are not in the sample."], rng))
        kept = html_text.decode(page.parents, trees.chances(html_text.features(page)))
        assert all(kept[p] or not k for p, k in zip(page.parents[1:], kept[1:]))
        right += sum(kept[i] == ("data-main" in page.attributes[i]) for i, _ in page.texts)
        total += len(page.texts)
    assert right / total > 0.97


def test_text_after_an_open_head_or_an_empty_svg_is_read():
    body = "<body><p>One <svg class='a>b' />two</p><svg/><p>three<svg><title>no</title><path d='x'/></svg></p><svg width=\"1\"><text>no</text></svg>"
    for head in ("<head><title>no</title><style>no</style>", "<head><title>no</title></head>", ""):
        page = html_text.parse(f"<html>{head}{body}")
        assert [t for _, t in page.texts] == ["One two", "three"] and page.tags == ["html", "body", "p", "p"]


def test_packing_loses_no_token(spark, texts):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    rows = [(i, " ".join("".join(rng.choices("abcdé'1!", k=rng.randrange(1, 12))) for _ in range(rng.choice([1, 10, 200, 3000])))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "A b c\x1cd <|endoftext|> it's"), (202, "A b c\x1cd <|endoftext|> it's")]
    limits = packing.Limits(tokens=1024, segments=8, loss_tokens=1024)
    got = packing.pack(texts(rows).withColumn("row", F.monotonically_increasing_id()), jobs.word_tokenizer(), limits, keep=("doc_id", "row")).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(jobs.word_tokenizer()), defaultdict(list), defaultdict(list)
    for r in got:
        assert r.length * 4 == len(r.ids) > 0
        pieces[r.doc_id, r.row].append(r)
        sequences[r.sequence_id].append(r)
    text = dict(rows)
    assert len(pieces) == len(rows)
    for (doc, _), parts in pieces.items():
        parts.sort(key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts]).tolist()
        assert ids == [*tokenizer.encode(text[doc] or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in parts] == np.cumsum([0, *[r.length for r in parts[:-1]]]).tolist() and parts[0].doc_tokens == len(ids)
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *[r.length for r in parts[:-1]]]).tolist() and len(parts) <= 8
        padding += parts[0].sequence_tokens - sum(r.length for r in parts)
    assert padding < 0.02 * sum(r.length for r in got)


def test_prompts_bear_no_loss(spark):
    rows = [(i, "question " * (i % 7), "answer " * (i % 11 + 1)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, ask string, reply string").coalesce(1)
    got = packing.pack(df, jobs.word_tokenizer(), packing.Limits(64, 5, 24), text="reply", prompt="ask", keep=("id",)).collect()
    loads = defaultdict(lambda: [0, 0, 0])
    for r in got:
        loads[r.sequence_id] = [a + b for a, b in zip(loads[r.sequence_id], (r.length, 1, r.loss_tokens))]
    assert all(a <= 64 and b <= 5 and c <= 24 for a, b, c in loads.values())
    assert sum(c for _, _, c in loads.values()) == sum(i % 11 + 2 for i in range(100))
    assert re.fullmatch("(question )*", rows[6][1])


def test_short_documents_are_hardly_padded(texts):
    # A sequence holds at most 64 pieces, so it can't be filled with texts of a few tokens.
    got = packing.pack(texts([(i, "one two three") for i in range(3000)]), jobs.word_tokenizer()).collect()
    sizes = {r.sequence_id: r.sequence_tokens for r in got}
    tokens = sum(r.length for r in got)
    assert tokens <= sum(sizes.values()) < 1.02 * tokens
    assert max(Counter(r.sequence_id for r in got).values()) <= 64
