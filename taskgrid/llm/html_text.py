"""Main text of web pages: gradient-boosted trees over the nodes of the page.

Every block element gets features of its text, links, attributes, depth and
siblings, and those of the elements around it. Boosted trees give the chance
that it belongs to the article. Decoding then chooses for all nodes at once the
likeliest set in which no node is kept below one that is dropped.

The model is trained here. Texts of a bounded sample of pages are set in many
different layouts, in which the place of the article is known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from taskgrid.llm.arrow_tools import text_slices

SAMPLE_PAGES, LAYOUTS = 200, 400

# Elements inside a line of text; they do not begin a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn em font i img input ins del kbd label mark math meter nobr picture progress q rp rt ruby s samp small source span strike strong sub sup svg time tt u var wbr".split())
# Elements without a closing tag, and those whose content is never text to read.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = "script|style|noscript|template|textarea|select|button|iframe|object|svg|title"
# Elements that a new element of the same kind, or a new block, closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}

# Words in class, id and role attributes that often mark the article, and those that mark everything else.
ARTICLE_WORDS = frozenset("article articlebody body content entry main post story text".split())
OTHER_WORDS = frozenset("ad ads advert advertisement banner breadcrumb comment comments complementary contentinfo cookie disqus footer form header login menu nav navbar navigation newsletter notice promo related reply search share sidebar social sponsor subscribe toolbar widget".split())
ARTICLE_TAGS, OTHER_TAGS = frozenset({"article", "main"}), frozenset({"nav", "footer", "aside", "header", "form", "menu", "dialog"})

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"  # an empty svg has no end tag
    rf"|<({HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>", re.I | re.S)
ATTRIBUTES = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+|[a-z]+")


@dataclass
class Page:
    """Block elements in page order, and the stretches of text between their tags."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    attributes: list[str] = field(default_factory=lambda: [""])
    texts: list[tuple[int, str]] = field(default_factory=list)
    links: dict[int, int] = field(default_factory=dict)


def parse(source: str) -> Page:
    page, open_nodes, pieces, in_link, at = Page(), [0], [], 0, 0

    def text(value: str) -> None:
        if value:
            value = html.unescape(value) if "&" in value else value
            pieces.append(value)
            if in_link:
                page.links[open_nodes[-1]] = page.links.get(open_nodes[-1], 0) + len(value)

    def block_ends() -> None:
        if pieces:
            if value := " ".join("".join(pieces).split()):
                page.texts.append((open_nodes[-1], value))
            pieces.clear()

    for m in TOKEN.finditer(source):
        text(source[at : m.start()])
        at = m.end()
        ends, tag, given = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                in_link = 0 if ends else 1
            continue
        block_ends()
        names = [page.tags[i] for i in open_nodes]
        if ends:
            if tag in names[1:]:
                del open_nodes[len(names) - 1 - names[::-1].index(tag) :]
            continue
        while len(open_nodes) > 1 and (names[-1] == "p" or names[-1] in CLOSES.get(tag, ())):
            open_nodes.pop()
            names.pop()
        if tag in ("html", "head") or tag in VOID:  # both may lack their end tag
            continue
        page.tags.append(tag)
        page.parents.append(open_nodes[-1])
        page.attributes.append(given or "")
        open_nodes.append(len(page.tags) - 1)
    text(source[at:])
    block_ends()
    return page


def features(page: Page) -> np.ndarray:
    """One row per node: text, link and tag density of node and subtree, attribute words, depth, siblings, surroundings."""
    n = len(page.tags)
    own, stops, links = np.zeros(n), np.zeros(n), np.zeros(n)
    for node, text in page.texts:
        own[node] += len(text)
        stops[node] += text.count(",") + text.count(".")
    for node, size in page.links.items():
        links[node] = size
    parents = np.array(page.parents)
    words = [{w.lower() for _, v in ATTRIBUTES.findall(a) for w in WORD.findall(v)} if "=" in a else () for a in page.attributes]
    good = np.array([len(ARTICLE_WORDS.intersection(w)) for w in words], float)
    bad = np.array([len(OTHER_WORDS.intersection(w)) for w in words], float)
    tag_good, tag_bad = (np.array([t in kind for t in page.tags], float) for kind in (ARTICLE_TAGS, OTHER_TAGS))
    total, total_links, total_stops, below, inside = own.copy(), links.copy(), stops.copy(), np.ones(n), tag_good + (good > 0) * (bad == 0)
    for i in range(n - 1, 0, -1):
        for x in (total, total_links, total_stops, below, inside):
            x[parents[i]] += x[i]
    depth, place, children = np.zeros(n), np.zeros(n), np.zeros(n)
    above = np.zeros((n, 4))
    marks = np.stack([good, bad, tag_good, tag_bad], axis=1)
    for i in range(1, n):
        p = parents[i]
        depth[i], place[i], above[i] = depth[p] + 1, children[p], above[p] + marks[p]
        children[p] += 1
    up = np.maximum(parents, 0)
    all_text = max(total[0], 1.0)
    kinds = [np.array([t in k for t in page.tags], float) for k in ({"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4"}, {"ul", "ol", "li", "dl"}, {"div", "section", "td"})]
    return np.stack([
        np.log1p(own), np.log1p(total), total / all_text, total / below, total_links / np.maximum(total, 1), total_stops / np.maximum(total, 1),
        np.log1p(below), depth, place, children, children[up] - place, total / np.maximum(total[up], 1), total[up] / all_text,
        marks[:, 0], marks[:, 1], marks[:, 2], marks[:, 3], above[:, 0], above[:, 1], above[:, 2], above[:, 3],
        inside, *kinds], axis=1)


@dataclass
class Trees:
    """Boosted trees as arrays: at each node the feature and limit, the two nodes that follow, and the value of a leaf."""

    feature: np.ndarray
    limit: np.ndarray
    follow: np.ndarray
    value: np.ndarray
    roots: np.ndarray

    @staticmethod
    def from_model(model) -> Trees:
        rows, roots = [], []

        def add(node, weight: float) -> int:
            place = len(rows)
            rows.append([0, np.inf, place, place, weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                rows[place][:2] = split.featureIndex(), split.threshold()
                rows[place][2] = add(node.leftChild(), weight)
                rows[place][3] = add(node.rightChild(), weight)
            return place

        for tree, weight in zip(model.trees, model.treeWeights):
            roots.append(add(tree._call_java("rootNode"), weight))
        feature, limit, left, right, value = map(np.array, zip(*rows))
        return Trees(feature.astype(int), limit, np.stack([left, right], 1).astype(int), value, np.array(roots))

    def chances(self, x: np.ndarray) -> np.ndarray:
        """Chance that each row belongs to the article."""
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        while True:
            new = np.where(x[rows, self.feature[at]] <= self.limit[at], self.follow[at, 0], self.follow[at, 1])
            if (new == at).all():
                return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))
            at = new


def decode(parents: list[int], chances: np.ndarray) -> np.ndarray:
    """The likeliest choice of nodes in which every kept node has a kept parent."""
    c = np.clip(chances, 1e-6, 1 - 1e-6)
    keep, drop = np.log(c).tolist(), np.log(1 - c).tolist()
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = np.zeros(len(parents), bool)
    kept[0] = keep[0] > drop[0]
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and keep[i] > drop[i]
    return kept


def layout(texts: list[str], rng: random.Random) -> str:
    """A page in a random layout; ``data-main`` marks the elements that hold the article or lie in it."""
    line = lambda: " ".join(rng.choice(texts).split()[: rng.randrange(2, 25)])
    prose = lambda: html.escape(" ".join(rng.choice(texts).split()[: rng.choice([1, 5, 20, 80, 200])]) or "Text.")
    many = lambda make, least, most: "".join(make() for _ in range(rng.randrange(least, most)))
    link = lambda: f'<li><a href="/x">{html.escape(line()[:25])}</a></li>'
    wrap = lambda tag, name, inner: f'<{tag} {rng.choice(["class", "id"])}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"
    pick = lambda options: rng.choice([o for o in options])
    menu = lambda: wrap(*pick([("nav", ""), ("div", "menu"), ("div", "navbar top"), ("header", "")]), f"<ul>{many(link, 2, 9)}</ul>")
    advert = lambda: wrap(*pick([("div", "ad"), ("div", "banner-ad"), ("aside", "promo"), ("div", "sponsor")]), line())
    notice = lambda: wrap(*pick([("div", "cookie-notice"), ("div", "notice"), ("dialog", "")]), f"<p>{line()}</p>")
    side = lambda: wrap(*pick([("aside", ""), ("div", "sidebar"), ("div", "widget related")]), f"<h3>{line()[:30]}</h3>" + pick([f"<ul>{many(link, 1, 6)}</ul>", f"<p>{prose()}</p>"]))
    form = lambda: f'<form action="/s"><p>{line()[:40]}</p><input name="q"></form>'
    comments = lambda: wrap(*pick([("section", "comments"), ("div", "comments"), ("div", "disqus-thread"), ("ul", "comment-list")]), f"<h3>{line()[:30]}</h3>" + many(lambda: f'<div class="comment"><p>{prose()}</p></div>', 1, 6))
    foot = lambda: wrap(*pick([("footer", ""), ("div", "footer")]), f"<p>&copy; {line()}</p>")
    m = " data-main"
    part = lambda: pick([f"<p{m}>{prose()}</p>"] * 5 + [f"<h2{m}>{line()[:60]}</h2>", f"<blockquote{m}>{prose()}</blockquote>", f"<ul{m}>" + many(lambda: f"<li{m}>{line()}</li>", 1, 5) + "</ul>", f"<div{m}>{prose()}</div>"])
    inner = f"<h1{m}>{line()[:80]}</h1>" * (rng.random() < 0.8) + many(part, 1, 12)
    inner += "".join(make() for make in (advert, form, side, comments) if rng.random() < 0.12)
    tag, name = pick([("article", ""), ("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"), ("div", "entry"), ("section", ""), ("div", "story text"), ("td", "")])
    article = f'<{tag}{f" class={name!r}" if name else ""}{m}>{inner}</{tag}>'
    if rng.random() < 0.4:
        article = f'<div class="{pick(["wrap", "container", "page", "main"])}"{m}>{many(side, 0, 2)}{article}{many(comments, 0, 2)}</div>'
    before = "".join(make() for make in rng.sample([menu, advert, notice, side, form], rng.randrange(0, 5)))
    after = "".join(make() for make in rng.sample([side, comments, advert, form, foot], rng.randrange(0, 5)))
    return f"<html{m}><body{m}>{before}{article}{after}</body></html>"


def train(pages: DataFrame, column: str = "html", sample_pages: int = SAMPLE_PAGES, layouts: int = LAYOUTS, seed: int = 7) -> Trees:
    """Boosted trees from ``layouts`` pages that hold the texts of at most ``sample_pages`` given ones."""
    rng, spark = random.Random(seed), pages.sparkSession
    sample = [r[0] for r in pages.select(column).where(F.col(column).isNotNull()).limit(sample_pages).collect()]
    texts = [t for source in sample for _, t in parse(source[:200_000]).texts] or ["Text of a page, made of a few words."]
    rows = []
    for _ in range(layouts):
        page = parse(layout(texts, rng))
        labels = [1.0 if "data-main" in a or i == 0 else 0.0 for i, a in enumerate(page.attributes)]
        rows += [(y, Vectors.dense(x)) for y, x in zip(labels, features(page))]
    data = spark.createDataFrame(rows, ["label", "features"])
    return Trees.from_model(GBTClassifier(maxIter=20, maxDepth=5, seed=seed).fit(data))


def _extracted(batches: Iterator[pa.RecordBatch], column: str, trees: Trees, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, column, 1 << 20):
        pages = [parse(source or "") for source in part.column(column).to_pylist()]
        chances = trees.chances(np.concatenate([features(p) for p in pages]))
        texts, at = [], 0
        for page in pages:
            kept = decode(page.parents, chances[at : at + len(page.tags)])
            at += len(page.tags)
            texts.append(" ".join(text for node, text in page.texts if kept[node]))
        rest = [c for c, name in zip(part.columns, part.schema.names) if name != column]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], schema=schema)


def extract_text(pages: DataFrame, trees: Trees, column: str = "html") -> DataFrame:
    """``pages`` without ``column``, with ``text`` and its length ``n_chars``.

    Blocks of the article are joined in page order by one space, with white
    space inside a block as one space and character references decoded. A null
    or empty page, or one without an article, has an empty text. Repeated rows
    stay repeated. Columns named text or n_chars are replaced.
    """
    chosen = pages.drop(*{"text", "n_chars"} - {column})
    schema = StructType([f for f in chosen.schema if f.name != column] + [StructField("text", StringType()), StructField("n_chars", LongType())])
    return chosen.mapInArrow(partial(_extracted, column=column, trees=trees, schema=to_arrow_schema(schema)), schema)
