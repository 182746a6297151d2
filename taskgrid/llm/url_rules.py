"""URL filter: allow and block rules found through their rarest literal token.

Every rule is a regular expression plus the literal tokens that any URL it
matches must contain. A rule is indexed under the one of its tokens that fewest
URLs hold. A URL's tokens then fetch the few rules that could match, and only
those expressions are run. Everything is DataFrame functions, so thousands of
rules cost a join instead of thousands of expressions per URL.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOST_RULE, PATTERN_RULE = 1, 0


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on the lower-cased host followed by the path; ``tokens`` are in every URL it matches."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    level: int = PATTERN_RULE


def tokens_of(text: str) -> list[str]:
    return [t for t in re.split("[^a-z0-9]+", text.lower()) if t]


def host_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains, for paths that start with ``path``."""
    whole = path[: max(path.rfind(c) for c in "/.-_") + 1]  # what follows may be the start of a longer word
    return UrlRule(host + path, rf"(?s)\A(?:[^/]*\.)?{escaped(host)}{escaped(path)}", tuple(tokens_of(host) + tokens_of(whole)), verdict, HOST_RULE)


def word_rule(verdict: str, words: str) -> UrlRule:
    """A rule for URLs in which ``words`` (such as ``free-casino``) stands between separators, in either case."""
    return UrlRule(words, rf"(?i)(?<![a-z0-9]){escaped(words)}(?![a-z0-9])", tuple(tokens_of(words)), verdict)


def escaped(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/_])", r"\\\1", text)


# Words in hosts or paths that mark link farms, shops for pills, gambling and adult pages.
SPAM_WORDS = ("spam-farm", "cheap-pills", "casino", "poker", "viagra", "porn", "xxx", "escort", "payday-loan", "link-farm")
SPAM_RULES = tuple(word_rule("block", w) for w in SPAM_WORDS)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty for null or text without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def rule_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    """One row per rule and token; a rule without tokens has the empty token, which every URL holds."""
    rows = [F.struct(F.lit(r.name).alias("rule"), F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("verdict"),
                     F.lit(r.level).alias("level"), F.array(*[F.lit(t) for t in r.tokens or ("",)]).alias("tokens")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows))).withColumn("token", F.explode("tokens")).drop("tokens")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule, verdict and pattern_rule.

    ``rules`` has the columns of :func:`rule_table`. Among the host rules that
    match, the longest wins; ``rule`` names it. Without one, the longest
    matching pattern rule decides (``pattern_rule``), else ``default``. Ties
    go to the alphabetically last rule. A null URL or one without ``://`` has
    an empty host and path and gets ``default`` unless a rule without tokens
    matches. Repeated URLs are judged once. Columns of ``pages`` with a name
    that this function returns are replaced.
    """
    made = ["host", "path", "rule", "verdict", "pattern_rule"]
    host, path = host_and_path(F.col(url))
    pages = pages.select(*[c for c in pages.columns if c not in made], host.alias("host"), path.alias("path"))
    urls = pages.select("host", "path").distinct()
    words = F.array_append(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"), F.lit(""))
    by_token = urls.select("host", "path", F.explode(F.array_distinct(words)).alias("token"))
    held = by_token.groupBy("token").agg(F.count(F.lit(1)).alias("urls"))
    one = ["rule", "pattern", "verdict", "level"]
    index = (
        rules.join(held, "token", "left")
        .groupBy(*one)
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    )
    best = F.max(F.struct("level", F.length("rule").alias("size"), "rule", "verdict"))
    judged = (
        by_token.join(index, "token")
        .where(F.expr("rlike(concat(host, path), pattern)"))
        .groupBy("host", "path")
        .agg(best.alias("best"))
    )
    named = lambda level: F.when(F.col("best.level") == level, F.col("best.rule"))
    return pages.join(judged, ["host", "path"], "left").select(
        *[pages[c] for c in pages.columns], named(HOST_RULE).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"), named(PATTERN_RULE).alias("pattern_rule"))
