"""One job per corpus operator: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.llm import (decontaminate, hard_negatives, html_text, line_dedup, packing, quality_model, secret_ledger, simhash, span_dedup, text_search,
                          url_rules, vector_dedup, vector_search)
from taskgrid.llm.tables import read
from taskgrid.session import work_dir

# Domains and languages that the crawl admits or leaves out, by host and path.
CRAWL_RULES = [
    url_rules.host_rule("allow", "com", "/"),
    url_rules.host_rule("block", "example.com", "/en/"),
    url_rules.host_rule("allow", "www.example.com", "/en/"),
    url_rules.host_rule("block", "net", "/es/"),
    url_rules.host_rule("block", "net", "/fr/"),
]


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages, html_text.train(pages))


def lines_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs."""
    return line_dedup.drop_repeated_lines(read(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 4096 tokens."""
    pieces = packing.pack(read(spark, tables_dir, "documents"), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of secrets of each basic kind, their digest and all spans found."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_ledger.scan_versions(docs, work_dir(spark, "secret-ledger"))
    kinds = [r.kind for r in secret_ledger.BASE_RULES]
    base = F.filter("findings", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in kinds],
                        F.sha2(secret_ledger.span_list(base), 256).alias("base_sha256"), secret_ledger.span_list(F.col("findings")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(read(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def passages_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of words, how many lie in repeated passages, and a digest of the rest."""
    kept = span_dedup.drop_repeated_passages(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def urls_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page its host, path and verdict, with the rule that decided."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    rules = url_rules.rule_table(spark, [*CRAWL_RULES, *url_rules.SPAM_RULES])
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "pattern_rule")


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that were labelled good and not toxic."""
    return read(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that were labelled toxic."""
    return read(spark, tables_dir, "labels").where("toxic = 1").select("doc_id")


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents whose perplexity and toxic words are within the limits of their language."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = quality_model.judge(docs, trusted_documents(spark, tables_dir), toxic=toxic_documents(spark, tables_dir))
    return judged.where("kept").select("doc_id", "lang", "perplexity", "limit", "kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that stands in a document, with its place."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontaminate.mark_leaks(docs, read(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", F.inline("leaks"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector the number of vectors close to it and the smallest id in its group."""
    return vector_dedup.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return vector_search.nearest(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector and each of its positives the five best rows of other labels that score nearly as high.

    Every seventh row is given the next label first, so that some near copies
    stand under different labels. Components are taken in steps of 1/256.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.when((F.abs(x) < float("inf")) & ~F.isnan(x), F.floor(256 * x.cast("double")).cast("double")))
    rows = read(spark, tables_dir, "embeddings").select("vec_id", label.alias("label"), steps.alias("steps"))
    found = hard_negatives.mine(rows, F.col("vec_id") % 100 == 0, "vec_id", "label", "steps")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def ranked_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return text_search.rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
