"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. The stages that filter or clean
return the columns of the document table; the last returns packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.llm import decontaminate, jobs, line_dedup, packing, quality_model, simhash
from taskgrid.llm.tables import read, saved


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose perplexity and toxic words are within the limits of their language."""
    judged = quality_model.judge(docs, jobs.trusted_documents(spark, tables_dir), toxic=jobs.toxic_documents(spark, tables_dir))
    return judged.where("kept").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of line runs; one that consists of such copies alone goes."""
    kept = line_dedup.drop_repeated_lines(docs).where("n_removed < n_lines")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each(docs)


def keep_clear_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage of 12 characters or more; shorter ones, such as one-word answers, also stand in clean text."""
    marked = decontaminate.mark_leaks(docs, read(spark, tables_dir, "benchmark"))
    return marked.where(~F.exists("leaks", lambda x: x["end"] - x["start"] >= 12)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and its token ids."""
    return packing.pack(docs, jobs.word_tokenizer())


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_near_duplicate),
    ("decontamination", keep_clear_of_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the document table, each written before the next one reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
