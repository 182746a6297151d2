"""All stages of the corpus pipeline on made-up tables with null, empty and repeated rows."""

import random
import tempfile

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join("".join(rng.choices(["ba", "ne", "ri", "to", "lu", "sa", "mi"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(12)
    texts = {i: prose(rng, rng.randint(60, 200)) for i in range(300)}
    leak = prose(rng, 40)
    footer = "All of this text was made up for the test"
    texts |= {i: f"{texts[i]}\n{footer}" for i in range(20)}
    texts |= {400: texts[30], 401: texts[31] + " ba", 402: f"{prose(rng, 80)} {leak} {prose(rng, 80)}", 403: "#### $$$$ %%%% ^^^^ &&&& " * 40, 404: None, 405: "", 406: " \n "}
    rows = [(i, t, rng.choice(["en", "de", None]), "web", len(t or "")) for i, t in texts.items()]
    folder = tempfile.mkdtemp()
    tables = {
        "documents": spark.createDataFrame(rows + rows[50:52], COLUMNS),
        "labels": spark.createDataFrame([(i, 1, 0) for i in range(0, 300, 2)] + [(403, 0, 0)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, leak), (2, None), (3, "")], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder, texts, footer


def test_every_stage_keeps_clean_documents_and_takes_effect(spark, corpus):
    folder, texts, footer = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), f"test-{name}")
        after[name] = docs
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in after.items()}
    clean = set(range(300))
    assert clean <= ids["quality"] and 403 not in ids["quality"]
    assert after["line_dedup"].where(F.contains("text", F.lit(footer))).count() == 1
    assert clean <= ids["near_duplicates"] and not {400, 401} & ids["near_duplicates"]
    assert 402 in ids["near_duplicates"] and 402 not in ids["decontamination"]
    assert ids["packing"] == ids["decontamination"] >= clean


def test_empty_tables_pass_through(spark, corpus):
    folder = tempfile.mkdtemp()
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").where("false").write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
