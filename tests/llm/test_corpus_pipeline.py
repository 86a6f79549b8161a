"""All stages of the corpus pipeline in a row, on made-up odd rows and on empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = "the quick brown fox jumps over the lazy dog while seven wizards brew a potion of unusual strength"


def run(spark, folder: str, rows: list[tuple], items: list[tuple]):
    docs = spark.createDataFrame(rows, DOCS).select("*", F.lit("x").alias("row"), F.lit("y").alias("kept"), F.lit(1).alias("class_id"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_odd_documents(spark, tmp_path):
    story = lambda k: " ".join(f"word{i * k % 101} goes{i * k}" for i in range(60))
    # The secret is made up.
    texts = [None, "", "too short", story(1), story(1), story(3) + " " + ITEM, story(5) + " password: abcdef123", "z" * 100_000, story(7)]
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "a", None) for i, t in enumerate(texts)] + [(None, story(9), None, None, None)]
    found = run(spark, str(tmp_path), rows, [(None, ITEM), (1, None)])
    assert sorted((r.doc_id for r in found.select("doc_id").collect()), key=str) == [3, 6, 8, None]


def test_empty_tables(spark, tmp_path):
    assert run(spark, str(tmp_path), [], []).count() == 0
