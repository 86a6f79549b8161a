"""From raw documents to token ids, in stages.

Each stage takes the documents that the one before it kept and returns them without what it rejects:
low quality, near copies, benchmark leaks, secrets.  The last one encodes the texts.  Stages are written as Parquet tables in the
shared folder, so a lost executor or a failed stage costs no earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordflow.llm import decontamination, line_quality, merge_dropout, near_duplicates, secret_spans
from recordflow.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept, without boilerplate lines."""
    return line_quality.keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return secret_spans.redacted(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, by the model in the folder that TOKENIZER_DIR names."""
    return merge_dropout.segmented(docs, os.path.join(os.environ["TOKENIZER_DIR"], merge_dropout.MODEL))


STAGES = [
    ("quality rules", quality),
    ("near-duplicate removal", near_copies),
    ("benchmark decontamination", benchmark_leaks),
    ("secret masking", secrets),
    ("token encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the ``documents`` table in ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
