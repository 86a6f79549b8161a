"""Toxicity by degrees: an ordinal regression on the words of a text.

The model has one weight for each word and word beginning, shared by all grades, and a threshold between each grade and the next: the
probability of more than grade ``k`` is the logistic function of (sum of weights - threshold ``k``).  Labels only say
whether a document is toxic; its grade is how many different marker words it holds, words that toxic documents have far
more often.  Word counts cover all labelled documents; weights are fitted on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.license_notices import TO_WORDS
from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize

# At most so many features have a weight, and weights are fitted on at most so many labelled documents of each kind.
WORDS, SAMPLE = 2_000, 8_000
# A feature counts if it stands in so many toxic documents; it is a marker if they have it this many times as often.
LEAST_DOCS, MARKER_LIFT = 4, 30
GRADES = 4
# Strength of the penalty that keeps weights of uninformative features at zero.
PENALTY = 2e-4
# Besides words, the model knows beginnings of words of these lengths in bytes, as insults come with many endings.
BEGINNINGS = (4, 5, 6, 7)


class Severity(NamedTuple):
    """Weights by feature, and the threshold above each grade but the last."""

    weights: dict[bytes, float]
    thresholds: np.ndarray


def word_set(text: str | None) -> set[bytes]:
    return set((text or "").encode().translate(TO_WORDS).split())


def features_of(word: bytes) -> list[bytes]:
    """The word itself, and its beginnings marked with a star."""
    return [word, *(word[:k] + b"*" for k in BEGINNINGS if len(word) >= k)]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, words: int, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds for documents given as lists of word numbers.

    Maximises the likelihood of the grades by accelerated gradient steps, each of which also moves weights towards zero.
    """
    sizes = np.array([len(r) for r in rows])
    column = np.fromiter((w for r in rows for w in r), np.int64, sizes.sum())
    row, top = np.repeat(np.arange(len(rows)), sizes), int(grades.max(initial=1))
    # x: weights, the first threshold, and the logarithms of the gaps between thresholds.
    x = np.concatenate([np.zeros(words), [0.5], np.zeros(top - 1)])
    ahead, momentum, seen = x.copy(), 1.0, np.full(len(x), 1e-8)
    index = np.arange(len(rows))
    for _ in range(steps):
        gaps = np.exp(np.clip(ahead[words + 1 :], -5, 5))
        bounds = np.concatenate([[-np.inf], ahead[words] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.bincount(row, ahead[column], len(rows))
        above = np.where(np.isinf(bounds), np.where(bounds < 0, 1.0, 0.0), _logistic(score[:, None] - np.where(np.isinf(bounds), 0, bounds)))
        low, high = above[index, grades], above[index, grades + 1]
        likely = np.maximum(low - high, 1e-9)
        slope_low, slope_high = low * (1 - low) / likely, high * (1 - high) / likely
        by_bound = np.bincount(grades, slope_low, top + 2) - np.bincount(grades + 1, slope_high, top + 2)
        by_bound = by_bound[1 : top + 1]
        later = np.cumsum(by_bound[::-1])[::-1]
        gradient = np.concatenate([
            -np.bincount(column, (slope_low - slope_high)[row], words), [later[0]], later[1:] * gaps,
        ]) / len(rows)
        seen = np.maximum(seen, np.abs(gradient))
        rate = 0.1 / np.sqrt(seen + 1e-4)
        new = ahead - rate * gradient
        new[:words] = np.sign(new[:words]) * np.maximum(np.abs(new[:words]) - rate[:words] * PENALTY, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        if (gradient * (new - x)).sum() > 0:  # overshot: start the momentum anew
            after = 1.0
        ahead, x, momentum = new + (momentum - 1) / after * (new - x), new, after
    gaps = np.exp(np.clip(x[words + 1 :], -5, 5))
    return x[:words], x[words] + np.concatenate([[0], np.cumsum(gaps)])


def labelled_words(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``toxic`` and the distinct ``words`` of each document that ``known`` has a label for.

    A text's words are much shorter than the text, so these are moved to the labels.  They needn't be sorted there, as a
    task's labels fit in a hash table.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([b" ".join(word_set(t.as_py())) for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), sets], ["doc_id", "words"])

    sets = docs.select("doc_id", "text").mapInArrow(words, "doc_id long, words binary")
    return sets.join(known.hint("shuffle_hash"), "doc_id").select("toxic", "words")


def fit(docs: DataFrame, labels: DataFrame) -> Severity | None:
    """The model learned from documents whose ``labels`` row has ``toxic`` 0 or 1; None if either kind is missing."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id").join(known, "doc_id")
    there = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(there) < 2:
        return None

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list[int]] = {}
            for toxic, words in zip(batch.column("toxic").to_pylist(), batch.column("words"), strict=True):
                for f in {f for w in words.as_py().split() for f in features_of(w)}:
                    found.setdefault(f, [0, 0])[toxic] += 1
            columns = [pa.array([v[k] for v in found.values()], pa.int64()) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), *columns], ["feature", "toxic", "clean"])

    toxic, clean = F.col("toxic") / there[1], F.col("clean") / there[0]
    chosen = (
        labelled_words(docs, known).mapInArrow(counts, "feature binary, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_DOCS)
        .select("feature", (toxic / (clean + 1 / there[0])).alias("lift"), (toxic - 2 * clean).alias("gain"))
        .orderBy(F.desc("gain"), "feature").limit(WORDS).collect()
    )
    number = {bytes(r["feature"]): k for k, r in enumerate(chosen)}
    markers = {bytes(r["feature"]) for r in chosen if r["lift"] >= MARKER_LIFT}

    folder = new_run_dir(docs.sparkSession, "severity")
    those = labelled.distinct()
    picked = [those.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(SAMPLE) for k in (0, 1)]
    picked = materialize(picked[0].union(picked[1]), "picked", folder)
    sample = materialize(docs.select("doc_id", "text").join(picked, "doc_id").select("toxic", "text"), "sample", folder)

    def known_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [[features_of(w) for w in word_set(t.as_py())] for t in batch.column("text")]
            sets = [sorted({number[f] for w in ws for f in w if f in number}) for ws in words]
            marked = [sum(not markers.isdisjoint(w) for w in ws) for ws in words]
            columns = [batch.column("toxic"), pa.array(marked, pa.int32()), pa.array(sets, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "marked", "features"])

    found = sample.mapInArrow(known_features, "toxic int, marked int, features array<int>").collect()
    total = np.bincount([r["toxic"] for r in found], minlength=2)
    grades = np.array([min(GRADES - 1, max(1, r["marked"])) if r["toxic"] else 0 for r in found])
    weights, thresholds = fit_ordinal([r["features"] for r in found], grades, len(number))
    # The sample has more toxic documents than the labels; the thresholds make up for it.
    thresholds = thresholds + np.log(there[0] / there[1] * total[1] / total[0])
    return Severity({f: float(weights[k]) for f, k in number.items() if weights[k]}, thresholds)


def severity(docs: DataFrame, model: Severity | None) -> DataFrame:
    """For every row of ``docs`` the expected grade (``severity``, from 0), and whether it is ``toxic`` (more likely above grade 0 than not).

    Null and empty texts have no words and score as such.  Without a model nothing is toxic.  Repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or Severity({}, np.array([np.inf])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        shortest = min(BEGINNINGS)
        begins = {f.rstrip(b"*")[:shortest] for f in weights}
        for batch in batches:
            sums = []
            for text in batch.column("text"):
                words = [w for w in word_set(text.as_py()) if w[:shortest] in begins]
                sums.append(sum(weights.get(f, 0.0) for f in {f for w in words for f in features_of(w)}))
            above = _logistic(np.array(sums).reshape(-1, 1) - thresholds)
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(above.sum(1)), pa.array(above[:, 0] > 0.5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "toxic"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, severity double, toxic boolean")


def document_severity(spark: SparkSession, root: str) -> DataFrame:
    """The expected toxicity grade of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return severity(docs, fit(docs, spark.read.parquet(f"{root}/labels.parquet")))
