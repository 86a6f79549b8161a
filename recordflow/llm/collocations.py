"""Word pairs and triples that stand together more often than their parts suggest, for each language.

Phrases are counted with weighted acyclic automata.  A shard of texts sorts the up to three words that begin at each place; the
automaton is built from that list in order, where each phrase adds only the states that its predecessor hasn't, and a
state's weight is the number of its places.  Automata are cut into ranges of phrases and united range by range, adding up weights.

Ranges are united in two steps, for groups of shards in wide ranges and then for all in narrow ones.  So an automaton holds enough phrases to
be compact, however many shards and ranges there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.words import buffers, mix, slices, word_bounds
from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize

WORDS = 3
# Phrases with fewer occurrences are no candidates; their parts have at least as many.
MIN_COUNT = 10
# A phrase is dropped if a longer one around it has this share of its occurrences (in percent).
COVERED = 50
TOP = 2000
SLICE_BYTES = 8 << 20
# Phrases that begin with the same two words are dealt over up to this many ranges.
SPREAD = 16
# Automata are united when they have this many phrases together.
PENDING = 2_000_000

#: Bytes inside words (1), between words of a piece (0), and between pieces (0 as well).
INSIDE = np.ones(256, np.uint8)
INSIDE[list(b" \t.,;:!?\n\x0b\x0c\r")] = 0
#: Bytes that end a piece.
BREAK = np.zeros(256, np.uint8)
BREAK[list(b".,;:!?\n\x0b\x0c\r")] = 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

AUTOMATA = "number long, shards long, lang string, automaton binary"


class Phrases(NamedTuple):
    """Different phrases in sorted order: numbers of their words (a column for each place, 0 after the last), from 1 in ``words``."""

    words: pa.Array
    paths: np.ndarray
    counts: np.ndarray


def path_order(paths: np.ndarray, size: int) -> np.ndarray:
    """The order of ``paths``, whose numbers are at most ``size``."""
    if size < 1 << 21:
        return np.argsort(paths[:, 0].astype(np.int64) << 42 | paths[:, 1].astype(np.int64) << 21 | paths[:, 2])
    return np.lexsort(paths.T[::-1])


def changes(paths: np.ndarray) -> np.ndarray:
    """For each row and place: whether the row differs from the one before it up to that place."""
    fresh = np.ones(paths.shape, bool)
    fresh[1:] = np.logical_or.accumulate(paths[1:] != paths[:-1], axis=1)
    return fresh


def to_automaton(phrases: Phrases) -> bytes:
    """The automaton of sorted ``phrases``: its states in the order in which they are added, each with the word that leads to it."""
    row, depth = np.nonzero(changes(phrases.paths) & (phrases.paths > 0))
    last = np.append(row[1:] != row[:-1], True)
    used = np.unique(phrases.paths)
    used = used[used > 0]
    label = np.searchsorted(used, phrases.paths[row, depth])
    weight = np.where(last, phrases.counts[row], 0)
    planes = [np.ascontiguousarray(x.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes() for x in (label, weight)]
    words = "\n".join(phrases.words.take(pa.array(used - 1)).to_pylist()).encode()
    head = np.array([len(row), len(words)], "<u8").tobytes()
    return zstandard.ZstdCompressor(level=1).compress(b"".join([head, words, depth.astype(np.uint8).tobytes(), *planes]))


def from_automaton(data: bytes) -> Phrases:
    """The phrases that have a weight in an automaton, read along its paths."""
    data = zstandard.ZstdDecompressor().decompress(data)
    states, size = (int(x) for x in np.frombuffer(data, "<u8", 2))
    words = data[16 : 16 + size].decode().split("\n")
    depth = np.frombuffer(data, np.uint8, states, 16 + size)
    at = 16 + size + states
    label, weight = (
        np.ascontiguousarray(np.frombuffer(data, np.uint8, 4 * states, at + k * 4 * states).reshape(4, -1).T).view("<u4").ravel() for k in (0, 1)
    )
    paths = np.zeros((states, WORDS), np.int32)
    for k in range(WORDS):
        nearest = np.maximum.accumulate(np.where(depth == k, np.arange(states), 0))
        paths[:, k] = np.where(depth >= k, label[nearest] + 1, 0)
    return Phrases(pa.array(words, pa.string()), paths[weight > 0], weight[weight > 0].astype(np.int64))


def united(parts: list[Phrases]) -> Phrases:
    """All phrases of ``parts``, with the sums of their counts."""
    words = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
    number = np.asarray(words.indices).astype(np.int32) + 1
    first = np.cumsum([0, *(len(p.words) for p in parts)])
    renamed = [np.concatenate([[0], number[a : a + len(p.words)]]).astype(np.int32)[p.paths] for p, a in zip(parts, first, strict=False)]
    paths, counts = np.concatenate(renamed), np.concatenate([p.counts for p in parts])
    order = path_order(paths, len(words.dictionary))
    paths, counts = paths[order], counts[order]
    heads = np.flatnonzero(changes(paths)[:, -1])
    return Phrases(words.dictionary, paths[heads], np.add.reduceat(counts, heads) if len(heads) else counts)


def united_all(automata: Iterable[bytes]) -> Phrases:
    """The union of ``automata``, of which only a bounded part is unpacked beside the result so far."""
    pending, size = [], 0
    for data in automata:
        pending.append(from_automaton(data))
        size += len(pending[-1].paths)
        if size > PENDING:
            pending = [united(pending)]
            size = 0
    return united(pending)


def shard_phrases(texts: pa.Array, langs: np.ndarray) -> Iterator[tuple[int, Phrases]]:
    """The phrases of up to three words in the pieces of ``texts``, for each number in ``langs``."""
    raw, at = buffers(texts)
    starts, ends = word_bounds(raw, at, INSIDE)
    if not len(starts):
        return
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    data = LOWER[raw[INSIDE[raw] > 0]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
    number = np.append(np.asarray(words.indices).astype(np.int32) + 1, [0, 0])
    doc = np.searchsorted(at, starts, "right") - 1
    piece = np.append(np.cumsum(BREAK[raw])[starts] + doc, [-1, -2])
    paths = np.stack([np.where(piece[k : len(starts) + k] == piece[:-2], number[k : len(starts) + k], 0) for k in range(WORDS)], axis=1)
    dictionary = words.dictionary.cast(pa.string())
    lang = langs[doc]
    for code in np.unique(lang):
        own = paths[lang == code]
        own = own[path_order(own, len(dictionary))]
        fresh = changes(own) & (own > 0)
        row, depth = np.nonzero(fresh)
        # A phrase's places follow each other; they end where the next phrase of its length, or a shorter one, begins.
        counts = np.zeros(len(row), np.int64)
        for k in range(WORDS):
            heads = np.flatnonzero(changes(own)[:, k])
            counts[depth == k] = np.diff(np.append(heads, len(own)))[own[heads, k] > 0]
        found = np.where(np.arange(WORDS) <= depth[:, None], own[row], 0)
        yield int(code), Phrases(dictionary, found, counts)


def range_numbers(phrases: Phrases, ranges: int) -> np.ndarray:
    """The range of each phrase: by a hash of its first two words, and a few ranges further on by the third."""
    hashes = np.append(np.uint64(0), pd.util.hash_array(phrases.words.to_numpy(zero_copy_only=False), categorize=False))
    one, two, three = (hashes[phrases.paths[:, k]] for k in range(WORDS))
    prefix = mix(one + mix(two))
    return ((prefix % np.uint64(ranges) + three % np.uint64(SPREAD)) % np.uint64(ranges)).astype(np.int64)


def cut(lang: str, phrases: Phrases, numbers: np.ndarray, shards: int) -> pa.RecordBatch:
    """``phrases`` as an automaton for each range number."""
    order = np.argsort(numbers, kind="stable")
    bounds = np.flatnonzero(np.diff(numbers[order], prepend=-1, append=-1))
    parts = [order[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
    automata = [to_automaton(Phrases(phrases.words, phrases.paths[p], phrases.counts[p])) for p in parts]
    columns = [pa.array([int(numbers[p[0]]) for p in parts], pa.int64()), pa.array([shards] * len(parts), pa.int64()), pa.array([lang] * len(parts), pa.string()), pa.array(automata, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["number", "shards", "lang", "automaton"])


def each_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Phrases]]:
    """The union of the automata that follow each other with the same range, group of shards and language."""
    rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("number", "shards", "lang", "automaton")), strict=True))
    for (_, _, lang), some in groupby(rows, lambda row: tuple(x.as_py() for x in row[:3])):
        yield lang, united_all(row[3].as_py() for row in some)


def phrase_counts(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """``phrase`` (one to three words) and its number of ``words`` and occurrences ``n`` in each ``lang``, if at least ``least``.

    A row without a phrase for each range gives the number of all words in it.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wide = isqrt(ranges - 1) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = TaskContext.get().partitionId() // wide
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                langs = batch.column("lang")[done : done + len(texts)].dictionary_encode()
                done += len(texts)
                for code, phrases in shard_phrases(texts, np.asarray(langs.indices)):
                    yield cut(langs.dictionary[code].as_py(), phrases, range_numbers(phrases, ranges) // wide, shards)

    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases in each_range(batches):
            yield cut(lang, phrases, range_numbers(phrases, ranges), 0)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, phrases in each_range(batches):
            single = phrases.paths[:, 1] == 0
            often = phrases.counts >= least
            paths = phrases.paths[often]
            words = [phrases.words.take(pa.array(paths[:, k] - 1, mask=paths[:, k] == 0)) for k in range(WORDS)]
            text = pc.binary_join_element_wise(*words, " ", null_handling="skip")
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * (len(paths) + 1), pa.string()),
                pa.concat_arrays([text, pa.array([None], pa.string())]),
                pa.array(np.append((paths > 0).sum(1), 0), pa.int64()),
                pa.array(np.append(phrases.counts[often], phrases.counts[single].sum()), pa.int64()),
            ], ["lang", "phrase", "words", "n"])

    key = ["number", "shards", "lang"]
    dealt = lambda rows: rows.repartition(*key).sortWithinPartitions(*key)
    wide_ones = dealt(docs.select("lang", "text").mapInArrow(counted, AUTOMATA)).mapInArrow(narrowed, AUTOMATA)
    return dealt(wide_ones).mapInArrow(frequent, "lang string, phrase string, words long, n long")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two or three words of each ``lang`` by how much more often than their parts suggest they occur.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and those into words at spaces and tabs; A-Z count as a-z.  A phrase that occurs
    ``a`` times, whose parts before and after a cut occur ``l`` and ``r`` times, scores a million times a * a / (l * r), rounded
    down, at its lowest-scoring cut (the first of equal ones).  Phrases with fewer than 10 occurrences are left out, as are
    those that a longer phrase covers in half of their places or more.  ``n`` is the number of all words of the language.

    ``rank`` is by score, then ``a``, then phrase.  Null texts are empty, and rows without a language are in ``und``.  Repeated rows count each time.
    """
    folder = new_run_dir(docs.sparkSession, "collocations")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    counts = materialize(phrase_counts(docs.select(lang, F.coalesce("text", F.lit("")).alias("text"))), "phrases", folder)
    totals = counts.where("phrase is null").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = counts.where("phrase is not null")

    longest = counts.where(F.col("words") == WORDS)
    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    around = longest.select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("around"))
    around = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    found = counts.where("words > 1").withColumnRenamed("n", "a").join(around, ["lang", "phrase"], "left")
    found = found.where(F.coalesce(100 * F.col("around") < COVERED * F.col("a"), F.lit(True)))

    # The parts are looked up by joins: counts of all phrases have no bound that would let each task hold them.
    parts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), (F.col("words") - 1).cast("int"))).alias("k"))
    parts = parts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    parts = parts.withColumn("rest", F.expr("substring_index(phrase, ' ', cast(k - words as int))"))
    for part, n in (("first", "l"), ("rest", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)), ["lang", part])
    score = F.expr("""cast(1000000 as decimal(7,0)) * (cast(a as decimal(15,0)) * cast(a as decimal(15,0)))
                      div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))""")
    lowest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    # Ranks are first taken in groups of phrases, so that no task has all phrases of a language.
    order = (F.desc("score"), F.desc("a"), "phrase")
    rows = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    for by in (["lang", "group"], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return rows.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of the documents table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
