"""How the sources of each language differ in their words: an audit of what each source brings to a corpus.

Terms are counted in tasks, with array operations on packed bytes.  A term of up to 8 bytes is one 64-bit number and
one of up to 16 bytes is two; these are radix-sorted and their runs counted.  Longer terms go to buckets of
similar length, which are sorted as bytes.  Spark adds up the counts.  All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.words import buffers, slices, word_bounds
from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize

# Terms that fewer documents of a language hold are left out there.
MIN_DOCS = 3
# Each source's most characteristic terms that are reported.
TOP = 200
# Shares are whole numbers of this many parts.
PARTS = 10**9
SLICE_BYTES = 8 << 20

#: What each byte becomes: 0 between terms; letters in lower case and non-ASCII bytes inside them.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:65] = FOLD[91:97] = FOLD[123:128] = 0
FOLD[65:91] += 32

COUNTS = "lang string, source string, term string, n long, docs long"


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by ``keys`` (unsigned numbers, the most significant first), 16 bits at a time."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, 64, 16):
            digit = (key >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def packed(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The first ``lengths`` (0 to 8) bytes from each of ``starts`` as a number; numbers sort like the bytes."""
    words = np.lib.stride_tricks.sliding_window_view(raw, 8)[starts].view(">u8").ravel().astype(np.uint64)
    unused = ((8 - lengths) * 8).astype(np.uint64)
    return np.where(lengths > 0, words >> unused % np.uint64(64) << unused % np.uint64(64), np.uint64(0))


def runs(keys: list[np.ndarray], docs: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of equal ``keys`` in ``order``: a row of it, its length, and how many different ``docs`` it has.

    Within a run, rows must be in order of ``docs``.
    """
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for key in keys:
        key = key[order]
        fresh[1:] |= key[1:] != key[:-1]
    heads = np.flatnonzero(fresh)
    docs = docs[order]
    fresh[1:] |= docs[1:] != docs[:-1]
    return order[heads], np.diff(np.append(heads, len(order))), np.add.reduceat(fresh.astype(np.int64), heads)


def counted_terms(texts: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, term, occurrences and number of texts, for each group of ``texts`` and each term in it."""
    raw, at = buffers(texts)
    starts, ends = word_bounds(raw, at, FOLD)
    lengths = ends - starts
    docs = np.searchsorted(at, starts, "right") - 1
    group = groups[docs].astype(np.uint64)
    # Windows that begin inside the text may end after it.
    longest = int(lengths.max(initial=8))
    folded = np.concatenate([FOLD[raw], np.zeros(2 * longest, np.uint8)])
    found = []

    def count(rows: np.ndarray, keys: list[np.ndarray], order: np.ndarray) -> None:
        head, n, n_docs = runs(keys, docs[rows], order)
        found.append((rows[head], n, n_docs))

    for low, high in ((1, 8), (9, 16)):
        rows = np.flatnonzero((lengths >= low) & (lengths <= high))
        if len(rows):
            keys = [packed(folded, starts[rows] + k, np.clip(lengths[rows] - k, 0, 8)) for k in range(0, high, 8)]
            keys = [group[rows], *keys]
            count(rows, keys, radix_order(keys))
    width = 32
    while width < 2 * longest:
        rows = np.flatnonzero((lengths > width // 2) & (lengths <= width))
        if width > 16 and len(rows):
            bytes_ = np.lib.stride_tricks.sliding_window_view(folded, width)[starts[rows]]
            bytes_[np.arange(width) >= lengths[rows, None]] = 0
            terms = bytes_.view(f"S{width}").ravel()
            order = np.argsort(terms, kind="stable")
            count(rows, [group[rows], terms], order[radix_order([group[rows][order]])])
        width *= 2
    if not found:
        return np.zeros(0, np.int64), pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, n, n_docs = (np.concatenate(x) for x in zip(*found, strict=True))
    offsets = np.concatenate([[0], np.cumsum(lengths[rows])])
    data = folded[np.arange(offsets[-1]) + np.repeat(starts[rows] - offsets[:-1], lengths[rows])]
    terms = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(offsets), pa.py_buffer(data))
    return group[rows].astype(np.int64), terms.cast(pa.string()), n, n_docs


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``term`` in the documents of each ``lang`` and ``source``, and how many ``docs`` hold it."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text"), SLICE_BYTES):
                names = pa.table({c: batch.column(c)[done : done + len(texts)] for c in ("lang", "source")})
                done += len(texts)
                codes = [names[c].combine_chunks().dictionary_encode() for c in names.column_names]
                pairs = [np.asarray(c.indices).astype(np.int64) for c in codes]
                some, groups = np.unique(pairs[0] * len(texts) + pairs[1], return_inverse=True)
                group, terms, n, n_docs = counted_terms(texts, groups)
                lang, source = some[group] // len(texts), some[group] % len(texts)
                columns = [codes[0].dictionary.take(pa.array(lang)), codes[1].dictionary.take(pa.array(source)), terms, n, n_docs]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(counts, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def parts_of(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(PARTS * count / total)`` for ``count`` up to ``total``, by long division in steps of 1,000."""
    out = np.zeros(np.broadcast(count, total).shape, np.int64)
    for _ in range(3):
        out, count = out * 1000 + count * 1000 // total, count * 1000 % total
    return out + 1


def share(count: Column, total: Column) -> Column:
    """As ``parts_of``, for columns."""
    number = lambda x: x.cast("decimal(28,0)")
    return F.call_function("div", number(count) * F.lit(PARTS).cast("decimal(10,0)"), number(total)) + 1


def pair_sums(terms: DataFrame) -> DataFrame:
    """``value`` for each ``lang`` and pair of places ``a`` and ``b``: how far a's shares of terms lie from b's.

    ``terms`` has a row for each term: its ``lang``, the count ``at`` each place that has it, and the ``totals`` of all places.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            codes = np.asarray(langs.indices)
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                of_lang = np.flatnonzero(codes == code)
                totals = np.asarray(batch.column("totals")[int(of_lang[0])].values)
                value = found.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
                step = max(1, (1 << 20) // len(totals))
                for begin in range(0, len(of_lang), step):
                    at = batch.column("at").take(pa.array(of_lang[begin : begin + step]))
                    counts = np.zeros((len(at), len(totals)), np.int64)
                    row = np.repeat(np.arange(len(at)), np.asarray(at.value_lengths()))
                    counts[row, np.asarray(at.flatten().field("place"))] = np.asarray(at.flatten().field("n"))
                    p = parts_of(counts + 1, totals)
                    for a in range(len(totals)):
                        gap = p[:, [a]] - p
                        value[a] += (gap * gap // p).sum(0)
        for lang, value in found.items():
            a, b = np.indices(value.shape)
            columns = [pa.array([lang] * value.size, pa.string()), *(pa.array(x.ravel(), pa.int64()) for x in (a, b, value))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])

    found = terms.select("lang", "at", "totals").mapInArrow(sums, "lang string, a long, b long, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """How each source of a language differs from each other one (``part`` pair), and by which terms from the language (term).

    A term is a run of ASCII letters and non-ASCII characters, A-Z in lower case.  Each language keeps the terms that at
    least ``min_docs`` of its documents hold.  A source's share of a term is counted with one occurrence more than it has,
    in billionths.  ``value`` is the squared distance of two shares over the second one, summed over all terms for a
    pair of sources.  A pair has a row each way.  Of the terms that a source has more often than its language, the
    ``top`` ones are returned.  ``rank`` counts from 1 in each source and part; ties are in order of ``item``.

    Null text, language and source count as empty.  A source without terms is compared like any other; a language
    without kept terms has pairs of value 0.  Repeated rows count each time.  The pairs of a language grow with the
    square of its sources, as they are the result.
    """
    folder = new_run_dir(docs.sparkSession, "divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_name = Window.partitionBy("lang").orderBy("source")
    groups = docs.select("lang", "source").distinct().withColumn("place", F.row_number().over(by_name).cast("long") - 1)
    groups = materialize(groups, "groups", folder)
    kept = (
        term_counts(docs).join(groups, ["lang", "source"])
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("place", "n")).alias("at"))
        .where(F.col("docs") >= min_docs)
    )
    kept = materialize(kept, "terms", folder)
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), (F.sum("n_lang") + F.count("*")).alias("total_lang"))
    own = kept.select("lang", F.inline("at")).groupBy("lang", "place").agg(F.sum("n").alias("own"))
    sizes = groups.join(own, ["lang", "place"], "left").join(langs, "lang", "left")
    sizes = sizes.withColumn("total", F.coalesce("own", F.lit(0)) + F.coalesce("terms", F.lit(0))).drop("own", "terms")
    sizes = materialize(sizes, "sizes", folder)

    totals = sizes.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "total")))["total"].alias("totals"))
    sums = pair_sums(kept.join(totals, "lang"))
    one, other = (sizes.select("lang", F.col("source").alias(s), F.col("place").alias(p)) for s, p in (("source", "a"), ("item", "b")))
    pairs = one.join(other, "lang").where("a <> b").join(sums, ["lang", "a", "b"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    p, q = share(F.col("n") + 1, F.col("total")), share(F.col("n_lang") + 1, F.col("total_lang"))
    terms = kept.select("lang", "term", "n_lang", F.inline("at")).join(sizes, ["lang", "place"])
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = terms.select("lang", "source", "part", "item", F.expr("(p - q) * (p - q) div q").alias("value"))

    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(by_value))
    return ranked(pairs).unionByName(ranked(terms).where(F.col("rank") <= top))


def divergence_audit(spark: SparkSession, root: str) -> DataFrame:
    """The divergence of all sources in the documents table."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
