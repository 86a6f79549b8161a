"""Groups of documents that say nearly the same, by weighted minwise hashing and an exact check.

1. Every text becomes a set of five-word shingles and a signature: hashed darts fall on
   the region that each element's weight spans, and each coordinate keeps its earliest dart.
   Two signatures agree in a coordinate with the probability of their weighted Jaccard similarity.
2. Copies (texts with the same shingles) are put together and represented by one document.
3. Representatives whose signatures agree on a whole band share a bucket.  The members of a bucket
   are compared with each other exactly, through one matrix product over their common shingles.
4. The links found make the groups (connected components).
5. A large bucket is cut into parts of bounded size, and at first each part is compared only with itself and one other.
   That links nearly all members of a group of near copies, however large.  Members that are still outside
   their bucket's main group are then compared with the whole bucket, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.components import connected_components
from recordflow.llm.rows import with_likely_ids, without_rows
from recordflow.llm.words import hashed_words, mix, shingles, slices
from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize

SIMILARITY = 0.8
# 24 bands of 5 rows find a pair of similarity 0.8 with a probability of 0.9999.
BANDS, ROWS = 24, 5
# A block of a bucket holds about this many shingles; each document counts for DOC_COST more.
BLOCK, DOC_COST = 1_000_000, 500
# A group of copies is dealt over this many keys, so that no task gathers a large one.
SPREAD = 1024

_EMPTY = np.uint64(2**64 - 1)
# Distribution function of the number of darts in a unit square (Poisson with mean 1).
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod(np.maximum(np.arange(20), 1.0)))


def dart_signatures(keys: np.ndarray, weights: np.ndarray, first: np.ndarray, size: int, darts: float = 0) -> np.ndarray:
    """A signature of ``size`` coordinates for each weighted set.

    Set ``i`` holds the elements ``first[i]`` to ``first[i + 1]`` of ``keys`` (64-bit hashes) with positive
    ``weights``; a repeated element counts once if its weight is the same.  Each unit square over (weight, time) of an
    element holds hashed darts with mean 1; a set sees those under its weights and before a time at which about
    ``darts`` of them have fallen.  Sets that leave a coordinate empty are thrown at for longer.
    An empty set's coordinates are all the largest value.
    """
    n = len(first) - 1
    darts = darts or size * (np.log(size) + 2)
    out = np.full(n * size, _EMPTY)
    count = np.diff(first)
    owner = np.repeat(np.arange(n), count)
    mass = np.bincount(owner, weights, n)
    until = darts / np.maximum(mass, 1e-9)
    until_each = until[owner]
    times = np.ceil(until_each).astype(np.int64)
    squares = np.ceil(weights).astype(np.int64) * times
    of = np.repeat(np.arange(len(keys)), squares)
    nth = np.arange(len(of)) - np.repeat(np.cumsum(squares) - squares, squares)
    level, time = np.divmod(nth, times[of])
    seeds = mix(keys[of] + mix((level.astype(np.uint64) << np.uint64(32)) + time.astype(np.uint64)))
    fallen = np.searchsorted(_POISSON, (seeds >> np.uint64(11)) * 2.0**-53)
    square = np.repeat(np.arange(len(of)), fallen)
    nth = np.arange(len(square)) - np.repeat(np.cumsum(fallen) - fallen, fallen)
    dart = mix(seeds[square] + (nth.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    of, level, time = of[square], level[square], time[square]
    late = (dart >> np.uint64(40)).astype(np.uint64)
    seen = time + late * 2.0**-24 <= until_each[of]
    height = mix(dart)
    seen &= level + (height >> np.uint64(11)) * 2.0**-53 < weights[of]
    dart, of, time, late, height = dart[seen], of[seen], time[seen], late[seen], height[seen]
    value = (time.astype(np.uint64) << np.uint64(48)) | (late << np.uint64(24)) | (height & np.uint64(0xFFFFFF))
    np.minimum.at(out, owner[of] * size + ((dart & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64), value)
    out = out.reshape(n, size)
    again = np.flatnonzero((out == _EMPTY).any(1) & (mass > 0))
    if len(again):
        pick = np.isin(owner, again)
        out[again] = dart_signatures(
            keys[pick], weights[pick], np.concatenate([[0], np.cumsum(count[again])]), size, 2 * darts
        )
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of each text's shingles, their number and the text's bucket in each band."""
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    place = mix(np.arange(101, 101 + ROWS, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        begin = 0
        for texts in slices(batch.column("text")):
            keys, first = shingles(hashed_words(texts))
            bands = dart_signatures(keys, np.ones(len(keys)), first, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = mix((bands * place).sum(2, dtype=np.uint64) + salt).view(np.int64)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(keys + np.uint64(s)))]) for s in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[begin : begin + len(texts)].cast(pa.int64()),
                    batch.column("text_hash")[begin : begin + len(texts)],
                    *(pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                ],
                ["doc_id", "text_hash", "hash1", "hash2", "size", "bands"],
            )
            begin += len(texts)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text as bytes, with the blocks that need them."""
    for batch in batches:
        begin = 0
        for texts in slices(batch.column("text")):
            keys, first = shingles(hashed_words(texts))
            sets = [np.unique(keys[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            part = batch.slice(begin, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary()), part.column("blocks")],
                ["doc_id", "shingles", "blocks"],
            )
            begin += len(texts)


def linked(sets: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """For each set of distinct values, the smallest index it is linked to over pairs of at least ``similarity``."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.float32)
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, int(common * (1 + similarity) < similarity * sizes.sum() - 1e-6)])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes.astype(np.int64))
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 1024):
        a, b = np.searchsorted(column, [begin, begin + 1024])
        x = np.zeros((n, 1024), np.float32)
        x[row[a:b], column[a:b] - begin] = 1
        common += x @ x.T
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            root[i], reached = i, [i]
            while reached:
                j = reached.pop()
                near = common[j] * (1 + similarity) >= similarity * (sizes + sizes[j]) - 1e-4
                new = np.flatnonzero(near & (root < 0))
                root[new] = i
                reached.extend(new)
    return root


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each block; the rows come sorted by block, and one block is held at a time."""
    block, held = None, {}

    def found() -> pa.RecordBatch:
        texts = sorted(held)  # an id may stand for several texts
        ids = [i for i, _ in texts]
        root = linked([np.frombuffer(data, np.uint64) for _, data in texts])
        pairs = [(i, ids[r]) for i, r in zip(ids, root, strict=True) if i != ids[r]]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    for batch in batches:
        for key, doc, data in zip(*(batch.column(c) for c in ("block", "doc_id", "shingles")), strict=True):
            if key.as_py() != block:
                if len(held) > 1:
                    yield found()
                block, held = key.as_py(), {}
            held[doc.as_py(), data.as_py()] = None
    if len(held) > 1:
        yield found()


def _first_blocks(members: DataFrame) -> DataFrame:
    """The blocks in which each part of a bucket meets the bucket's first part."""
    return members.groupBy("doc_id").agg(
        F.flatten(F.collect_list(F.expr("""transform(
            if(part = 0, sequence(least(1, parts - 1), parts - 1), array(part)), x -> xxhash64(band, x))"""))).alias("blocks")
    )


def _open_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The blocks in which documents outside their bucket's main group meet the whole bucket."""
    grouped = (
        members.where("parts > 1")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    cost = F.sum(F.col("size") + DOC_COST)
    others = (
        grouped.groupBy("band", "component").agg(cost.alias("cost"))
        .groupBy("band").agg(F.max(F.struct("cost", "component")).alias("main"), F.sum("cost").alias("all"))
        .where("all > main.cost")
        .select("band", "main.component", F.ceil((F.col("all") - F.col("main.cost")) / BLOCK).cast("int").alias("rests"))
        .withColumnRenamed("component", "main")
    )
    rest = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.col("rests")).cast("int")
    return grouped.join(others, "band").withColumn("rest", rest).groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list(F.expr("""concat(
            transform(sequence(0, rests - 1), x -> xxhash64(band, x, part)),
            if(component = main, array(), transform(sequence(0, parts - 1), x -> xxhash64(band, rest, x))))""")))).alias("blocks")
    )


def _compared(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Links between documents that share one of the ``blocks`` in ``wanted``, a written table."""
    texts = with_likely_ids(texts, wanted).join(wanted, "doc_id")
    sets = texts.mapInArrow(_shingle_sets, "doc_id long, shingles binary, blocks array<long>")
    blocks = sets.select(F.explode("blocks").alias("block"), "doc_id", "shingles")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_links, "a long, b long")


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` (of the text as it stands) and ``class_id`` for every row of ``docs``."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    texts = docs.select("doc_id", "text")
    schema = "doc_id long, text_hash long, hash1 long, hash2 long, size long, bands array<long>"
    signed = materialize(
        texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_sign, schema), "signatures", folder
    )
    content = ["hash1", "hash2", "size"]
    worded = signed.where("size > 0").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)))
    parts_of_copies = materialize(worded.groupBy(*content, "salt").agg(F.min("doc_id").alias("rep")), "copies", folder)
    copies = materialize(parts_of_copies.groupBy(*content).agg(F.min("rep").alias("rep")), "representatives", folder)

    reps = signed.join(copies.select(F.col("rep").alias("doc_id"), *content), ["doc_id", *content], "left_semi")
    banded = reps.select("doc_id", "size", F.explode("bands").alias("band"))
    buckets = (
        banded.groupBy("band")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.shiftright(F.xxhash64("doc_id"), 20)).alias("members"),
            F.sum(F.col("size") + DOC_COST).alias("cost"),
        )
        .where("n > 1")
        .groupBy("n", "members", "cost")  # bands that gather the same documents need one comparison
        .agg(F.min("band").alias("band"))
        .select("band", F.ceil(F.col("cost") / BLOCK).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.col("parts")).cast("int")
    members = materialize(banded.join(buckets, "band").withColumn("part", part), "members", folder)
    first = materialize(_first_blocks(members), "first", folder)
    groups = connected_components(_compared(texts, first))
    still_open = materialize(_open_blocks(members, groups), "open", folder)
    if not still_open.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(_compared(texts, still_open)))

    # A group's result goes to each part of its copies first, and from there to the documents.
    classes = copies.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        *content, F.coalesce("component", "rep").alias("class_id")
    )
    classes = parts_of_copies.drop("rep").join(classes, content)
    return worded.join(classes, [*content, "salt"]).select("doc_id", "text_hash", "class_id").union(
        signed.where("size = 0").select("doc_id", "text_hash", F.col("doc_id").alias("class_id"))
    )


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest id of its group) for every row of ``docs``.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8; a group holds
    all that links connect.  Case and punctuation don't count.  A text without words (null or empty too) is alone.
    Rows that repeat an id each get a result; a row without an id gets the group of its copies, or null.
    """
    return _grouped(docs).select("doc_id", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group the document with the smallest id stays.

    A row without an id goes if a copy has one.  Of rows that repeat both id and text, one stays.
    """
    rows = materialize(_grouped(docs), "groups", new_run_dir(docs.sparkSession, "near-duplicates"))
    kept = without_rows(docs, rows.where("class_id is not null and not doc_id <=> class_id"))
    repeated = rows.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).where("n > 1")
    if repeated.isEmpty():
        return kept
    repeated = materialize(repeated, "repeated", new_run_dir(docs.sparkSession, "near-duplicates"))
    return without_rows(kept, repeated).union(without_rows(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
