"""Mix the sources of a corpus to target weights, as shards of fixed-length blocks.

The words of each source's documents are laid end to end in pseudorandom order and cut into blocks of fixed length.  Sources get
their share of the mix by weight.  Every slot of every output shard draws its source; it then takes that
source's next block in a pseudorandom order and finds the block by its index.

The draws are multinomial, on condition that the whole mix meets its targets: the blocks each source is due are dealt over the
slots of all shards by one pseudorandom permutation.  So counts vary from shard to shard as in free draws, and totals are exact.
Permutations are keyed functions of an index.  No table of them exists, and reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize

# Sources in order of name weigh 5, 2, 1, 5, 2, 1, ...
WEIGHTS = (5, 2, 1)
# Words of the mix for each word of the corpus, and how often a document may be repeated.
RATIO, MOST = 1.5, 2
BLOCK = 512
SHARD_BLOCKS = 1024
SEED = 20240611

WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 8
# Documents and draws are handled in groups of about these numbers.
GROUP_DOCS, GROUP_DRAWS = 50_000, 100_000


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """The place of ``index`` (below ``size``) in a pseudorandom order of ``size`` things that ``key`` chooses.

    The index is a row and a column of a nearly square grid; each is moved in turn by a hash of the other, which can be undone.
    A place in the last row that lies beyond ``size`` is moved on until it doesn't.
    """
    rows = F.ceil(F.sqrt(size.cast("double"))).cast("long")
    columns = F.ceil(size / rows).cast("long")

    def moved(x: Column) -> Column:
        def turn(at: Column, k: Column) -> Column:
            by = lambda other, most: F.pmod(F.xxhash64(other, k, *key), most)
            row = F.when(k % 2 == 0, F.pmod(at["row"] + by(at["column"], rows), rows)).otherwise(at["row"])
            column = F.when(k % 2 == 1, F.pmod(at["column"] + by(at["row"], columns), columns)).otherwise(at["column"])
            return F.struct(row.alias("row"), column.alias("column"))

        start = F.struct(F.floor(x / columns).cast("long").alias("row"), F.pmod(x, columns).alias("column"))
        turns = F.array(*(F.lit(k) for k in range(ROUNDS)))
        return F.aggregate(turns, start, turn, lambda at: at["row"] * columns + at["column"])

    inside = lambda x: F.when(x < size, x).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), rows), x, lambda y, _: F.when(y < size, y).otherwise(moved(y)))
    )
    return F.transform(F.array(moved(index.cast("long"))), inside)[0]


def source_targets(sizes: DataFrame) -> DataFrame:
    """``name``, ``source_size``, ``target`` and order (``place``) of each source of ``sizes`` (``name``, ``source``, ``size``).

    ``RATIO`` times all words are shared by weight.  No source gets more than ``MOST`` times its size; what it can't take goes to the
    others by weight.  So sources are capped in ascending order of cap by weight, until the rest's share is below the next cap.
    """
    every = Window.partitionBy(F.lit(0))
    of = sizes.groupBy("name", "source").agg(F.sum("size").alias("source_size"))
    of = of.withColumn("place", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1)
    of = of.withColumn("weight", F.element_at(F.array(*(F.lit(w) for w in WEIGHTS)), F.col("place") % len(WEIGHTS) + 1))
    of = of.withColumn("cap", MOST * F.col("source_size"))
    before = every.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = RATIO * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weights = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    of = of.withColumn("each", left / weights)
    of = of.withColumn("each", F.when(F.col("cap") > F.col("each") * F.col("weight"), F.col("each")))
    share = F.col("weight") * F.max("each").over(every)
    return of.select("name", "place", "source_size", F.least(F.col("cap").cast("double"), F.coalesce(share, F.col("cap"))).alias("target"))


def block_pieces(sizes: DataFrame) -> DataFrame:
    """Which words of which ``row`` stand in each source's blocks: ``n`` words from word ``begin``, at word ``at`` of the ``block``.

    Documents are laid out in order of a hash.  Running totals are taken in groups of documents, so that no source is in one task.
    """
    groups = sizes.count() // GROUP_DOCS + 1
    order = F.xxhash64("doc_id", "text_hash", F.lit(SEED))
    laid = sizes.where("size > 0").withColumn("order", order).withColumn("group", F.pmod("order", F.lit(groups)))
    totals = laid.groupBy("place", "group").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("place").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("place", "group", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("place", "group").orderBy("order", "doc_id", "text_hash", "row")
    laid = laid.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    laid = laid.join(totals, ["place", "group"]).withColumn("end", F.col("end") + F.col("offset"))
    laid = laid.withColumn("start", F.col("end") - F.col("size"))
    blocks = F.sequence(F.expr(f"start div {BLOCK}"), F.expr(f"(end - 1) div {BLOCK}"))
    pieces = laid.select("place", "row", "start", "end", F.explode(blocks).alias("block"))
    first = F.greatest("start", F.col("block") * BLOCK)
    return pieces.select(
        "place", "block", "row",
        (first - F.col("start")).alias("begin"),
        (first - F.col("block") * BLOCK).alias("at"),
        (F.least("end", (F.col("block") + 1) * BLOCK) - first).alias("n"),
    )


def draws(sources: DataFrame) -> DataFrame:
    """The ``block`` of each ``slot`` of each ``shard``, and how many words it takes from it (``words``).

    A source gives all its blocks in a pseudorandom order, its short last one at the end, and starts again in another order.
    The last block it gives is cut so that it meets its target to the word.
    """
    spark = sources.sparkSession
    of = sources.where("source_size > 0").withColumn("due", F.round("target").cast("long"))
    of = of.withColumn("full", F.expr(f"source_size div {BLOCK}")).withColumn("each", F.ceil(F.col("source_size") / BLOCK))
    rest = F.ceil((F.col("due") % F.col("source_size")) / BLOCK)
    of = of.withColumn("draws", F.expr("due div source_size") * F.col("each") + rest).where("draws > 0")
    every = Window.partitionBy(F.lit(0))
    before = F.sum("draws").over(every.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    of = of.withColumn("offset", F.coalesce(before, F.lit(0))).withColumn("slots", F.sum("draws").over(every))
    # A source's draws are numbered in several tasks.
    groups = of.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1, F.lit(GROUP_DRAWS).cast("long"))))
    groups = groups.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "place", "from")
    last = F.least(F.col("from") + GROUP_DRAWS, "draws") - 1
    each = groups.withColumn("draw", F.explode(F.sequence("from", last)))
    each = each.withColumn("pass", F.expr("draw div each")).withColumn("turn", F.expr("draw % each"))
    slot = permuted(F.col("offset") + F.col("draw"), F.col("slots"), F.lit(SEED))
    shuffled = permuted(F.col("turn"), F.col("full"), F.lit(SEED), F.col("place"), F.col("pass"))
    left = F.col("due") - F.col("pass") * F.col("source_size") - F.col("turn") * BLOCK
    each = each.select(
        "place",
        F.when(F.col("turn") < F.col("full"), shuffled).otherwise(F.col("full")).alias("block"),
        F.least(F.lit(BLOCK), left).alias("words"),
        slot.alias("slot"),
    )
    return each.select("place", "block", "words", F.expr(f"slot div {SHARD_BLOCKS}").alias("shard"), (F.col("slot") % SHARD_BLOCKS).alias("slot"))


def document_sizes(docs: DataFrame, row: Column) -> DataFrame:
    """``row`` (a number of its own for each row), ``doc_id``, ``source`` and its ``name`` (never null), a hash of the text and its ``size`` in words."""
    name = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(row.alias("row"), "doc_id", "source", name.alias("name"), F.xxhash64("text").alias("text_hash"), size.alias("size"))


def mixed(docs: DataFrame, folder: str, row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents with the size and target of their source, and the mix as pieces of documents.

    ``row`` numbers the documents, if they have numbers already.

    ``pieces`` has a row for each stretch of ``n`` words that a ``slot`` of a ``shard`` takes from a document (``row``),
    from its word ``begin`` on; ``at`` is the stretch's place in the slot.
    """
    sizes = materialize(document_sizes(docs, F.monotonically_increasing_id() if row is None else row), "sizes", folder)
    sources = materialize(source_targets(sizes), "sources", folder)
    sizes = sizes.join(sources, "name")
    found = draws(sources).join(block_pieces(sizes), ["place", "block"]).where("at < words")
    pieces = found.select("shard", "slot", "at", "row", "begin", F.least("n", F.col("words") - F.col("at")).alias("n"))
    return sizes, pieces


def words_taken(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and the words that the mix takes (``taken``), for each row of ``docs``.

    A word is a run of characters other than ASCII white space.  A null text has none; rows without a source are a source of their own, the last one.
    Each source's ``taken`` adds up to its target, rounded, and no document is taken more than twice.  Rows that repeat an id each count.
    """
    sizes, pieces = mixed(docs, new_run_dir(docs.sparkSession, "mix"))
    taken = pieces.groupBy("row").agg(F.sum("n").alias("taken"))
    return sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself: ``shard``, ``slot`` and ``text``, the words of a block joined by single spaces."""
    folder = new_run_dir(docs.sparkSession, "mix")
    docs = materialize(docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row")), "documents", folder)
    wanted = mixed(docs, folder, F.col("row"))[1].groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "at", "begin", "n")).alias("pieces"))
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    cut = lambda w: F.transform("pieces", lambda p: F.struct(
        p["shard"].alias("shard"), p["slot"].alias("slot"), p["at"].alias("at"),
        F.array_join(F.slice(w, (p["begin"] + 1).cast("int"), p["n"].cast("int")), " ").alias("text"),
    ))
    # The words are found once for all pieces of a document.
    found = docs.join(wanted, "row").select(F.inline(F.transform(F.array(words), cut)[0]))
    pieces = F.sort_array(F.collect_list(F.struct("at", "text")))
    return found.groupBy("shard", "slot").agg(F.array_join(pieces["text"], " ").alias("text"))


def mix_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document the mix of all documents takes."""
    return words_taken(spark.read.parquet(f"{root}/documents.parquet"))
