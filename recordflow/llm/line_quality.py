"""Quality rules for documents: word and repetition measures, and lines that recur all over a host.

Everything runs as DataFrame functions.  Each text is read once; what later steps need
(measures, and a hash and length per distinct line) is written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import new_run_dir
from recordflow.sinks.tables import materialize

MIN_WORDS = 20
MAX_REPEATED = 0.3
WINDOW = 8
# A line is boilerplate if it stands in this many documents of a host, near copies counted once, however large the host is.
MIN_LINE_DOCS = 20
# Documents are compared by runs of five words, long ones by this many with the smallest hashes.  One with more than
# this share of runs of its own is no near copy (a similarity of 0.8 leaves each copy about 6 %).
RUN, RUNS, OWN = 5, 32, 0.1
# A document is depleted if boilerplate makes up more than this share of its distinct lines' characters.
MAX_LOST = 0.7

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def host_of(source: Column | str) -> Column:
    """The host a document counts for; rows without a source share one."""
    return F.coalesce(F.col(source).cast("string"), F.lit(""))


def plain(line: Column) -> Column:
    """``line`` as it is compared with others: in lower case, without space around it."""
    return F.lower(F.btrim(line, F.lit(SPACE)))


def line_hash(line: Column) -> Column:
    return F.xxhash64(plain(line))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many of ``words`` lie in a run of ``window`` words that stands in the list twice or more."""

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(window), F.coalesce(F.get(at, k + 1) - x, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeats(runs: Column) -> Column:
        same = lambda x, k: (F.get(runs, k - 1)["run"] == x["run"]) | (F.get(runs, k + 1)["run"] == x["run"])
        return let(F.sort_array(F.transform(F.filter(runs, same), lambda x: x["at"])), covered)

    def counted(runs: Column) -> Column:
        placed = F.transform(runs, lambda x, k: F.struct(x.alias("run"), k.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(let(F.sort_array(placed), repeats))

    starts = F.sequence(F.lit(1), F.size(words) - (window - 1))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))
    return F.when(F.size(words) <= window, 0).otherwise(let(runs, counted))


def sketch(words: Column) -> Column:
    """The smallest hashes of the different runs of ``RUN`` words; a shorter text is one run."""

    def smallest(hashes: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (RUN - 1), F.lit(1)))
        runs = F.transform(starts, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, RUN))))
        return F.slice(F.sort_array(F.array_distinct(runs)), 1, RUNS)

    return let(F.transform(words, lambda x: F.xxhash64(x)), smallest)


def words_of(text: Column) -> Column:
    """The words of ``text``: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def measured(docs: DataFrame) -> DataFrame:
    """Measures of each row of ``docs``, a sketch of its words, and its distinct lines in lower case as hashes with lengths."""
    text = F.coalesce("text", F.lit(""))
    of_words = let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
    ))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    distinct = lambda x: F.array_distinct(F.transform(x, plain))
    of_lines = let(lines, lambda x: F.struct(
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.transform(distinct(x), lambda y: F.struct(F.xxhash64(y).alias("line"), F.char_length(y).alias("chars"))).alias("lines"),
    ))
    n_symbols = sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(s), F.lit(""))) for s in SYMBOLS), F.lit(0))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        host_of("source").alias("host"),
        n_symbols.cast("long").alias("n_symbols"),
        of_words.alias("w"),
        let(words_of(F.lower(text)), sketch).alias("runs"),
        of_lines.alias("l"),
    ).select("row", "doc_id", "text_hash", "host", "n_symbols", "runs", "w.*", "l.*")


def near_copies(each: DataFrame) -> DataFrame:
    """``row`` and ``copies`` for rows of ``each`` (``host``, ``runs``) whose runs nearly all stand in other rows of their host too.

    ``copies`` is how many rows have nearly all of them, the row itself included.
    """
    runs = each.select("row", F.size("runs").alias("size"), F.explode("runs").alias("run"), "host")
    runs = runs.select("row", "size", F.xxhash64("host", "run").alias("run"))
    shared = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    found = runs.join(shared, "run").groupBy("row", "size").agg(F.sort_array(F.collect_list("n")).alias("n"))
    # Runs that stand nowhere else come first.
    place = F.floor(F.col("size") * OWN) - (F.col("size") - F.size("n"))
    return found.where(place >= 0).select("row", F.get("n", place.cast("int")).alias("copies"))


def boilerplate_lines(each: DataFrame) -> DataFrame:
    """The ``key`` (hash of host and line) of lines that recur in many documents of a host which are not copies of each other.

    Each document counts as its share of its group of near copies, so that a group counts about once, whatever its size.
    """
    weight = (1 / F.coalesce("copies", F.lit(1))).alias("weight")
    lines = each.select("row", "host", "lines.line").join(near_copies(each), "row", "left").select(weight, "host", F.explode("line").alias("line"))
    lines = lines.select("weight", F.xxhash64("host", "line").alias("key"))
    return lines.groupBy("key").agg(F.round(F.sum("weight"), 6).alias("n")).where(F.col("n") >= MIN_LINE_DOCS).select("key")


def assessed(docs: DataFrame) -> DataFrame:
    """What ``quality_measures`` returns, with each row's ``host`` and the hashes of its ``boilerplate`` lines (null: none)."""
    folder = new_run_dir(docs.sparkSession, "quality")
    each = materialize(measured(docs), "measures", folder)
    common = materialize(boilerplate_lines(each), "boilerplate", folder)
    lines = each.select("row", "host", F.inline("lines")).withColumn("key", F.xxhash64("host", "line"))
    lost = lines.join(common, "key").groupBy("row").agg(F.sum("chars").alias("lost"), F.collect_list("line").alias("boilerplate"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda a, x: a + x["chars"])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (
        each.withColumn("chars", chars).drop("lines", "runs")
        .join(lost, "row", "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            (~failed & (F.coalesce("lost", F.lit(0)) <= MAX_LOST * F.col("chars"))).alias("kept"),
            "text_hash", "host", "boilerplate",
        )
    )


def quality_measures(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (``doc_id``, ``text``, ``source``), and a hash of its text.

    All measures are of the whole text, boilerplate included.
    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated runs of eight.  Other documents are
    rejected (``kept`` is false) when lines that recur all over their host make up most of them.  A group of near copies
    counts as one document there; near-duplicate removal deals with it.  A null text has no words; rows
    without a source count as one host.  Repeated rows and ids each get their own verdict.
    """
    return assessed(docs).drop("host", "boilerplate")


def keep_good(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the quality rules reject, and without boilerplate lines in the ``text`` of the others.

    Rows whose texts have fewer than 20 words without those lines go as well.
    """
    changed = (
        assessed(docs).where("not kept or boilerplate is not null")
        .select("doc_id", "text_hash", "host", "kept", "boilerplate").dropDuplicates(["doc_id", "text_hash", "host"])
    )
    left, right = docs.alias("docs"), changed.alias("changed")
    same = (
        F.col("docs.doc_id").eqNullSafe(F.col("changed.doc_id"))
        & (F.xxhash64("docs.text") == F.col("changed.text_hash"))
        & (host_of("docs.source") == F.col("changed.host"))
    )
    drop = F.col("changed.boilerplate")
    lines = F.filter(F.split("docs.text", "\n"), lambda x: ~F.array_contains(drop, line_hash(x)))
    text = F.when(drop.isNull(), F.col("docs.text")).otherwise(F.array_join(lines, "\n"))
    enough = drop.isNull() | (F.size(words_of(text)) >= MIN_WORDS)
    return (
        left.join(right, same, "left")
        .where(F.coalesce("changed.kept", F.lit(True)) & enough)
        .select([text.alias("text") if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns])
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_measures(spark.read.parquet(f"{root}/documents.parquet"))
