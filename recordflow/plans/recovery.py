"""Loads that start from text files, and loads repeated after the dictionaries have grown."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans.dictionaries import DICTIONARY_TABLES, load_dictionary
from recordflow.plans.feeds import GRADES, STUDENTS, Feed
from recordflow.plans.load import LoadStore, load_every_delivery, open_store, settle_all, target_rows, write_settled
from recordflow.session import new_run_dir
from recordflow.sources.tables import LINES, SchoolTables
from recordflow.sources.text import batch_from_path, read_delivery_files

#: Tables of dictionary submissions, in the order in which they extend the dictionaries.
SUBMISSIONS = ("dictionary_entries", "dictionary_updates")


class TextFiles(NamedTuple):
    """Delivered files of one feed in one encoding: a file, a folder or a pattern."""

    path: str
    feed: Feed
    encoding: str = "UTF-8"


def _lines(spark: SparkSession, sources: Sequence[TextFiles], batch_of: Callable[[Column], Column], folder: str) -> DataFrame:
    """The lines of all ``sources``; their ids stay unique, as each source leaves room for the others."""
    parts = [
        read_delivery_files(spark, s.path, batch_of, encoding=s.encoding, folder=f"{folder}/source={k}")
        .withColumn("line_id", F.col("line_id") * len(sources) + k)
        for k, s in enumerate(sources)
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], LINES)


def load_text_files(
    spark: SparkSession,
    root: str,
    sources: Sequence[TextFiles],
    batch_of: Callable[[Column], Column] = batch_from_path,
    folder: str | None = None,
) -> DataFrame:
    """Load every delivery in text files, and return the pupil target with each pupil's number of grades.

    Dictionaries and the targets as stored so far come from ``root``.  ``batch_of`` derives a file's delivery from its path.
    Error rows name the file and line number.
    """
    folder = folder or new_run_dir(spark, "text_files")
    given = {
        feed.lines_table: _lines(spark, [s for s in sources if s.feed == feed], batch_of, new_run_dir(spark, f"landed_{feed.name}"))
        for feed in (STUDENTS, GRADES)
    }
    store = LoadStore(SchoolTables(spark, root, folder, given), folder)
    load_every_delivery(store)
    grades = store.target(GRADES).groupBy("student_id").agg(F.count("*").alias("n_grades"))
    return store.target(STUDENTS).join(grades, "student_id", "left").select(
        *STUDENTS.field_names, "batch_id", F.coalesce("n_grades", F.lit(0).cast("long")).alias("n_grades")
    )


def recover_rejected_grades(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Grades that become valid once the dictionaries hold the codes that schools submitted.

    Every delivery is loaded, the dictionaries are extended by each round of submissions, and every delivery is loaded
    again into the same targets.  Returned are the grades that only the second load inserts.
    """
    store = open_store(spark, root, folder, "recover")
    load_every_delivery(store)
    for submissions in SUBMISSIONS:
        for dictionary in DICTIONARY_TABLES:
            load_dictionary(spark, root, dictionary, store.folder, submissions)
    again = open_store(spark, root, store.folder)
    pupils, grades = settle_all(again)
    write_settled(again, pupils, grades)
    return target_rows(grades, GRADES).select(*GRADES.field_names, "batch_id")
