"""Continuous loads of pupil and grade lines as delivery files arrive.

A delivery is all lines of one ``source_file`` received at one ``received_at``.
The line tables are read with Structured Streaming (explicit schema, file source)
and every micro-batch is applied with ``foreachBatch``:

* the micro-batch's deliveries are validated and de-duplicated per delivery, and
  applied in order of ``received_at``, then ``source_file``: the first surviving
  line of a key inserts it unless the target already holds it;
* the target is the stored table plus the rows inserted by earlier micro-batches;
* inserted rows and error rows are written to the ``epoch=<id>`` partition of
  their tables, replacing whatever a failed attempt of the same epoch left.

Progress lives in the checkpoint folder.  After a stop, the stream resumes at the
first uncommitted micro-batch, and because each epoch only reads earlier epochs
and overwrites its own partition, a replayed epoch writes the same rows again:
nothing is lost or repeated.  Lateness never drops a line; a late file is simply
applied when it arrives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.dedupe import Order
from recordflow.plans.feeds import (
    GRADES,
    SQL_PARENT_BY_ARRIVAL,
    STUDENTS,
    Feed,
    checked_lines_sql,
    parse_lines,
    validate_grades,
    validate_students,
)
from recordflow.plans.load import (
    settle,
    since_parents,
    slim,
    staged_rows,
    status_sql,
    typed_from_staged,
)
from recordflow.session import new_run_dir
from recordflow.plans.validation import error_table_rows
from recordflow.sinks.tables import materialize, overwrite_partition, read_parquet
from recordflow.sources.tables import LINES, SchoolTables

DELIVERY = ("source_file", "received_at")
ARRIVAL_ORDER: Order = [("received_at", "asc"), ("source_file", "asc"), ("line_id", "asc")]


def inserted_schema(feed: Feed) -> T.StructType:
    kinds = {"id": T.LongType(), "int": T.IntegerType(), "date": T.DateType(), "text": T.StringType()}
    return T.StructType(
        [T.StructField(n, kinds[k]) for n, k in feed.fields.items()]
        + [
            T.StructField("line_id", T.LongType()),
            T.StructField("batch_id", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("epoch", T.LongType()),
        ]
    )


STREAM_ERRORS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("raw_line", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("epoch", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StreamStore:
    """Output tables and checkpoint of one feed's stream under ``folder``."""

    tables: SchoolTables
    folder: str
    feed: Feed

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @property
    def inserted_path(self) -> str:
        return f"{self.folder}/{self.feed.name}/inserted"

    @property
    def errors_path(self) -> str:
        return f"{self.folder}/{self.feed.name}/errors"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/{self.feed.name}/_checkpoint"

    def inserted(self, before_epoch: int | None = None) -> DataFrame:
        rows = read_parquet(self.spark, self.inserted_path, inserted_schema(self.feed))
        if before_epoch is not None:
            rows = rows.where(F.col("epoch") < F.lit(before_epoch))
        return rows

    def errors(self) -> DataFrame:
        return read_parquet(self.spark, self.errors_path, STREAM_ERRORS)

    def target(self, before_epoch: int) -> DataFrame:
        """Stored rows plus rows inserted by micro-batches before ``before_epoch``."""
        key = list(self.feed.key)
        stored = self.tables[self.feed.target_table].select(*key)
        return stored.unionByName(self.inserted(before_epoch).select(*key))


def _apply(store: StreamStore, lines: DataFrame, epoch: int, known: DataFrame | None) -> None:
    feed, tables = store.feed, store.tables
    typed = typed_from_staged(staged_rows(parse_lines(lines, feed), feed), feed)
    if feed is STUDENTS:
        checked = validate_students(typed, tables["class_dict"])
    else:
        checked = validate_grades(
            typed, tables["year_dict"], tables["subject_dict"], since_parents(known, F.col("received_at"))
        )
    # Checked and settled lines each have several readers.  They are written to the shared folder, in a place of the epoch's
    # own, so a lost executor costs no finished step and a replay starts afresh.
    work = f"{store.folder}/{feed.name}/work/epoch={epoch}"
    checked = materialize(slim(checked, feed), "checked", work)
    settled = materialize(settle(checked, feed, store.target(epoch), DELIVERY, ARRIVAL_ORDER), "settled", work)
    errors = error_table_rows(settled).withColumn("epoch", F.lit(epoch).cast("bigint"))
    overwrite_partition(errors.select(*STREAM_ERRORS.names), store.errors_path, "epoch", str(epoch))
    rows = settled.where(F.col("status") == "inserted").select(
        *feed.field_names, "line_id", "batch_id", "received_at", F.lit(epoch).cast("bigint").alias("epoch")
    )
    overwrite_partition(rows, store.inserted_path, "epoch", str(epoch))


def pupils_known_by_stream(tables: SchoolTables, pupils: StreamStore) -> DataFrame:
    """Per pupil id: stored, or the arrival time of the delivery whose line inserted it."""
    stored = tables["stored_students"].select("student_id").distinct().withColumn("is_stored", F.lit(True))
    seen = pupils.inserted().groupBy("student_id").agg(F.min("received_at").alias("first_seen"))
    return seen.join(stored, "student_id", "full")


def run_stream(store: StreamStore, source: str, known: DataFrame | None = None, files_per_trigger: int | None = None) -> None:
    """Process every line file available under ``source``, then stop.

    All files are one micro-batch, whose deliveries are applied in order of arrival: a delivery may be spread over
    files in any order, but all of them must have landed before the run.  ``files_per_trigger`` bounds a
    micro-batch where each file holds whole deliveries and files land in order of arrival.

    Safe to call again: it resumes from the checkpoint and picks up new files only.
    """
    reader = store.spark.readStream.schema(LINES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: _apply(store, df, int(epoch), known))
        .option("checkpointLocation", store.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def table_source(root: str, table: str) -> str:
    """Stream source for ``<root>/<table>.parquet``, whether it is one file or a folder.

    The name is given as a glob, so the file source lists whatever matches instead
    of requiring a directory, and new files landing in a folder are picked up.
    """
    return f"{root.rstrip('/')}/{table}.parque[t]"


def stream_load_students(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load pupil lines continuously; one row per pupil inserted by the stream."""
    tables = SchoolTables(spark, root)
    store = StreamStore(tables, folder or new_run_dir(spark, "stream"), STUDENTS)
    run_stream(store, table_source(root, STUDENTS.lines_table))
    return store.inserted().select(*STUDENTS.field_names, "line_id", "batch_id")


def stream_load_grades(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load grade lines continuously after the pupil stream; one row per inserted grade."""
    tables = SchoolTables(spark, root)
    folder = folder or new_run_dir(spark, "stream")
    pupils = StreamStore(tables, folder, STUDENTS)
    run_stream(pupils, table_source(root, STUDENTS.lines_table))
    grades = StreamStore(tables, folder, GRADES)
    run_stream(grades, table_source(root, GRADES.lines_table), pupils_known_by_stream(tables, pupils))
    return grades.inserted().select(*GRADES.field_names, "line_id", "batch_id")


# ---------------------------------------------------------------- reference SQL


_ARRIVALS = (
    f"WITH {checked_lines_sql('source_file, received_at', SQL_PARENT_BY_ARRIVAL)},\n"
    f"{status_sql('received_at, source_file, line_id')}"
)

STREAM_LOAD_STUDENTS_SQL = f"""{_ARRIVALS}
SELECT student_id, full_name, class_code, birth_date, line_id, batch_id FROM s_status WHERE status = 'inserted'"""

STREAM_LOAD_GRADES_SQL = f"""{_ARRIVALS}
SELECT student_id, school_year, subject_code, grade, graded_on, line_id, batch_id
FROM g_status WHERE status = 'inserted'"""
