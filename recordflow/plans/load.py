"""Load deliveries: stage, validate, log errors, insert only records not yet stored.

Targets start as the stored tables under ``root``, which are read and never
rewritten; a load appends new rows as files under its own folder, so a target is
the stored table plus every appended file.  Grades are appended partitioned by
``school_year``, so a document job for one year reads one directory.

Loading several deliveries in ``batch_id`` order is computed in one set-based pass
with the same result as applying them one by one: a key is inserted by the first
delivery (by ``batch_id``) whose surviving line carries it, unless it is already
stored, and every later survivor of that key is existing; a grade's pupil is known
when stored or first validly delivered at or before the grade's delivery.  No
driver loop over deliveries, so the job scales with the number of deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.joins import AT, dealt, dealt_copies, flag_in, left_lookup, tasks_for
from recordflow.operators import match
from recordflow.operators.convert import convert_fields
from recordflow.operators.dedupe import Order, pick_survivors
from recordflow.operators.validate import ERRORS, error
from recordflow.plans.feeds import (
    GRADES,
    SQL_PARENT_BY_BATCH_ORDER,
    STUDENTS,
    Feed,
    ParentCheck,
    checked_lines_sql,
    feed_lines,
    earliest_delivery,
    hot_pupils,
    no_errors,
    parse_lines,
    typed_lines,
    validate_grades,
    validate_students,
)
from recordflow.plans.validation import error_table_rows
from recordflow.sinks.tables import (
    ERROR_SCHEMA,
    append_table,
    materialize,
    overwrite_partition,
    read_parquet,
    replace_partitions,
)
from recordflow.session import new_run_dir
from recordflow.sources.tables import GRADES as GRADES_SCHEMA
from recordflow.sources.tables import STUDENTS as STUDENTS_SCHEMA
from recordflow.sources.tables import SchoolTables

TARGET_SCHEMAS = {"students": STUDENTS_SCHEMA, "grades": GRADES_SCHEMA}
TARGET_PARTITIONS = {"students": None, "grades": ["school_year"]}
COUNT_COLUMNS = ["staged", "rejected", "existing", "inserted"]
# Lineage every settled line keeps, beside its typed fields and errors.
LINE_COLUMNS = ["line_id", "batch_id", "source_file", "line_no", "received_at", "raw_line"]

# Deliveries apply in batch_id order; the line id settles ties inside one delivery.
BATCH_ORDER: Order = [("batch_id", "asc"), ("line_id", "asc")]


def staged_schema(feed: Feed) -> T.StructType:
    """Staging rows: lineage, the feed's fields as text, ``is_malformed``, then ``batch_id``."""
    return T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("received_at", T.TimestampType()),
            T.StructField("raw_line", T.StringType()),
            *[T.StructField(name, T.StringType()) for name in feed.field_names],
            T.StructField("is_malformed", T.BooleanType()),
            T.StructField("batch_id", T.StringType()),
        ]
    )


def staged_rows(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Parsed lines as staging rows: the first fields as text, extra pieces dropped."""
    fields = [F.get(F.col("fields"), i).alias(name) for i, name in enumerate(feed.field_names)]
    return parsed.select(
        "line_id", "source_file", "line_no", "received_at", "raw_line", *fields, "is_malformed", "batch_id"
    )


def typed_from_staged(staged: DataFrame, feed: Feed) -> DataFrame:
    """Staging rows with ``raw_<field>`` text and typed ``<field>`` columns."""
    raw = staged.select(
        *[F.col(c) for c in staged.columns if c not in feed.fields],
        *[F.col(name).alias(f"raw_{name}") for name in feed.field_names],
    )
    return convert_fields(raw, feed.fields)


@dataclass(frozen=True)
class LoadStore:
    """The tables one load writes under ``folder``; targets start as the stored tables."""

    tables: SchoolTables
    folder: str

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def staging_path(self, feed: Feed) -> str:
        return f"{self.folder}/stg_{feed.name}"

    def errors_path(self, feed: Feed) -> str:
        return f"{self.folder}/err_{feed.name}"

    def added_path(self, feed: Feed) -> str:
        return f"{self.folder}/{feed.name}"

    def staging(self, feed: Feed) -> DataFrame:
        return read_parquet(self.spark, self.staging_path(feed), staged_schema(feed))

    def errors(self, feed: Feed) -> DataFrame:
        """The error rows; a row without a line only says that its delivery has no errors."""
        return read_parquet(self.spark, self.errors_path(feed), ERROR_SCHEMA).where("line_id is not null")

    def added(self, feed: Feed) -> DataFrame:
        schema = TARGET_SCHEMAS[feed.name]
        return read_parquet(self.spark, self.added_path(feed), schema).select(*schema.names)

    def target(self, feed: Feed) -> DataFrame:
        """The stored table plus every row appended by loads in this folder."""
        return self.tables[feed.target_table].unionByName(self.added(feed))


def open_store(spark: SparkSession, root: str, folder: str | None = None, job: str = "load") -> LoadStore:
    """The tables of one load; dictionaries that were loaded into ``folder`` take the place of those in ``root``."""
    return LoadStore(SchoolTables(spark, root, folder), folder or new_run_dir(spark, job))


# ---------------------------------------------------------------- settling lines


def settle(
    checked: DataFrame,
    feed: Feed,
    target: DataFrame,
    group: Sequence[str] = ("batch_id",),
    order: Order | None = BATCH_ORDER,
) -> DataFrame:
    """Checked lines with ``is_survivor``, ``status`` and ``all_errors``.

    Within each delivery (``group``) one error-free line survives per key.  Across
    deliveries the first survivor of a key by ``order`` is inserted unless
    ``target`` already holds the key; every other survivor is existing.  Pass
    ``order=None`` when the lines hold one delivery only.  ``all_errors`` is
    ``errors`` plus DUPLICATE_KEY for non-surviving lines.
    """
    checked = slim(checked, feed)
    valid = no_errors(checked)
    carry = ["line_id", *order_cols(order or [])]
    survivors = pick_survivors(valid, [*group, *feed.key], feed.survivor_order, carry)
    firsts = survivors if order is None else pick_survivors(survivors, list(feed.key), order, ["line_id"])
    new = match.insert_if_absent(firsts, target, feed.key).select("line_id", F.lit(True).alias("_new"))
    # survivors and the new among them meet first (both small), then one join on
    # the unique line id brings the verdict to every line
    verdicts = left_lookup(survivors.select("line_id", F.lit(True).alias("is_survivor")), new, ["line_id"])
    out = left_lookup(checked, verdicts, ["line_id"])
    ok = F.size("errors") == 0
    survivor = F.coalesce(F.col("is_survivor"), F.lit(False))
    status = (
        F.when(~ok | ~survivor, F.lit("rejected"))
        .when(F.col("_new").isNotNull(), F.lit("inserted"))
        .otherwise(F.lit("existing"))
    )
    all_errors = F.when(ok & ~survivor, F.array(error("DUPLICATE_KEY", None))).otherwise(F.col("errors"))
    return (
        out.withColumn("is_survivor", ok & survivor)
        .withColumn("status", status)
        .withColumn("all_errors", all_errors)
        .drop("_new")
    )


def slim(checked: DataFrame, feed: Feed) -> DataFrame:
    """Checked lines reduced to lineage, typed fields and errors."""
    return checked.select(*[c for c in [*LINE_COLUMNS, *feed.field_names, "errors"] if c in checked.columns])


def order_cols(order: Order) -> list[str]:
    return [c for c, _ in order if c != "line_id"]


def status_counts(settled: DataFrame, feed: Feed, by: Sequence[str] = ()) -> DataFrame:
    """``staged, rejected, existing, inserted`` per ``by`` for one feed."""
    def n(status: str):
        return F.count(F.when(F.col("status") == status, F.lit(1)))

    return settled.groupBy(*by).agg(
        F.lit(feed.name).alias("feed"),
        F.count(F.lit(1)).alias("staged"),
        n("rejected").alias("rejected"),
        n("existing").alias("existing"),
        n("inserted").alias("inserted"),
    )


def target_rows(settled: DataFrame, feed: Feed) -> DataFrame:
    """The inserted lines as target rows, stamped with the load time."""
    schema = TARGET_SCHEMAS[feed.name]
    return settled.where(F.col("status") == "inserted").select(
        *feed.field_names, "batch_id", F.current_timestamp().alias("loaded_at")
    ).select(*schema.names)


# ---------------------------------------------------------------- one delivery


def stage(store: LoadStore, feed: Feed, batch_id: str) -> DataFrame:
    """Land one delivery's lines in the feed's staging table, replacing earlier staging."""
    parsed = parse_lines(feed_lines(store.tables, feed, batch_id), feed)
    overwrite_partition(staged_rows(parsed, feed), store.staging_path(feed), "batch_id", batch_id)
    return store.staging(feed).where(F.col("batch_id") == F.lit(batch_id))


def _finish_feed(store: LoadStore, feed: Feed, checked: DataFrame, batch_id: str) -> dict:
    """Settle the delivery's lines, write its errors, fix its counts, then append its new rows.

    Checked and settled lines each have several readers, so both are written to the shared folder: lines are validated once, and
    a lost executor costs no finished step.
    """
    work = new_run_dir(store.spark, "delivery")
    checked = materialize(slim(checked, feed), "checked", work)
    settled = materialize(settle(checked, feed, relevant_target(store, feed, checked), order=None), "settled", work)
    overwrite_partition(error_table_rows(settled), store.errors_path(feed), "batch_id", batch_id)
    counts = status_counts(settled, feed).first().asDict()
    append_table(target_rows(settled, feed), store.added_path(feed), TARGET_PARTITIONS[feed.name])
    return counts


def relevant_target(store: LoadStore, feed: Feed, checked: DataFrame) -> DataFrame:
    """The part of the target a delivery's keys can meet.

    Valid grade rows carry only school years of the year dictionary, so the set
    of years in a delivery is small and bounded; restricting the grade target to
    them prunes its ``school_year`` partitions, and the existence check no longer
    grows with years of history the delivery does not touch.
    """
    target = store.target(feed)
    if "school_year" not in feed.key:
        return target
    years = [r[0] for r in no_errors(checked).select("school_year").distinct().collect()]
    return target.where(F.col("school_year").isin(years))


def load_students(store: LoadStore, batch_id: str) -> dict:
    """Stage, validate, log and append one delivery's pupils; returns its counts."""
    staged = stage(store, STUDENTS, batch_id)
    checked = validate_students(typed_from_staged(staged, STUDENTS), store.tables["class_dict"])
    return _finish_feed(store, STUDENTS, checked, batch_id)


def load_grades(store: LoadStore, batch_id: str) -> dict:
    """Stage, validate, log and append one delivery's grades; returns its counts.

    A grade's pupil is known when the pupil target holds it, read after this
    delivery's pupils were appended.
    """
    staged = stage(store, GRADES, batch_id)

    def parents(df: DataFrame) -> DataFrame:
        pupils = store.target(STUDENTS).select("student_id")
        return flag_in(df, pupils, ["student_id"], "parent_known", F.col("line_id"), hot=hot_pupils(df))

    tables = store.tables
    checked = validate_grades(typed_from_staged(staged, GRADES), tables["year_dict"], tables["subject_dict"], parents)
    return _finish_feed(store, GRADES, checked, batch_id)


COUNTS_SCHEMA = T.StructType(
    [T.StructField("feed", T.StringType())] + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
)


def load_delivery(store: LoadStore, batch_id: str, stop_after_students: bool = False) -> DataFrame:
    """Load one delivery: pupils first, then grades.  Returns one count row per feed.

    Rerunning the same delivery is safe: staging and error partitions are
    replaced, and keys appended by the earlier run now count as existing.
    """
    rows = [load_students(store, batch_id)]
    if not stop_after_students:
        rows.append(load_grades(store, batch_id))
    data = [(r["feed"], *[int(r[c]) for c in COUNT_COLUMNS]) for r in rows]
    return store.spark.createDataFrame(data, COUNTS_SCHEMA)


# ---------------------------------------------------------------- all deliveries


def known_pupils(checked_students: DataFrame, stored: DataFrame, order_col: str = "batch_id") -> DataFrame:
    """Per pupil id: ``is_stored`` and ``first_seen`` (earliest valid delivery)."""
    seen = no_errors(checked_students).groupBy("student_id").agg(F.min(order_col).alias("first_seen"))
    stored_ids = stored.select("student_id").distinct().withColumn("is_stored", F.lit(True))
    return seen.join(stored_ids, "student_id", "full")


def since_parents(known: DataFrame, order: Column) -> ParentCheck:
    """A pupil is known when stored or first validly delivered at or before ``order``."""

    def check(df: DataFrame) -> DataFrame:
        df = left_lookup(df, known, ["student_id"], F.col("line_id"), hot=hot_pupils(df))
        now = F.coalesce(F.col("is_stored"), F.lit(False)) | F.coalesce(F.col("first_seen") <= order, F.lit(False))
        return df.withColumn("parent_known", now).drop("is_stored", "first_seen")

    return check


def with_target_keys(checked: DataFrame, feed: Feed, target: DataFrame) -> DataFrame:
    """Checked lines and the keys of ``target`` (``is_target``), so that both can be moved and put in order together."""
    columns = [c for c in [*LINE_COLUMNS, *feed.field_names, "is_malformed", "errors"] if c != "received_at"]
    keys = target.select(
        *feed.key, F.lit(False).alias("is_malformed"), F.array().cast(ERRORS).alias("errors"), F.lit(True).alias("is_target")
    )
    return checked.select(*columns, F.lit(False).alias("is_target")).unionByName(keys, allowMissingColumns=True)


def settle_in_order(rows: DataFrame, feed: Feed) -> DataFrame:
    """The lines among ``rows`` (``with_target_keys``) with the columns that ``settle`` adds, for deliveries applied in batch_id order.

    ``rows`` have been moved by ``AT``, so that error-free rows of a key are in one task.  There they are sorted once: what the target holds
    comes first, then each delivery's lines, the survivor first.  Only rejected lines keep their raw text.
    """
    ok = F.size("errors") == 0
    # Lines with errors don't compete, so each is alone, however many have the same key.
    rows = rows.withColumn("_alone", F.when(~ok, F.col("line_id")))
    order = [F.desc("is_target"), F.asc("batch_id"), *[F.desc(c) if d == "desc" else F.asc(c) for c, d in feed.survivor_order]]
    in_order = Window.partitionBy(AT, *feed.key, "_alone").orderBy(*order)
    same_delivery = ~F.lag("is_target").over(in_order) & F.lag("batch_id").over(in_order).eqNullSafe(F.col("batch_id"))
    settled = (
        rows.withColumn("_first", F.row_number().over(in_order) == 1)
        .withColumn("is_survivor", ok & ~F.coalesce(same_delivery, F.lit(False)))
        .where(~F.col("is_target"))
    )
    status = F.when(~F.col("is_survivor"), "rejected").when(F.col("_first"), "inserted").otherwise("existing")
    repeated = ok & ~F.col("is_survivor")
    return (
        settled.withColumn("status", status)
        .withColumn("all_errors", F.when(repeated, F.array(error("DUPLICATE_KEY", None))).otherwise(F.col("errors")))
        .withColumn("raw_line", F.when(F.col("status") == "rejected", F.col("raw_line")))
        .drop("_first", "_alone", "is_target", "is_malformed", "parent_known", AT)
    )


def settle_all(store: LoadStore) -> tuple[DataFrame, DataFrame]:
    """Settled pupil and grade lines of every delivery, applied in batch_id order; only rejected ones have their raw text.

    Lines move once, to their pupil: there grades learn whether the pupil is known, and lines of one key are put in order.
    """
    tables = store.tables
    work = new_run_dir(store.spark, "settle")
    pupils = validate_students(typed_lines(parse_lines(feed_lines(tables, STUDENTS), STUDENTS), STUDENTS), tables["class_dict"])
    pupils = with_target_keys(pupils, STUDENTS, store.target(STUDENTS))
    pupil_tasks = tasks_for(tables["student_lines"], store.target(STUDENTS))
    pupils = dealt(pupils, "student_id", ["student_id"], F.col("line_id"), pupil_tasks)
    pupils = materialize(settle_in_order(pupils, STUDENTS), "settled_students", work)
    count = tasks_for(tables["grade_lines"], store.target(GRADES))
    # Dealt by number here too: ids compress so well that tasks of a given size would hold very many.
    known = known_pupils(pupils.repartition(pupil_tasks, "student_id"), store.target(STUDENTS))
    known = dealt_copies(known, "student_id", count)

    def parents(df: DataFrame) -> DataFrame:
        rows = dealt(with_target_keys(df, GRADES, store.target(GRADES)), "student_id", GRADES.key[1:], F.col("line_id"), count)
        # A task's pupils are few beside its lines, so these are sorted only once, to settle them.
        rows = rows.join(known.hint("shuffle_hash"), [AT, "student_id"], "left")
        now = F.coalesce(F.col("is_stored"), F.lit(False)) | F.coalesce(F.col("first_seen") <= F.col("batch_id"), F.lit(False))
        return rows.withColumn("parent_known", F.col("is_target") | now).drop("is_stored", "first_seen")

    grades = typed_lines(parse_lines(feed_lines(tables, GRADES), GRADES), GRADES)
    grades = validate_grades(grades, tables["year_dict"], tables["subject_dict"], parents)
    return pupils, materialize(settle_in_order(grades, GRADES), "settled_grades", work)


def load_every_delivery(store: LoadStore) -> DataFrame:
    """Apply every delivery in batch_id order; write errors and append to the targets; return counts.

    What earlier loads into the same folder appended stays and counts as stored.  Error rows are replaced for
    the deliveries of this run only.
    """
    pupils, grades = settle_all(store)
    write_settled(store, pupils, grades)
    counts = status_counts(pupils, STUDENTS, ["batch_id"]).unionByName(status_counts(grades, GRADES, ["batch_id"]))
    tables = store.tables
    batches = (
        tables["student_lines"].select("batch_id").unionByName(tables["grade_lines"].select("batch_id")).distinct()
    )
    every = batches.select("batch_id", F.explode(F.array(F.lit("students"), F.lit("grades"))).alias("feed"))
    out = every.join(counts, ["batch_id", "feed"], "left")
    return out.select("batch_id", "feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def write_settled(store: LoadStore, pupils: DataFrame, grades: DataFrame) -> None:
    """Replace the error rows of the deliveries in settled lines, and append the new rows to the targets."""
    for feed, settled in ((STUDENTS, pupils), (GRADES, grades)):
        replace_partitions(error_table_rows(settled), settled, store.errors_path(feed), ERROR_SCHEMA, "batch_id")
        append_table(target_rows(settled, feed), store.added_path(feed), TARGET_PARTITIONS[feed.name])


# ---------------------------------------------------------------- jobs


def first_batch(spark: SparkSession, root: str, table: str = "grade_lines") -> str:
    """The earliest delivery id of a feed (the default delivery of one-delivery jobs)."""
    return earliest_delivery(SchoolTables(spark, root), table)


def run_load(spark: SparkSession, root: str, batch_id: str | None = None, folder: str | None = None) -> DataFrame:
    """Load one delivery end to end and report staged, rejected, existing, inserted per feed."""
    store = open_store(spark, root, folder, "run_load")
    return load_delivery(store, batch_id or first_batch(spark, root))


def load_all_batches(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load every delivery in batch_id order; counts per delivery and feed."""
    return load_every_delivery(open_store(spark, root, folder, "load_all"))


def replay_batch(spark: SparkSession, root: str, batch_id: str | None = None, folder: str | None = None) -> DataFrame:
    """A load stopped between the pupil and grade appends, then rerun from the start."""
    store = open_store(spark, root, folder, "replay")
    batch_id = batch_id or first_batch(spark, root)
    load_delivery(store, batch_id, stop_after_students=True)
    return load_delivery(store, batch_id)


def stage_batch(spark: SparkSession, root: str, batch_id: str | None = None, folder: str | None = None) -> DataFrame:
    """One delivery's grade lines landed unvalidated in the grade staging table."""
    store = open_store(spark, root, folder, "stage")
    staged = stage(store, GRADES, batch_id or first_batch(spark, root))
    return staged.select("line_id", "batch_id", "source_file", "raw_line", *GRADES.field_names, "is_malformed")


def stage_student_batch(
    spark: SparkSession, root: str, batch_id: str | None = None, folder: str | None = None
) -> DataFrame:
    """One delivery's pupil lines landed unvalidated in the pupil staging table."""
    store = open_store(spark, root, folder, "stage")
    staged = stage(store, STUDENTS, batch_id or first_batch(spark, root, "student_lines"))
    return staged.select("line_id", "batch_id", "source_file", "raw_line", *STUDENTS.field_names, "is_malformed")


def load_student_target(
    spark: SparkSession, root: str, batch_id: str | None = None, folder: str | None = None
) -> DataFrame:
    """The pupil target after one delivery's new pupils are appended."""
    store = open_store(spark, root, folder, "load_students")
    load_students(store, batch_id or first_batch(spark, root, "student_lines"))
    return store.target(STUDENTS).select(*STUDENTS.field_names, "batch_id")


def load_target(spark: SparkSession, root: str, batch_id: str | None = None, folder: str | None = None) -> DataFrame:
    """The grade target after one delivery is loaded (its pupils first)."""
    store = open_store(spark, root, folder, "load_grades")
    load_delivery(store, batch_id or first_batch(spark, root))
    return store.target(GRADES).select(*GRADES.field_names, "batch_id")


# ---------------------------------------------------------------- reference SQL



def status_sql(first_order: str | None) -> str:
    """CTEs ``s_status`` and ``g_status``: every checked line with its load status.

    With ``first_order`` the first survivor of a key in that order is the one that
    can insert it; without, every survivor can (one delivery at a time).
    """

    def one(p: str, key: str, target: str) -> str:
        first = f"row_number() OVER (PARTITION BY {key} ORDER BY {first_order}) = 1" if first_order else "TRUE"
        match_key = " AND ".join(f"x.{k} = c.{k}" for k in key.split(", "))
        return f"""{p}_first AS (SELECT line_id, {first} AS is_first FROM {p}_marked WHERE is_survivor),
{p}_status AS (
  SELECT c.*, CASE WHEN len(c.errors) > 0 OR NOT coalesce(m.is_survivor, FALSE) THEN 'rejected'
                   WHEN f.is_first AND NOT EXISTS (SELECT 1 FROM {target} x WHERE {match_key}) THEN 'inserted'
                   ELSE 'existing' END AS status
  FROM {p}_checked c LEFT JOIN {p}_marked m ON m.line_id = c.line_id
  LEFT JOIN {p}_first f ON f.line_id = c.line_id)"""

    return (
        one("s", "student_id", "stored_students")
        + ",\n"
        + one("g", "student_id, school_year, subject_code", "stored_grades")
    )


def _counts_sql(feed: str, p: str, where: str) -> str:
    return f"""SELECT '{feed}' AS feed, count(*) AS staged,
       count(*) FILTER (WHERE status = 'rejected') AS rejected,
       count(*) FILTER (WHERE status = 'existing') AS existing,
       count(*) FILTER (WHERE status = 'inserted') AS inserted
FROM {p}_status WHERE {where}"""


ONE_DELIVERY_CTES = f"WITH {checked_lines_sql()},\n{status_sql(None)}"
FIRST_GRADE_BATCH = "batch_id = (SELECT min(batch_id) FROM grade_lines)"
FIRST_PUPIL_BATCH = "batch_id = (SELECT min(batch_id) FROM student_lines)"
ALL_DELIVERIES_CTES = f"WITH {checked_lines_sql(parent=SQL_PARENT_BY_BATCH_ORDER)},\n{status_sql('batch_id, line_id')}"

RUN_LOAD_SQL = f"""{ONE_DELIVERY_CTES}
{_counts_sql('students', 's', FIRST_GRADE_BATCH)}
UNION ALL
{_counts_sql('grades', 'g', FIRST_GRADE_BATCH)}"""

REPLAY_BATCH_SQL = f"""SELECT feed, staged, rejected,
       CASE WHEN feed = 'students' THEN existing + inserted ELSE existing END AS existing,
       CASE WHEN feed = 'students' THEN 0 ELSE inserted END AS inserted
FROM ({RUN_LOAD_SQL})"""

LOAD_ALL_BATCHES_SQL = f"""{ALL_DELIVERIES_CTES},
counts AS (
  SELECT batch_id, 'students' AS feed, count(*) AS staged,
         count(*) FILTER (WHERE status = 'rejected') AS rejected,
         count(*) FILTER (WHERE status = 'existing') AS existing,
         count(*) FILTER (WHERE status = 'inserted') AS inserted
  FROM s_status GROUP BY batch_id
  UNION ALL
  SELECT batch_id, 'grades', count(*), count(*) FILTER (WHERE status = 'rejected'),
         count(*) FILTER (WHERE status = 'existing'), count(*) FILTER (WHERE status = 'inserted')
  FROM g_status GROUP BY batch_id),
batches AS (SELECT DISTINCT batch_id FROM (SELECT batch_id FROM student_lines UNION ALL SELECT batch_id FROM grade_lines))
SELECT b.batch_id, f.feed, coalesce(c.staged, 0) AS staged, coalesce(c.rejected, 0) AS rejected,
       coalesce(c.existing, 0) AS existing, coalesce(c.inserted, 0) AS inserted
FROM batches b CROSS JOIN (VALUES ('students'), ('grades')) AS f(feed)
LEFT JOIN counts c ON c.batch_id = b.batch_id AND c.feed = f.feed"""

STAGE_BATCH_SQL = f"""{ONE_DELIVERY_CTES}
SELECT line_id, batch_id, source_file, raw_line, raw_student_id AS student_id, raw_school_year AS school_year,
       raw_subject_code AS subject_code, raw_grade AS grade, raw_graded_on AS graded_on, is_malformed
FROM g_raw WHERE {FIRST_GRADE_BATCH}"""

STAGE_STUDENT_BATCH_SQL = f"""{ONE_DELIVERY_CTES}
SELECT line_id, batch_id, source_file, raw_line, raw_student_id AS student_id, raw_full_name AS full_name,
       raw_class_code AS class_code, raw_birth_date AS birth_date, is_malformed
FROM s_raw WHERE {FIRST_PUPIL_BATCH}"""

LOAD_STUDENT_TARGET_SQL = f"""{ONE_DELIVERY_CTES}
SELECT student_id, full_name, class_code, birth_date, batch_id FROM stored_students
UNION ALL
SELECT student_id, full_name, class_code, birth_date, batch_id FROM s_status
WHERE status = 'inserted' AND {FIRST_PUPIL_BATCH}"""

LOAD_TARGET_SQL = f"""{ONE_DELIVERY_CTES}
SELECT student_id, school_year, subject_code, grade, graded_on, batch_id FROM stored_grades
UNION ALL
SELECT student_id, school_year, subject_code, grade, graded_on, batch_id FROM g_status
WHERE status = 'inserted' AND {FIRST_GRADE_BATCH}"""
