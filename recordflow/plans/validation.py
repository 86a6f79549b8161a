"""Validate both feeds over any set of deliveries.

The builders here (``checked_students``, ``checked_grades``, ``marked``,
``surviving``, ``with_duplicates``, ``error_table_rows``) are shared by the
validation jobs, the loads and the reports.  The job functions at the bottom take ``(spark, root)``,
read the tables under ``root`` and return one DataFrame each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions.joins import AT, dealt, dealt_copies, flag_in, tasks_for
from recordflow.operators import dedupe as dd
from recordflow.operators import match
from recordflow.operators.validate import ERRORS, error
from recordflow.plans.feeds import CHECKED_LINES_SQL as _CHECKED
from recordflow.plans.feeds import (
    GRADES,
    STUDENTS,
    Feed,
    ParentCheck,
    earliest_delivery,
    feed_lines,
    hot_pupils,
    no_errors,
    parse_lines,
    typed_lines,
    validate_grades,
    validate_students,

)
from recordflow.sinks.tables import ERROR_SCHEMA, materialize, overwrite_table, read_parquet
from recordflow.session import new_run_dir
from recordflow.sources.tables import LINES, SchoolTables

DELIVERY = ("batch_id",)

ERROR_COLUMNS = ["feed", "line_id", "batch_id", "source_file", "raw_line", "error_code", "column_name"]


# ---------------------------------------------------------------- builders


def checked_students(tables: SchoolTables, batch_id: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Non-blank pupil lines, parsed, typed and checked (``errors``)."""
    src = lines if lines is not None else feed_lines(tables, STUDENTS, batch_id)
    typed = typed_lines(parse_lines(src, STUDENTS), STUDENTS)
    return validate_students(typed, tables["class_dict"])


def same_delivery_parents(
    stored_students: DataFrame, pupils: DataFrame, group: Sequence[str] = DELIVERY
) -> ParentCheck:
    """A grade's pupil is known when stored or validly delivered in the same delivery."""

    def check(df: DataFrame) -> DataFrame:
        hot = hot_pupils(df)
        stored = stored_students.select("student_id")
        df = flag_in(df, stored, ["student_id"], "_stored", F.col("line_id"), hot=hot)
        # Lines without a pupil id are spread by their delivery here, and lines stay with their delivery's pupil for later steps.
        delivered = no_errors(pupils).select(*group, "student_id")
        df = flag_in(df, delivered, [*group, "student_id"], "_delivered")
        return df.withColumn("parent_known", F.col("_stored") | F.col("_delivered")).drop("_stored", "_delivered")

    return check


def parents_in_one_move(stored_students: DataFrame, pupils: DataFrame, tasks: int) -> ParentCheck:
    """``same_delivery_parents`` for all lines of many deliveries: they move once, together with the delivered pupils, and keep ``AT``."""

    def check(df: DataFrame) -> DataFrame:
        lines = df.select(*LINES.names, *GRADES.field_names, "is_malformed", "errors", F.lit(False).alias("is_pupil"))
        sent = no_errors(pupils).select(
            *DELIVERY, "student_id", F.lit(False).alias("is_malformed"), F.array().cast(ERRORS).alias("errors"), F.lit(True).alias("is_pupil")
        )
        rows = dealt(lines.unionByName(sent, allowMissingColumns=True), "student_id", DELIVERY, F.col("line_id"), tasks)
        stored = stored_students.select("student_id").distinct().withColumn("is_stored", F.lit(True))
        rows = rows.join(dealt_copies(stored, "student_id", tasks).hint("shuffle_hash"), [AT, "student_id"], "left")
        delivered = F.col("batch_id").isNotNull() & F.max("is_pupil").over(Window.partitionBy(AT, "student_id", *DELIVERY))
        known = rows.withColumn("parent_known", F.coalesce(F.col("is_stored"), F.lit(False)) | delivered)
        return known.where(~F.col("is_pupil")).drop("is_stored", "is_pupil")

    return check


def checked_grades(
    tables: SchoolTables,
    batch_id: str | None = None,
    pupils: DataFrame | None = None,
    parents: ParentCheck | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Non-blank grade lines, parsed, typed and checked (``errors``).

    By default a pupil is known when stored or validly delivered in the same
    delivery (``pupils`` are the checked pupil lines of those deliveries).
    """
    src = lines if lines is not None else feed_lines(tables, GRADES, batch_id)
    typed = typed_lines(parse_lines(src, GRADES), GRADES)
    if parents is None:
        if pupils is None:
            pupils = checked_students(tables, batch_id)
        parents = same_delivery_parents(tables["stored_students"], pupils)
    return validate_grades(typed, tables["year_dict"], tables["subject_dict"], parents)


def every_grade_line(tables: SchoolTables) -> DataFrame:
    """The lines of both kinds of grade files: those of the school year's end and those of its middle."""
    return tables["grade_lines"].unionByName(tables["semester_grade_lines"])


def grades_apart_from_pupils(tables: SchoolTables) -> DataFrame:
    """Lines of both kinds of grade files that have no error of their own; whether their pupil is known isn't checked."""
    return no_errors(
        checked_grades(tables, parents=lambda df: df.withColumn("parent_known", F.lit(True)), lines=every_grade_line(tables))
    )


def pupils_of_all_deliveries(tables: SchoolTables) -> DataFrame:
    """Ids of pupils that are stored or on a valid pupil line of any delivery; ids may repeat."""
    return tables["stored_students"].select("student_id").union(no_errors(checked_students(tables)).select("student_id"))


def marked(checked: DataFrame, feed: Feed, group: Sequence[str] = DELIVERY) -> DataFrame:
    """Error-free lines with ``is_survivor``: one survivor per delivery and key."""
    return dd.dedupe_batch(no_errors(checked), [*group, *feed.key], feed.survivor_order, "line_id")


def surviving(checked: DataFrame, feed: Feed, carry: Sequence[str], group: Sequence[str] = DELIVERY) -> DataFrame:
    """The surviving line of each delivery and key, with ``carry`` columns."""
    keys = [*group, *feed.key]
    carry = [c for c in carry if c not in keys]
    return dd.pick_survivors(no_errors(checked), keys, feed.survivor_order, carry)


def with_duplicates(checked: DataFrame, feed: Feed, group: Sequence[str] = DELIVERY) -> DataFrame:
    """Checked lines with ``is_survivor`` and ``all_errors`` (``errors`` plus DUPLICATE_KEY).

    A key's lines of one delivery meet in one task, where the pupil lookup has already brought grade lines.
    """
    ok = F.size("errors") == 0
    moved = [c for c in (AT,) if c in checked.columns]
    out = dd.mark_survivors(checked, [*moved, *group, *feed.key], feed.survivor_order, "line_id", ok, "is_survivor")
    repeated = F.array(error("DUPLICATE_KEY", None))
    return out.withColumn("all_errors", F.when(ok & ~F.col("is_survivor"), repeated).otherwise(F.col("errors")))


def error_table_rows(marked_lines: DataFrame) -> DataFrame:
    """One row per line and failed rule (the error table's columns), from ``all_errors``."""
    return marked_lines.where(F.size("all_errors") > 0).select(
        "line_id", "source_file", "line_no", "raw_line", F.inline("all_errors"), "batch_id"
    )


def checked_both(tables: SchoolTables, batch_id: str | None = None, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Checked pupil and grade lines; the pupils, which the grades' check reads too, are written once and read back."""
    columns = [*LINES.names, *STUDENTS.field_names, "errors"]
    pupils = materialize(checked_students(tables, batch_id).select(*columns), "checked_students", folder)
    tasks = tasks_for(feed_lines(tables, GRADES, batch_id))
    return pupils, checked_grades(tables, batch_id, parents=parents_in_one_move(tables["stored_students"], pupils, tasks))


# ---------------------------------------------------------------- jobs


def read_text_records(spark: SparkSession, root: str, feed: str = "grades") -> DataFrame:
    """Parse one feed's lines into fields, flagging lines with the wrong field count."""
    f = STUDENTS if feed == "students" else GRADES
    parsed = parse_lines(feed_lines(SchoolTables(spark, root), f), f)
    return parsed.select("line_id", "batch_id", "source_file", "line_no", "received_at", "fields", "is_malformed")


def _converted(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    typed = typed_lines(parse_lines(feed_lines(SchoolTables(spark, root), feed), feed), feed)
    return typed.where(~F.col("is_malformed")).select("line_id", *feed.field_names)


def convert_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed values of well-formed grade lines; NULL where a value does not convert."""
    return _converted(spark, root, GRADES)


def convert_student_fields(spark: SparkSession, root: str) -> DataFrame:
    """Typed values of well-formed pupil lines; NULL where a value does not convert."""
    return _converted(spark, root, STUDENTS)


def validate_student_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every pupil line with the list of its errors (empty when valid)."""
    return checked_students(SchoolTables(spark, root)).select("line_id", "batch_id", "errors")


def validate_grade_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every grade line with the list of its errors (empty when valid)."""
    return checked_grades(SchoolTables(spark, root)).select("line_id", "batch_id", "errors")


def lookup_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Each well-formed grade line's subject code resolved to its name, or flagged unknown."""
    tables = SchoolTables(spark, root)
    typed = typed_lines(parse_lines(feed_lines(tables, GRADES), GRADES), GRADES).where(~F.col("is_malformed"))
    out = match.lookup_dictionary(
        typed, tables["subject_dict"], "subject_code", "subject_code", "subject_name", "is_known", F.col("line_id")
    )
    return out.select("line_id", "subject_code", "subject_name", "is_known")


def dedupe_student_batch(spark: SparkSession, root: str) -> DataFrame:
    """Valid pupil lines with is_survivor: one survivor per delivery and pupil id."""
    checked = materialize(checked_students(SchoolTables(spark, root)).drop("fields"), "checked_students")
    marks = marked(checked, STUDENTS)
    return marks.select("line_id", "batch_id", "student_id", "full_name", "class_code", "birth_date", "is_survivor")


def dedupe_batch(spark: SparkSession, root: str) -> DataFrame:
    """Valid grade lines with is_survivor: one survivor per delivery and grade key."""
    checked = materialize(checked_grades(SchoolTables(spark, root)).drop("fields"), "checked_grades")
    marks = marked(checked, GRADES)
    return marks.select("line_id", "batch_id", "student_id", "school_year", "subject_code", "is_survivor")


SPLIT_VALID_COLUMNS = ["line_id", "batch_id", "student_id", "school_year", "subject_code", "grade", "graded_on"]


def split_valid(spark: SparkSession, root: str) -> DataFrame:
    """Grade rows that pass validation and survive de-duplication, typed."""
    kept = surviving(checked_grades(SchoolTables(spark, root)), GRADES, SPLIT_VALID_COLUMNS)
    return kept.select(*SPLIT_VALID_COLUMNS)


def check_exists(spark: SparkSession, root: str) -> DataFrame:
    """Surviving valid grade rows flagged when their key is already stored."""
    tables = SchoolTables(spark, root)
    kept = split_valid(spark, root)
    out = match.check_exists(
        kept, tables["stored_grades"], GRADES.key, "already_stored", [("grade", "stored_grade")], F.col("line_id")
    )
    return out.select(
        "line_id", "batch_id", "student_id", "school_year", "subject_code", "already_stored", "stored_grade"
    )


def insert_if_absent(spark: SparkSession, root: str, batch_id: str | None = None) -> DataFrame:
    """One delivery's valid surviving grade rows whose key is not yet stored."""
    tables = SchoolTables(spark, root)
    batch_id = batch_id or earliest_delivery(tables)
    kept = surviving(checked_grades(tables, batch_id), GRADES, SPLIT_VALID_COLUMNS)
    new = match.insert_if_absent(kept, tables["stored_grades"], GRADES.key)
    return new.select("line_id", "student_id", "school_year", "subject_code", "grade", "graded_on")


def log_errors(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every validation failure of both feeds, one row per line and failed rule.

    The rows are written as one error table per feed, partitioned by delivery, and
    read back.  The whole table is replaced, so a rerun never duplicates errors.
    """
    tables = SchoolTables(spark, root)
    folder = folder or new_run_dir(spark, "log_errors")
    pupils, grades = checked_both(tables, folder=f"{folder}/_work")
    out = []
    for feed, checked in ((STUDENTS, pupils), (GRADES, grades)):
        rows = error_table_rows(with_duplicates(checked, feed))
        path = f"{folder}/err_{feed.name}"
        overwrite_table(rows, path, ["batch_id"])
        out.append(read_parquet(spark, path, ERROR_SCHEMA).select(F.lit(feed.name).alias("feed"), "*"))
    return out[0].unionByName(out[1]).select(*ERROR_COLUMNS)


# ---------------------------------------------------------------- reference SQL


READ_TEXT_RECORDS_SQL = f"""WITH {_CHECKED}
SELECT line_id, batch_id, source_file, line_no, received_at, fields, is_malformed FROM g_raw"""

CONVERT_FIELDS_SQL = f"""WITH {_CHECKED}
SELECT line_id, student_id, school_year, subject_code, grade, graded_on FROM g_typed WHERE NOT is_malformed"""

CONVERT_STUDENT_FIELDS_SQL = f"""WITH {_CHECKED}
SELECT line_id, student_id, full_name, class_code, birth_date FROM s_typed WHERE NOT is_malformed"""

VALIDATE_STUDENT_LINES_SQL = f"""WITH {_CHECKED}
SELECT line_id, batch_id, errors FROM s_checked"""

VALIDATE_GRADE_LINES_SQL = f"""WITH {_CHECKED}
SELECT line_id, batch_id, errors FROM g_checked"""

LOOKUP_DICTIONARY_SQL = f"""WITH {_CHECKED}
SELECT g.line_id, g.subject_code, d.subject_name, d.subject_code IS NOT NULL AS is_known
FROM g_typed g LEFT JOIN subject_dict d ON d.subject_code = g.subject_code
WHERE NOT g.is_malformed"""

DEDUPE_STUDENT_BATCH_SQL = f"""WITH {_CHECKED}
SELECT line_id, batch_id, student_id, full_name, class_code, birth_date, is_survivor FROM s_marked"""

DEDUPE_BATCH_SQL = f"""WITH {_CHECKED}
SELECT line_id, batch_id, student_id, school_year, subject_code, is_survivor FROM g_marked"""

SPLIT_VALID_SQL = f"""WITH {_CHECKED}
SELECT line_id, batch_id, student_id, school_year, subject_code, grade, graded_on
FROM g_marked WHERE is_survivor"""

CHECK_EXISTS_SQL = f"""WITH {_CHECKED},
stored AS (SELECT student_id, school_year, subject_code, min(grade) AS grade
           FROM stored_grades GROUP BY student_id, school_year, subject_code)
SELECT g.line_id, g.batch_id, g.student_id, g.school_year, g.subject_code,
       s.student_id IS NOT NULL AS already_stored, s.grade AS stored_grade
FROM g_marked g LEFT JOIN stored s
  ON s.student_id = g.student_id AND s.school_year = g.school_year AND s.subject_code = g.subject_code
WHERE g.is_survivor"""

INSERT_IF_ABSENT_SQL = f"""WITH {_CHECKED}
SELECT line_id, student_id, school_year, subject_code, grade, graded_on
FROM g_marked g
WHERE is_survivor AND batch_id = (SELECT min(batch_id) FROM grade_lines)
  AND NOT EXISTS (SELECT 1 FROM stored_grades s WHERE s.student_id = g.student_id
                  AND s.school_year = g.school_year AND s.subject_code = g.subject_code)"""

LOG_ERRORS_SQL = f"""WITH {_CHECKED}
SELECT 'students' AS feed, line_id, batch_id, source_file, raw_line, e.error_code, e.column_name
FROM (SELECT *, unnest(errors) AS e FROM s_checked)
UNION ALL
SELECT 'grades', line_id, batch_id, source_file, raw_line, e.error_code, e.column_name
FROM (SELECT *, unnest(errors) AS e FROM g_checked)
UNION ALL
SELECT 'students', line_id, batch_id, source_file, raw_line, 'DUPLICATE_KEY', NULL FROM s_marked WHERE NOT is_survivor
UNION ALL
SELECT 'grades', line_id, batch_id, source_file, raw_line, 'DUPLICATE_KEY', NULL FROM g_marked WHERE NOT is_survivor"""
