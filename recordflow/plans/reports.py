"""Reports for the people who review loads, fix deliveries and keep dictionaries.

Every report is an aggregation or a join over the checked lines or the stored
tables: counts and first/last times are combined map-side before the shuffle, so
a code or pupil id that occurs on millions of lines costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.joins import flag_in, left_lookup
from recordflow.operators import match
from recordflow.plans.feeds import CHECKED_LINES_SQL as _CHECKED
from recordflow.plans.feeds import GRADE_MAX, GRADE_MIN, GRADES, STUDENTS, no_errors
from recordflow.plans.validation import (
    LOG_ERRORS_SQL,
    checked_both,
    checked_grades,
    checked_students,
    error_table_rows,
    surviving,
    with_duplicates,
)
from recordflow.session import new_run_dir
from recordflow.sinks.tables import overwrite_table, read_parquet
from recordflow.sources.tables import SchoolTables

# Which dictionary each coded column is checked against.
CODE_DICTIONARIES = {"class_code": "class", "school_year": "school_year", "subject_code": "subject"}


def _marked_both(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Checked lines of both feeds with DUPLICATE_KEY added per delivery (``all_errors``)."""
    pupils, grades = checked_both(SchoolTables(spark, root), folder=folder)
    return with_duplicates(pupils, STUDENTS), with_duplicates(grades, GRADES)


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Validation failures counted per feed, delivery, error code and column."""
    folder = new_run_dir(spark, "error_summary")
    pupils, grades = _marked_both(spark, root, folder)
    rows = error_table_rows(pupils).withColumn("feed", F.lit("students")).unionByName(
        error_table_rows(grades).withColumn("feed", F.lit("grades"))
    )
    return rows.groupBy("feed", "batch_id", "error_code", "column_name").agg(
        F.count(F.lit(1)).alias("n_errors"), F.countDistinct("line_id").alias("n_lines")
    )


def rejected_line_report(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every rejected line with its raw text and sorted distinct error codes.

    Written as a quarantine table partitioned by delivery, then read back.
    """
    folder = folder or new_run_dir(spark, "quarantine")
    pupils, grades = _marked_both(spark, root, f"{folder}/_work")
    out = []
    for feed, marked_lines in (("students", pupils), ("grades", grades)):
        rows = marked_lines.where(F.size("all_errors") > 0).select(
            F.lit(feed).alias("feed"),
            "line_id",
            "source_file",
            "line_no",
            "received_at",
            "raw_line",
            F.array_sort(F.array_distinct(F.transform("all_errors", lambda e: e["error_code"]))).alias("error_codes"),
            "batch_id",
        )
        out.append(rows)
    path = f"{folder}/quarantine"
    rows = out[0].unionByName(out[1])
    overwrite_table(rows, path, ["batch_id"])
    back = read_parquet(spark, path, rows.schema)
    return back.select(
        "feed", "line_id", "batch_id", "source_file", "line_no", "received_at", "raw_line", "error_codes"
    )


def unknown_code_report(spark: SparkSession, root: str) -> DataFrame:
    """Codes no dictionary knows: how often, in how many deliveries, first seen when."""
    tables = SchoolTables(spark, root)
    pupils = checked_students(tables)
    grades = checked_grades(tables, pupils=pupils)

    def unknown(checked: DataFrame, columns: list[str]) -> DataFrame:
        """A row for each unknown code of a feed, from one pass over its lines."""
        named = lambda value: F.coalesce(*[F.when(F.col("column_name") == c, value(c)) for c in columns])
        failed = checked.select("batch_id", "received_at", *columns, F.inline("errors"))
        return failed.where(F.col("error_code") == "UNKNOWN_CODE").select(
            named(lambda c: F.lit(CODE_DICTIONARIES[c])).alias("dictionary"), named(F.col).alias("code"), "batch_id", "received_at"
        )

    rows = unknown(pupils, ["class_code"]).unionByName(unknown(grades, ["school_year", "subject_code"]))
    return rows.groupBy("dictionary", "code").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("batch_id").alias("n_batches"),
        F.min("received_at").alias("first_received"),
    )


def orphan_grade_report(spark: SparkSession, root: str) -> DataFrame:
    """Pupil ids that grade lines name but nobody stored or validly delivered with them."""
    grades = checked_grades(SchoolTables(spark, root))
    hit = F.exists("errors", lambda e: e["error_code"] == "UNKNOWN_PARENT")
    return (
        grades.where(hit)
        .groupBy("student_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("batch_id").alias("n_batches"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )


def changed_student_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Surviving pupil lines skipped as existing although their values differ from the stored pupil."""
    tables = SchoolTables(spark, root)
    kept = surviving(checked_students(tables), STUDENTS, ["line_id", "full_name", "class_code", "birth_date"])
    stored = tables["stored_students"].select(
        "student_id",
        *[F.col(c).alias(f"stored_{c}") for c in ("full_name", "class_code", "birth_date")],
    )
    both = left_lookup(kept, stored, ["student_id"], F.col("line_id"))
    both = both.where(F.col("stored_full_name").isNotNull() | F.col("stored_birth_date").isNotNull())
    changed = F.filter(
        F.array(
            *[
                F.when(~F.col(c).eqNullSafe(F.col(f"stored_{c}")), F.lit(c))
                for c in ("full_name", "class_code", "birth_date")
            ]
        ),
        lambda x: x.isNotNull(),
    )
    out = both.select("line_id", "batch_id", "student_id", changed.alias("changed"))
    return out.where(F.size("changed") > 0)


def changed_grade_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Surviving grade rows skipped as existing although grade or date differ from the stored grade."""
    tables = SchoolTables(spark, root)
    kept = surviving(checked_grades(tables), GRADES, ["line_id", "grade", "graded_on"])
    stored = match.stored_keys(tables["stored_grades"], GRADES.key, ["grade", "graded_on"]).select(
        *GRADES.key, F.col("grade").alias("stored_grade"), F.col("graded_on").alias("stored_graded_on")
    )
    both = kept.join(stored, list(GRADES.key), "inner")
    differs = (F.col("grade") != F.col("stored_grade")) | (F.col("graded_on") != F.col("stored_graded_on"))
    return both.where(differs).select(
        "line_id",
        "batch_id",
        "student_id",
        "school_year",
        "subject_code",
        F.col("grade").alias("new_grade"),
        "stored_grade",
        F.col("graded_on").alias("new_graded_on"),
        "stored_graded_on",
    )


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Grade keys delivered more than once in one delivery, and which line won."""
    valid = no_errors(checked_grades(SchoolTables(spark, root)))
    best = F.min(F.struct(-F.unix_date("graded_on"), -F.col("grade"), F.col("line_id"), F.col("grade").alias("g")))
    groups = valid.groupBy("batch_id", *GRADES.key).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("grade").alias("n_distinct_grades"),
        best.alias("_best"),
    )
    return groups.where(F.col("n_lines") >= 2).select(
        "batch_id",
        *GRADES.key,
        "n_lines",
        "n_distinct_grades",
        F.col("_best.line_id").alias("survivor_line_id"),
        F.col("_best.g").alias("survivor_grade"),
    )


def target_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """One row per violation of the stored targets' rules; clean targets give none."""
    tables = SchoolTables(spark, root)
    students, grades = tables["stored_students"], tables["stored_grades"]
    grade_key = F.concat_ws("|", F.col("student_id").cast("string"), "school_year", "subject_code")
    pupil_key = F.col("student_id").cast("string")

    def violations(df: DataFrame, table: str, key: Column, checks: list[tuple[Column, str, str | None]]) -> DataFrame:
        """A row for each failed check of ``checks`` (condition, name, column) and row of ``df``."""
        failed = F.array(*[
            F.when(wrong, F.struct(F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name")))
            for wrong, check, column in checks
        ])
        return df.select(
            F.lit(table).alias("table_name"), key.alias("row_key"), F.inline(F.filter(failed, lambda x: x.isNotNull()))
        )

    repeated = [(F.col("count") > 1, "duplicate_key", None)]
    out_of_range = ~F.coalesce(F.col("grade").between(GRADE_MIN, GRADE_MAX), F.lit(False))
    checked_pupils = flag_in(students, tables["class_dict"].select("class_code"), ["class_code"], "_class")
    checked = flag_in(grades, students.select("student_id"), ["student_id"], "_pupil", F.col("grade"))
    checked = flag_in(checked, tables["subject_dict"].select("subject_code"), ["subject_code"], "_subject")
    checked = flag_in(checked, tables["year_dict"].select("school_year"), ["school_year"], "_year")
    out = (
        violations(students.groupBy("student_id").count(), "stored_students", pupil_key, repeated)
        .unionByName(violations(checked_pupils, "stored_students", pupil_key, [(~F.col("_class"), "unknown_code", "class_code")]))
        .unionByName(violations(grades.groupBy(*GRADES.key).count(), "stored_grades", grade_key, repeated))
        .unionByName(violations(checked, "stored_grades", grade_key, [
            (~F.col("_pupil"), "unknown_parent", "student_id"),
            (~F.col("_subject"), "unknown_code", "subject_code"),
            (~F.col("_year"), "unknown_code", "school_year"),
            (out_of_range, "out_of_range", "grade"),
        ]))
        .select("table_name", "check_name", "column_name", "row_key")
    )
    return out.distinct()


# ---------------------------------------------------------------- reference SQL


ERROR_SUMMARY_SQL = f"""SELECT feed, batch_id, error_code, column_name,
       count(*) AS n_errors, count(DISTINCT line_id) AS n_lines
FROM ({LOG_ERRORS_SQL}) GROUP BY feed, batch_id, error_code, column_name"""

REJECTED_LINE_REPORT_SQL = f"""WITH e AS (
  SELECT feed, line_id, list_sort(list_distinct(list(error_code))) AS error_codes
  FROM ({LOG_ERRORS_SQL}) GROUP BY feed, line_id),
l AS (SELECT 'students' AS feed, * FROM student_lines UNION ALL SELECT 'grades', * FROM grade_lines)
SELECT e.feed, e.line_id, l.batch_id, l.source_file, l.line_no, l.received_at, l.raw_line, e.error_codes
FROM e JOIN l ON l.feed = e.feed AND l.line_id = e.line_id"""

UNKNOWN_CODE_REPORT_SQL = f"""WITH {_CHECKED},
u AS (
  SELECT 'class' AS dictionary, class_code AS code, batch_id, received_at
  FROM s_checked WHERE list_contains(errors, {{'error_code': 'UNKNOWN_CODE', 'column_name': 'class_code'}})
  UNION ALL
  SELECT 'school_year', school_year, batch_id, received_at
  FROM g_checked WHERE list_contains(errors, {{'error_code': 'UNKNOWN_CODE', 'column_name': 'school_year'}})
  UNION ALL
  SELECT 'subject', subject_code, batch_id, received_at
  FROM g_checked WHERE list_contains(errors, {{'error_code': 'UNKNOWN_CODE', 'column_name': 'subject_code'}}))
SELECT dictionary, code, count(*) AS n_lines, count(DISTINCT batch_id) AS n_batches,
       min(received_at) AS first_received
FROM u GROUP BY dictionary, code"""

ORPHAN_GRADE_REPORT_SQL = f"""WITH {_CHECKED}
SELECT student_id, count(*) AS n_lines, count(DISTINCT batch_id) AS n_batches,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM g_checked
WHERE list_contains(errors, {{'error_code': 'UNKNOWN_PARENT', 'column_name': 'student_id'}})
GROUP BY student_id"""

CHANGED_STUDENT_CONFLICTS_SQL = f"""WITH {_CHECKED},
c AS (
  SELECT m.line_id, m.batch_id, m.student_id,
         list_filter([CASE WHEN m.full_name IS DISTINCT FROM s.full_name THEN 'full_name' END,
                      CASE WHEN m.class_code IS DISTINCT FROM s.class_code THEN 'class_code' END,
                      CASE WHEN m.birth_date IS DISTINCT FROM s.birth_date THEN 'birth_date' END],
                     lambda x: x IS NOT NULL) AS changed
  FROM s_marked m JOIN stored_students s ON s.student_id = m.student_id
  WHERE m.is_survivor)
SELECT * FROM c WHERE len(changed) > 0"""

CHANGED_GRADE_CONFLICTS_SQL = f"""WITH {_CHECKED},
s AS (SELECT student_id, school_year, subject_code, min(grade) AS grade, min(graded_on) AS graded_on
      FROM stored_grades GROUP BY student_id, school_year, subject_code)
SELECT m.line_id, m.batch_id, m.student_id, m.school_year, m.subject_code,
       m.grade AS new_grade, s.grade AS stored_grade, m.graded_on AS new_graded_on, s.graded_on AS stored_graded_on
FROM g_marked m JOIN s ON s.student_id = m.student_id AND s.school_year = m.school_year
                      AND s.subject_code = m.subject_code
WHERE m.is_survivor AND (m.grade <> s.grade OR m.graded_on <> s.graded_on)"""

DUPLICATE_KEY_REPORT_SQL = f"""WITH {_CHECKED}
SELECT batch_id, student_id, school_year, subject_code, count(*) AS n_lines,
       count(DISTINCT grade) AS n_distinct_grades,
       any_value(line_id) FILTER (WHERE is_survivor) AS survivor_line_id,
       any_value(grade) FILTER (WHERE is_survivor) AS survivor_grade
FROM g_marked GROUP BY batch_id, student_id, school_year, subject_code HAVING count(*) >= 2"""

TARGET_INTEGRITY_CHECK_SQL = """WITH gk AS (
  SELECT *, CAST(student_id AS VARCHAR) || '|' || school_year || '|' || subject_code AS row_key FROM stored_grades)
SELECT DISTINCT * FROM (
  SELECT 'stored_students' AS table_name, 'duplicate_key' AS check_name, NULL::VARCHAR AS column_name,
         CAST(student_id AS VARCHAR) AS row_key
  FROM stored_students GROUP BY student_id HAVING count(*) > 1
  UNION ALL
  SELECT 'stored_grades', 'duplicate_key', NULL, row_key FROM gk GROUP BY row_key HAVING count(*) > 1
  UNION ALL
  SELECT 'stored_grades', 'unknown_parent', 'student_id', row_key FROM gk
  WHERE NOT EXISTS (SELECT 1 FROM stored_students s WHERE s.student_id = gk.student_id)
  UNION ALL
  SELECT 'stored_students', 'unknown_code', 'class_code', CAST(student_id AS VARCHAR) FROM stored_students s
  WHERE NOT EXISTS (SELECT 1 FROM class_dict d WHERE d.class_code = s.class_code)
  UNION ALL
  SELECT 'stored_grades', 'unknown_code', 'subject_code', row_key FROM gk
  WHERE NOT EXISTS (SELECT 1 FROM subject_dict d WHERE d.subject_code = gk.subject_code)
  UNION ALL
  SELECT 'stored_grades', 'unknown_code', 'school_year', row_key FROM gk
  WHERE NOT EXISTS (SELECT 1 FROM year_dict d WHERE d.school_year = gk.school_year)
  UNION ALL
  SELECT 'stored_grades', 'out_of_range', 'grade', row_key FROM gk WHERE NOT coalesce(grade BETWEEN 1 AND 6, FALSE))"""
