"""Certificate documents: one JSON document per pupil and school year.

Plan, in the order that keeps shuffles small:

1. restrict grades to the year (the filter reaches the Parquet scan; a target
   written partitioned by ``school_year`` is pruned to one directory);
2. add subject names and grade labels from the small dictionaries;
3. nest each pupil's grades into a sorted list (one shuffle, by pupil and year);
4. join the pupil's attributes and class name, then render compact JSON.

Nesting before joining keeps pupil attributes out of the aggregation shuffle and
never produces a list for a pupil without grades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.joins import left_lookup
from recordflow.operators import match
from recordflow.operators.nest import nest_children
from recordflow.operators.render import json_document
from recordflow.session import new_run_dir
from recordflow.sources.tables import SchoolTables

# The school year used when a job is run without one.
DEFAULT_YEAR = "2018/2019"

DOCUMENT_FIELDS = ["school_year", "student_id", "full_name", "class_name", "birth_date", "grades"]


def filter_school_year_df(grades: DataFrame, school_year: str) -> DataFrame:
    """Grades of exactly ``school_year`` (case and spacing matter)."""
    return grades.where(F.col("school_year") == F.lit(school_year))


def certificate_documents(
    students: DataFrame,
    grades: DataFrame,
    class_dict: DataFrame,
    subject_dict: DataFrame,
    grade_scale: DataFrame,
) -> DataFrame:
    """``school_year, student_id, document`` for every pupil with a grade in ``grades``."""
    named = match.lookup_dictionary(
        grades.select("student_id", "school_year", "subject_code", "grade"),
        subject_dict, "subject_code", "subject_code", "subject_name", "_subject_known",
    )
    named = match.lookup_dictionary(named, grade_scale, "grade", "grade", "grade_label", "_grade_known")
    named = named.select(
        "student_id",
        "school_year",
        F.col("subject_name").alias("subject"),
        "grade",
        F.col("grade_label").alias("label"),
    )
    nested = nest_children(named, ["student_id", "school_year"], ["subject", "grade", "label"], "grades")
    pupils = students.select("student_id", "full_name", "class_code", "birth_date")
    docs = nested.join(pupils, "student_id", "inner")
    classes = class_dict.select("class_code", "class_name")
    docs = left_lookup(docs, classes, ["class_code"], F.col("student_id"))
    return docs.select("school_year", "student_id", json_document(DOCUMENT_FIELDS).alias("document"))


def _documents(tables: SchoolTables, students: DataFrame, grades: DataFrame) -> DataFrame:
    return certificate_documents(
        students, grades, tables["class_dict"], tables["subject_dict"], tables["grade_scale"]
    )


# ---------------------------------------------------------------- jobs


def school_year_documents(spark: SparkSession, root: str, school_year: str = DEFAULT_YEAR) -> DataFrame:
    """Each stored pupil's certificate document for one school year."""
    tables = SchoolTables(spark, root)
    grades = filter_school_year_df(tables["stored_grades"], school_year)
    return _documents(tables, tables["stored_students"], grades)


def all_year_documents(spark: SparkSession, root: str) -> DataFrame:
    """Certificate documents for every school year at once, one per pupil and year."""
    tables = SchoolTables(spark, root)
    return _documents(tables, tables["stored_students"], tables["stored_grades"])


def write_documents(
    spark: SparkSession, root: str, school_year: str = DEFAULT_YEAR, folder: str | None = None
) -> DataFrame:
    """Write one year's documents as JSON Lines files and read the lines back.

    Every task writes its own file, so the documents are written in parallel; the
    folder's earlier content is replaced.
    """
    folder = folder or f"{new_run_dir(spark, 'documents')}/certificates"
    docs = school_year_documents(spark, root, school_year)
    docs.select("document").write.mode("overwrite").option("encoding", "UTF-8").text(folder)
    return spark.read.text(folder).select(F.col("value").alias("document"))


def filter_school_year(spark: SparkSession, root: str, school_year: str = DEFAULT_YEAR) -> DataFrame:
    """Stored grades of one school year, all columns unchanged."""
    return filter_school_year_df(SchoolTables(spark, root)["stored_grades"], school_year)


def join_student_grades(spark: SparkSession, root: str) -> DataFrame:
    """Every stored grade beside its stored pupil's attributes."""
    tables = SchoolTables(spark, root)
    pupils = tables["stored_students"].select("student_id", "full_name", "class_code", "birth_date")
    grades = tables["stored_grades"].select("student_id", "school_year", "subject_code", "grade", "graded_on")
    out = match.join_student_grades(pupils, grades)
    return out.select(
        "student_id", "full_name", "class_code", "birth_date", "school_year", "subject_code", "grade", "graded_on"
    )


def nest_grades(spark: SparkSession, root: str) -> DataFrame:
    """Each pupil's stored grades of a school year as one sorted list."""
    grades = SchoolTables(spark, root)["stored_grades"]
    nested = nest_children(grades, ["student_id", "school_year"], ["subject_code", "grade", "graded_on"], "grades")
    return nested.withColumn("n_grades", F.size("grades"))


def render_students(spark: SparkSession, root: str, pretty: bool = False) -> DataFrame:
    """The stored pupils as JSON documents, compact or indented."""
    pupils = SchoolTables(spark, root)["stored_students"]
    doc = json_document(["student_id", "full_name", "class_code", "birth_date"], pretty)
    return pupils.select("student_id", doc.alias("document"))


def students_without_grades(spark: SparkSession, root: str, school_year: str = DEFAULT_YEAR) -> DataFrame:
    """Stored pupils who get no document for the year, and whether they have other years."""
    tables = SchoolTables(spark, root)
    pupils = tables["stored_students"].select("student_id", "full_name", "class_code")
    grades = tables["stored_grades"].select("student_id", "school_year")
    in_year = filter_school_year_df(grades, school_year).select("student_id")
    missing = pupils.join(in_year, "student_id", "left_anti")
    marks = grades.select("student_id").distinct().withColumn("has_other_years", F.lit(True))
    out = left_lookup(missing, marks, ["student_id"])
    return out.select(
        "student_id", "full_name", "class_code", F.coalesce("has_other_years", F.lit(False)).alias("has_other_years")
    )


# ---------------------------------------------------------------- reference SQL


def documents_sql(students: str, grades: str, year_filter: str) -> str:
    return f"""WITH g AS (
  SELECT sg.student_id, sg.school_year,
         list({{'subject': sd.subject_name, 'grade': sg.grade, 'label': gs.grade_label}}
              ORDER BY sd.subject_name, sg.grade, gs.grade_label) AS grades
  FROM {grades} sg
  LEFT JOIN subject_dict sd ON sd.subject_code = sg.subject_code
  LEFT JOIN grade_scale gs ON gs.grade = sg.grade
  WHERE {year_filter}
  GROUP BY sg.student_id, sg.school_year)
SELECT g.school_year, s.student_id,
       CAST(to_json({{'school_year': g.school_year, 'student_id': s.student_id, 'full_name': s.full_name,
                      'class_name': c.class_name, 'birth_date': s.birth_date, 'grades': g.grades}}) AS VARCHAR)
         AS document
FROM g JOIN {students} s ON s.student_id = g.student_id
LEFT JOIN class_dict c ON c.class_code = s.class_code"""


SCHOOL_YEAR_DOCUMENTS_SQL = documents_sql("stored_students", "stored_grades", f"sg.school_year = '{DEFAULT_YEAR}'")

ALL_YEAR_DOCUMENTS_SQL = documents_sql("stored_students", "stored_grades", "TRUE")

WRITE_DOCUMENTS_SQL = f"SELECT document FROM ({SCHOOL_YEAR_DOCUMENTS_SQL})"

FILTER_SCHOOL_YEAR_SQL = f"SELECT * FROM stored_grades WHERE school_year = '{DEFAULT_YEAR}'"

JOIN_STUDENT_GRADES_SQL = """SELECT s.student_id, s.full_name, s.class_code, s.birth_date,
       g.school_year, g.subject_code, g.grade, g.graded_on
FROM stored_grades g JOIN stored_students s ON s.student_id = g.student_id"""

NEST_GRADES_SQL = """SELECT student_id, school_year,
       list({'subject_code': subject_code, 'grade': grade, 'graded_on': graded_on}
            ORDER BY subject_code, grade, graded_on) AS grades,
       CAST(count(*) AS INTEGER) AS n_grades
FROM stored_grades GROUP BY student_id, school_year"""

RENDER_STUDENTS_SQL = """SELECT student_id,
       CAST(to_json({'student_id': student_id, 'full_name': full_name, 'class_code': class_code,
                     'birth_date': birth_date}) AS VARCHAR) AS document
FROM stored_students"""

STUDENTS_WITHOUT_GRADES_SQL = f"""SELECT s.student_id, s.full_name, s.class_code,
       EXISTS (SELECT 1 FROM stored_grades g WHERE g.student_id = s.student_id) AS has_other_years
FROM stored_students s
WHERE NOT EXISTS (SELECT 1 FROM stored_grades g
                  WHERE g.student_id = s.student_id AND g.school_year = '{DEFAULT_YEAR}')"""



# ---------------------------------------------------------------- averages

# Polish certificates mark an average of at least 4.75 (19/4) for honours.
HONOURS_NUMERATOR, HONOURS_DENOMINATOR = 19, 4


def certificate_averages(spark: SparkSession, root: str) -> DataFrame:
    """Each stored pupil's grade average per school year, as printed on certificates.

    ``reaches_honours`` compares the exact sum with the threshold in integers
    (``4 * sum >= 19 * count``), so no rounding can flip it.  Sums and counts
    are combined map-side, so a pupil with many grades costs one row per task.
    """
    tables = SchoolTables(spark, root)
    grades = tables["stored_grades"].select("student_id", "school_year", "grade")
    pupils = tables["stored_students"].select("student_id")
    sums = grades.groupBy("student_id", "school_year").agg(
        F.count(F.lit(1)).alias("n_grades"), F.sum("grade").cast("bigint").alias("grade_sum")
    )
    sums = sums.join(pupils, "student_id", "left_semi")
    return sums.select(
        "school_year",
        "student_id",
        "n_grades",
        "grade_sum",
        (F.col("grade_sum").cast("double") / F.col("n_grades")).alias("average"),
        (F.col("grade_sum") * HONOURS_DENOMINATOR >= F.col("n_grades") * HONOURS_NUMERATOR).alias("reaches_honours"),
    )


CERTIFICATE_AVERAGES_SQL = f"""SELECT g.school_year, g.student_id, count(*) AS n_grades, CAST(sum(g.grade) AS BIGINT) AS grade_sum,
       CAST(sum(g.grade) AS DOUBLE) / count(*) AS average,
       sum(g.grade) * {HONOURS_DENOMINATOR} >= count(*) * {HONOURS_NUMERATOR} AS reaches_honours
FROM stored_grades g
WHERE EXISTS (SELECT 1 FROM stored_students s WHERE s.student_id = g.student_id)
GROUP BY g.school_year, g.student_id"""
