"""Certificates around the day they are printed: the grades of that day, final certificates of leavers, and a check of written documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.match import lookup_dictionary
from recordflow.operators.render import json_document
from recordflow.plans.feeds import ALL_CHECKED_LINES_SQL, GRADES, STUDENTS
from recordflow.plans.history import class_runs
from recordflow.plans.load import open_store, settle_all, write_settled
from recordflow.plans.validation import grades_apart_from_pupils, pupils_of_all_deliveries
from recordflow.sources.tables import SchoolTables

# The day of the year on which certificates are printed (month, day).
PRINTED = (6, 30)
LAST_LEVEL = "8"


def grades_on_certificate_day(spark: SparkSession, root: str, printed: tuple[int, int] = PRINTED) -> DataFrame:
    """The grade each pupil had in each subject when certificates were printed, and the final one.

    Stored grades and valid lines of all deliveries count by the day they were given on, so it makes no difference when a file arrived or how
    often.  The latest grade up to the day is the printed one, and the latest of all is final; of several on one day the best counts.
    ``printed`` is a month and day of the year in which the school year ends.
    """
    tables = SchoolTables(spark, root)
    month, day = printed
    printed_on = F.date_add(F.make_date(F.year("ends_on"), F.lit(month), F.lit(1)), day - 1).alias("printed_on")
    years = tables["year_dict"].select("school_year", printed_on)
    key = [*GRADES.key, "printed_on"]

    def latest(given: DataFrame) -> DataFrame:
        grade = F.struct("graded_on", "grade")
        return given.join(years, "school_year").groupBy(*key).agg(
            F.max(F.when(F.col("graded_on") <= F.col("printed_on"), grade)).alias("then"), F.max(grade).alias("final")
        )

    # Pupils are looked up once a grade's lines have become one row, so an id on very many lines is no burden.
    delivered = latest(grades_apart_from_pupils(tables)).join(pupils_of_all_deliveries(tables), "student_id", "left_semi")
    found = latest(tables["stored_grades"]).union(delivered).groupBy(*key).agg(F.max("then").alias("then"), F.max("final").alias("final"))
    return found.where("then is not null").select(
        *GRADES.key, "printed_on", "then.grade", "then.graded_on", F.col("final.grade").alias("final_grade")
    )


def leaving_certificates(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load every delivery, and return the final certificate of each pupil who is in the last class, as JSON.

    It has the pupil's last grade in every subject, also in those that ended in earlier years.  The class is that of the pupil's
    latest delivery; the stored pupil may have an older one.  Leavers without grades get no certificate.
    """
    store = open_store(spark, root, folder, "leaving")
    pupils, grades = settle_all(store)
    write_settled(store, pupils, grades)
    tables = store.tables
    current = class_runs(pupils.where("is_survivor")).where("is_current")
    leavers = current.where(F.substr(F.split("class_code", "-")[1], F.lit(1), F.lit(1)) == LAST_LEVEL).select("student_id", "class_code")

    target = store.target(GRADES).join(leavers.select("student_id"), "student_id", "left_semi")
    last = target.groupBy("student_id", "subject_code").agg(F.max(F.struct("school_year", "grade")).alias("last"))
    last = lookup_dictionary(last.select("student_id", "subject_code", "last.*"), tables["subject_dict"], "subject_code", "subject_code", "subject_name", "_subject")
    last = lookup_dictionary(last, tables["grade_scale"], "grade", "grade", "grade_label", "_grade")
    entry = F.struct(F.col("subject_name").alias("subject"), "grade", "school_year", F.col("grade_label").alias("label"))
    in_order = F.transform(
        F.sort_array(F.collect_list(entry)),
        lambda x: F.struct(*(x[c].alias(c) for c in ("subject", "school_year", "grade", "label"))),
    )
    nested = last.groupBy("student_id").agg(in_order.alias("grades"))

    who = store.target(STUDENTS).select("student_id", "full_name", "birth_date")
    docs = nested.join(leavers, "student_id").join(who, "student_id")
    docs = lookup_dictionary(docs, tables["class_dict"], "class_code", "class_code", "class_name", "_class")
    return docs.select("student_id", json_document(["student_id", "full_name", "class_name", "birth_date", "grades"]).alias("document"))


def _fields(document: str) -> tuple:
    """A document's school year and pupil, and its top-level fields as JSON in which the order of keys is settled."""
    read = F.try_parse_json(document)
    fields = F.try_variant_get(read, "$", "map<string,variant>")
    return (
        F.try_variant_get(read, "$.school_year", "string").alias("school_year"),
        F.try_variant_get(read, "$.student_id", "bigint").alias("student_id"),
        F.transform_values(fields, lambda _, v: F.to_json(v)).alias("fields"),
    )


def document_findings(written: DataFrame, expected: DataFrame) -> DataFrame:
    """What is wrong with ``written`` documents (``value``), compared with the ``expected`` ones (``document``).

    A line that isn't a JSON object with a school year and a pupil is unreadable.  For each pupil and year a document is unexpected, or
    missing, or repeated, and different once for each top-level ``field`` that is absent, surplus or unequal in any of its copies.  The order of
    keys and spaces don't matter.
    """
    key = ["school_year", "student_id"]
    read = written.select(*_fields("value"))
    readable = F.col("school_year").isNotNull() & F.col("student_id").isNotNull() & F.col("fields").isNotNull()
    as_list = lambda name: F.array_sort(F.map_entries(name))
    found = read.where(readable).groupBy(*key, as_list("fields").alias("fields")).agg(F.count("*").alias("n"))
    wanted = expected.select(*_fields("document")).select(*key, F.col("fields").alias("wanted"))
    both = found.withColumn("fields", F.map_from_entries("fields")).join(wanted, key, "full")

    names = F.array_union(F.map_keys("fields"), F.map_keys("wanted"))
    unequal = F.filter(names, lambda k: ~F.element_at("fields", k).eqNullSafe(F.element_at("wanted", k)))
    of_pupil = both.groupBy(*key).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.max(F.col("wanted").isNotNull()).alias("is_expected"),
        F.array_distinct(F.flatten(F.collect_list(unequal))).alias("unequal"),
    )
    problem = lambda name, field=None: F.struct(F.lit(name).alias("problem"), (F.lit(None).cast("string") if field is None else field).alias("field"))
    problems = (
        F.when(~F.col("is_expected"), F.array(problem("unexpected")))
        .when(F.col("n") == 0, F.array(problem("missing")))
        .otherwise(F.concat(
            F.when(F.col("n") > 1, F.array(problem("repeated"))).otherwise(F.array().cast("array<struct<problem:string,field:string>>")),
            F.transform("unequal", lambda f: problem("different", f)),
        ))
    )
    unreadable = read.where(~readable).select(
        F.lit(None).cast("string").alias("school_year"), F.lit(None).cast("bigint").alias("student_id"),
        F.lit("unreadable").alias("problem"), F.lit(None).cast("string").alias("field"),
    )
    return of_pupil.select(*key, F.inline(problems)).union(unreadable)


GRADES_ON_CERTIFICATE_DAY_SQL = f"""WITH {ALL_CHECKED_LINES_SQL},
given AS (
  SELECT student_id, school_year, subject_code, grade, graded_on FROM stored_grades
  UNION ALL SELECT student_id, school_year, subject_code, grade, graded_on FROM g_checked WHERE len(errors) = 0),
dated AS (SELECT given.*, make_date(year(ends_on), {PRINTED[0]}, {PRINTED[1]}) AS printed_on FROM given JOIN year_dict USING (school_year)),
finals AS (SELECT DISTINCT ON (student_id, school_year, subject_code) * FROM dated
           ORDER BY student_id, school_year, subject_code, graded_on DESC, grade DESC),
printed AS (SELECT DISTINCT ON (student_id, school_year, subject_code) * FROM dated WHERE graded_on <= printed_on
            ORDER BY student_id, school_year, subject_code, graded_on DESC, grade DESC)
SELECT p.student_id, p.school_year, p.subject_code, p.printed_on, p.grade, p.graded_on, f.grade AS final_grade
FROM printed p JOIN finals f USING (student_id, school_year, subject_code)"""
