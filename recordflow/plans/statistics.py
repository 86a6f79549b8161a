"""Statistics of stored grades for certificate runs, and a report of deliveries that came too late."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.plans.feeds import GRADES, STUDENTS, Feed, no_errors, parse_lines, typed_lines, validate_grades, validate_students
from recordflow.plans.load import since_parents
from recordflow.sinks.tables import materialize
from recordflow.sources.tables import SchoolTables

DELIVERY = ["batch_id", "source_file", "received_at"]


def class_subject_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean and distribution of stored grades per school year, class and subject.

    The class is the one stored for the pupil; grades of pupils who aren't stored have none and are left out.
    """
    tables = SchoolTables(spark, root)
    keys = ["school_year", "class_code", "subject_code"]
    # Grades are counted per pupil first, so that the pupil's class is looked up once for each of them.
    counted = tables["stored_grades"].groupBy("student_id", "school_year", "subject_code", "grade").agg(F.count("*").alias("n"))
    classes = tables["stored_students"].select("student_id", "class_code")
    by_grade = counted.join(classes, "student_id").groupBy(*keys, "grade").agg(F.sum("n").alias("n_grades"))
    return by_grade.groupBy(*keys).agg(
        F.sum("n_grades").alias("n"),
        (F.sum(F.col("grade") * F.col("n_grades")) / F.sum("n_grades")).alias("mean_grade"),
        F.sort_array(F.collect_list(F.struct("grade", "n_grades"))).alias("distribution"),
    ).select(*keys, F.col("n").alias("n_grades"), "mean_grade", "distribution")


CLASS_SUBJECT_STATISTICS_SQL = """
WITH g AS (
  SELECT school_year, class_code, subject_code, grade, count(*) AS n
  FROM stored_grades JOIN stored_students USING (student_id) GROUP BY ALL)
SELECT school_year, class_code, subject_code, CAST(sum(n) AS BIGINT) AS n_grades, sum(grade * n) / sum(n) AS mean_grade,
       list({'grade': grade, 'n_grades': n} ORDER BY grade) AS distribution
FROM g GROUP BY school_year, class_code, subject_code"""


def _late(deliveries: DataFrame) -> DataFrame:
    """Deliveries received after some delivery with the same school and a later date."""
    day, school = F.split("batch_id", "-")[0].cast("int"), F.substring_index("batch_id", "-", -1)
    later = Window.partitionBy("school").orderBy(F.col("before")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        deliveries.withColumns({"before": -day, "school": school})
        .withColumn("first_later", F.min("received_at").over(later))
        .where("received_at > first_later")
        .select("feed", *DELIVERY)
    )


def _stored_by_then(late: DataFrame, valid: DataFrame, target: DataFrame, feed: Feed) -> DataFrame:
    """Per late delivery: its distinct keys, and those that were stored or validly delivered before it arrived."""
    key = list(feed.key)
    own = valid.join(late.where(F.col("feed") == feed.name), DELIVERY, "left_semi").select(*DELIVERY, *key).distinct()
    since = (
        valid.select(*key, F.col("received_at").alias("since"))
        .unionByName(target.select(*key, F.col("loaded_at").alias("since")))
        .groupBy(*key).agg(F.min("since").alias("since"))
    )
    same: Column = reduce(lambda a, b: a & b, [own[k] == since[k] for k in key])
    return (
        own.join(since, same, "left").groupBy(*DELIVERY)
        .agg(F.count("*").alias("n_keys"), F.count_if(F.col("since") < F.col("received_at")).alias("n_stored"))
        .withColumn("feed", F.lit(feed.name))
    )


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that arrived after a later-dated one of the same school, with how many of their keys were stored by then.

    Grade files of both semesters count as one feed.  A key is stored by then if a target row was loaded, or a valid line of the
    same feed arrived, before the delivery did.
    """
    tables = SchoolTables(spark, root)
    pupils = validate_students(typed_lines(parse_lines(tables["student_lines"], STUDENTS), STUDENTS), tables["class_dict"])
    pupils = materialize(no_errors(pupils).select(*DELIVERY, "student_id"), "valid_pupils")
    first = pupils.groupBy("student_id").agg(F.min("received_at").alias("first_seen"))
    stored = tables["stored_students"].select("student_id").distinct().withColumn("is_stored", F.lit(True))
    every_grade_line = tables["grade_lines"].unionByName(tables["semester_grade_lines"])
    grades = validate_grades(
        typed_lines(parse_lines(every_grade_line, GRADES), GRADES), tables["year_dict"], tables["subject_dict"],
        since_parents(first.join(stored, "student_id", "full"), F.col("received_at")),
    )
    grades = materialize(no_errors(grades).select(*DELIVERY, *GRADES.key), "valid_grades")

    deliveries = [
        rows.select(F.lit(feed.name).alias("feed"), *DELIVERY).distinct()
        for feed, rows in ((STUDENTS, tables["student_lines"]), (GRADES, every_grade_line))
    ]
    late = materialize(_late(deliveries[0].unionByName(deliveries[1])), "late")
    counts = _stored_by_then(late, pupils, tables["stored_students"], STUDENTS).unionByName(
        _stored_by_then(late, grades, tables["stored_grades"], GRADES)
    )
    none = F.lit(0).cast("long")
    return late.join(counts, ["feed", *DELIVERY], "left").select(
        "feed", *DELIVERY, F.coalesce("n_keys", none).alias("n_keys"), F.coalesce("n_stored", none).alias("n_stored")
    )
