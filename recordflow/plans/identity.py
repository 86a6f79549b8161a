"""Who a record belongs to: mistyped pupil ids, and pupils stored under several ids.

Neither job compares all pairs.  Two texts that differ by one character become equal when one character is left out of either or both, so
each text is listed with every character left out once, and texts that meet there are neighbours.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.operators.components import connected_components
from recordflow.plans.feeds import ALL_CHECKED_LINES_SQL, GRADES, no_errors, parse_lines, typed_lines
from recordflow.plans.validation import checked_students, every_grade_line
from recordflow.sinks.tables import materialize
from recordflow.sources.tables import SchoolTables

# The pupil that schools' exports use for grades they can't match.
CATCH_ALL = 999_999_999_999


def shortened(text: Column) -> Column:
    """``text`` whole (``cut`` 0) and with each of its characters ``left`` out once, as a list of ``form``, ``cut`` and ``left``."""
    form = lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1))
    return F.transform(
        F.sequence(F.lit(0), F.char_length(text)),
        lambda at: F.struct(
            F.when(at == 0, text).otherwise(form(at)).alias("form"),
            at.alias("cut"),
            F.when(at > 0, F.substr(text, at, F.lit(1))).otherwise("").alias("left"),
        ),
    )


def one_slip_apart(ids: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of an ``id`` and an ``other`` with one digit changed, missing or extra, or two neighbouring ones swapped."""
    one = ids.select("id", F.inline(shortened(F.col("id").cast("string"))))
    two = others.select("other", F.inline(shortened(F.col("other").cast("string")))).toDF("other", "form", "cut2", "left2")
    swapped = (F.abs(F.col("cut") - F.col("cut2")) == 1) & (F.col("left") == F.col("left2"))
    # With a digit missing, one id is whole; otherwise both lack a digit, in the same place or in each other's.
    slip = F.when((F.col("cut") == 0) | (F.col("cut2") == 0), F.col("cut") != F.col("cut2")).otherwise((F.col("cut") == F.col("cut2")) | swapped)
    return one.join(two, "form").where(slip & (F.col("id") != F.col("other"))).select("id", "other").distinct()


def suggest_pupil_ids(spark: SparkSession, root: str) -> DataFrame:
    """For unknown pupil ids in grade lines, the known ids that one typing slip would turn into them.

    An id is known if the pupil is stored or any delivery has a valid line for it.  ``n_lines`` counts the grade lines with the unknown
    id, and ``n_same_school`` those that were sent by a school of the suggested pupil, which makes a suggestion likely.
    The catch-all pupil is never suggested.
    """
    tables = SchoolTables(spark, root)
    school = F.substring_index("batch_id", "-", -1).alias("school")
    valid = no_errors(checked_students(tables)).select("student_id", school)
    known = materialize(valid.union(tables["stored_students"].select("student_id", school)).distinct(), "known_pupils")
    lines = typed_lines(parse_lines(every_grade_line(tables), GRADES), GRADES).where(~F.col("is_malformed") & F.col("student_id").isNotNull())
    # Lines are counted first, so a frequent id is one row per school from here on.
    counts = lines.groupBy("student_id", school).agg(F.count("*").alias("n"))
    unknown = materialize(counts.join(known.select("student_id").distinct(), "student_id", "left_anti"), "unknown_pupils")

    others = known.where(F.col("student_id") != CATCH_ALL).select(F.col("student_id").alias("other")).distinct()
    pairs = one_slip_apart(unknown.select(F.col("student_id").alias("id")).distinct(), others)
    sent = unknown.toDF("id", "school", "n")
    schools = known.toDF("other", "school").withColumn("same", F.lit(True))
    return (
        pairs.join(sent, "id").join(schools, ["other", "school"], "left")
        .groupBy("id", "other")
        .agg(F.sum("n").alias("n_lines"), F.sum(F.when(F.col("same"), F.col("n")).otherwise(0)).alias("n_same_school"))
        .withColumnsRenamed({"id": "unknown_id", "other": "suggested_id"})
    )


@F.pandas_udf(T.StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Canonical decomposition, which Spark has no function for: an accented letter becomes the letter and its marks."""
    return text.str.normalize("NFD")


def plain_name(name: Column) -> Column:
    """``name`` without case, white space and accents; ł counts as l."""
    folded = F.lower(F.upper(decomposed(name)))
    return F.translate(F.regexp_replace(folded, r"[\p{M}\s\p{Z}]", ""), "ł", "l")


def linked_records(students: DataFrame) -> DataFrame:
    """``student_id`` and ``pupil_id`` of each record whose pupil has others: the same birth date, and a name that differs by one character at most.

    Records that a chain of such matches joins belong to one pupil, who is named by the lowest id.  Records without a birth date or name match none.
    Records that share a shortened name are linked to one of them and not to each other, so the work is in proportion to the records.
    """
    named = students.select("student_id", "birth_date", plain_name(F.col("full_name")).alias("name")).where("birth_date is not null and name is not null")
    named = materialize(named, "plain_names")
    names = named.groupBy("birth_date", "name").agg(F.min("student_id").alias("id"))
    forms = names.select("birth_date", "id", F.inline(shortened(F.col("name"))))
    # A whole name meets all that are longer by one character; others meet where they lack the same character.
    whole = F.max(F.when(F.col("cut") == 0, F.col("id"))).over(Window.partitionBy("birth_date", "form"))
    alike = F.min("id").over(Window.partitionBy("birth_date", "form", "cut"))
    links = forms.select("id", whole.alias("whole"), alike.alias("alike"))
    links = links.select("id", F.explode(F.array("whole", "alike")).alias("to")).where("id <> to")
    same = named.join(names, ["birth_date", "name"]).select(F.col("student_id").alias("id"), F.col("id").alias("to")).where("student_id <> to")
    return connected_components(links.union(same)).toDF("student_id", "pupil_id")


SUGGEST_PUPIL_IDS_SQL = f"""WITH {ALL_CHECKED_LINES_SQL},
known AS (
  SELECT student_id, split_part(batch_id, '-', 2) AS school FROM stored_students
  UNION SELECT student_id, split_part(batch_id, '-', 2) FROM s_checked WHERE len(errors) = 0),
sent AS (
  SELECT student_id, split_part(batch_id, '-', 2) AS school FROM g_typed WHERE NOT is_malformed AND student_id IS NOT NULL),
unknown AS (SELECT * FROM sent WHERE student_id NOT IN (SELECT student_id FROM known)),
pairs AS (
  SELECT u.student_id AS unknown_id, k.student_id AS suggested_id
  FROM (SELECT DISTINCT student_id FROM unknown) u JOIN (SELECT DISTINCT student_id FROM known) k
    ON damerau_levenshtein(CAST(u.student_id AS VARCHAR), CAST(k.student_id AS VARCHAR)) = 1
  WHERE k.student_id <> {CATCH_ALL})
SELECT unknown_id, suggested_id, count(*) AS n_lines,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM known k WHERE k.student_id = suggested_id AND k.school = u.school)) AS n_same_school
FROM pairs JOIN unknown u ON u.student_id = unknown_id GROUP BY unknown_id, suggested_id"""
