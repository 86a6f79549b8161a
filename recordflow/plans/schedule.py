"""Deliveries against what schools usually send: files that are still owed, and grades that differ from those of earlier years."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.plans.feeds import CHECKED_LINES_SQL, GRADE_MAX, GRADE_MIN, GRADES
from recordflow.plans.validation import checked_grades, surviving
from recordflow.sources.tables import SchoolTables

# Each feed's files, their table, and the day (month, day) by which they are due in the year in which the school year ends.
DUE = (("semester_grades", "semester_grade_lines", (3, 1)), ("students", "student_lines", (7, 1)), ("grades", "grade_lines", (7, 1)))

# Two samples of n and m grades from one school differ by more than this times sqrt((n + m) / (n * m)) in 1 % of cases.
SIGNIFICANT = 1.63


def delivery_day(batch_id: str = "batch_id") -> Column:
    return F.try_to_date(F.substring(batch_id, 1, 8), "yyyyMMdd")


def school_of(code: str, part: int) -> Column:
    """The school number that stands before (1) or after (-1) the dash in ``code``."""
    return F.expr(f"try_cast(substring_index({code}, '-', {part}) AS bigint)").alias("school_no")


def missing_deliveries(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The files that schools still owe at the end of ``day`` (UTC), by default the last day on which files were due.

    Each school owes one file of semester grades by 1 March, and one each of pupils and grades by 1 July, for every year of the year dictionary.  A file
    counts if its delivery date lies in that calendar year before the day it is due, and if it has arrived; a late one is missing until then.
    """
    tables = SchoolTables(spark, root)
    files = None
    for feed, table, _ in DUE:
        arrived = tables[table].groupBy("batch_id").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        arrived = arrived.select(F.lit(feed).alias("feed"), school_of("batch_id", -1), delivery_day().alias("delivered_on"), "first", "last")
        files = arrived if files is None else files.unionByName(arrived)
    seconds = lambda stamp: F.col(stamp).cast("long")

    # The year dictionary has a row for each school year, so the list of due days is short.
    years = tables["year_dict"].select("school_year", F.year("ends_on")).distinct().collect()
    due = [(name, feed, dt.date(year, *on)) for name, year in years for feed, _, on in DUE if year]
    if day is None:
        last = dt.datetime.fromtimestamp(files.agg(F.max(seconds("last"))).first()[0] or 0, dt.timezone.utc).date()
        day = max((on for _, _, on in due if on <= last), default=last)
    end = int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp()) + 86_400
    due = [
        F.struct(F.lit(name).alias("school_year"), F.lit(feed).alias("feed"), F.lit(on).alias("due_on"))
        for name, feed, on in due if on <= day
    ]
    none = F.array().cast("array<struct<school_year:string,feed:string,due_on:date>>")
    schools = tables["class_dict"].select(school_of("class_code", 1)).where("school_no is not null").distinct()
    owed = schools.select("school_no", F.inline(F.array(*due) if due else none))
    owed = owed.withColumn("year", F.year("due_on"))
    sent = files.where(seconds("first") < end).groupBy("school_no", "feed", F.year("delivered_on").alias("year")).agg(F.min("delivered_on").alias("earliest"))
    # The earliest delivery of a year is before the due day if any is.
    found = owed.join(sent, ["school_no", "feed", "year"], "left")
    return found.where("earliest is null or earliest >= due_on").select("school_no", "school_year", "feed", "due_on")


def unusual_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """How far each delivery's grades lie from all those that its school sent in the same month of earlier years.

    ``difference`` is the largest gap between the shares of grades up to each grade.  ``is_unusual`` is true where samples of one school would differ that
    much in 1 % of cases.  Only valid grades count, one for each pupil, year and subject of a delivery; deliveries without earlier ones are left out.
    """
    scale = range(GRADE_MIN, GRADE_MAX + 1)
    grades = surviving(checked_grades(SchoolTables(spark, root)), GRADES, ["grade"])
    own = grades.groupBy("batch_id").agg(*(F.count_if(F.col("grade") <= g).alias(f"own{g}") for g in scale))
    day = delivery_day()
    earlier = Window.partitionBy("school_no", "month").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    both = own.select("*", school_of("batch_id", -1), F.month(day).alias("month"), F.year(day).alias("year"))
    both = both.select("*", *(F.sum(f"own{g}").over(earlier).alias(f"earlier{g}") for g in scale))
    n, m = F.col(f"own{GRADE_MAX}"), F.col(f"earlier{GRADE_MAX}")
    gaps = [F.abs(F.col(f"own{g}") / n - F.col(f"earlier{g}") / m) for g in scale]
    both = both.where(m > 0).select("batch_id", n.alias("n_grades"), m.alias("n_earlier"), F.greatest(*gaps).alias("difference"))
    limit = SIGNIFICANT * F.sqrt((F.col("n_grades") + F.col("n_earlier")) / (F.col("n_grades").cast("double") * F.col("n_earlier")))
    return both.withColumn("is_unusual", F.col("difference") > limit)


UNUSUAL_DELIVERIES_SQL = f"""WITH {CHECKED_LINES_SQL},
valid AS (SELECT batch_id, grade, split_part(batch_id, '-', 2) AS school, substring(batch_id, 5, 2) AS month, substring(batch_id, 1, 4) AS year
          FROM g_marked WHERE is_survivor),
deliveries AS (SELECT DISTINCT batch_id, school, month, year FROM valid),
counts AS (
  SELECT d.batch_id, s.g, (SELECT count(*) FROM valid v WHERE v.batch_id = d.batch_id AND v.grade <= s.g) AS own,
         (SELECT count(*) FROM valid v WHERE v.school = d.school AND v.month = d.month AND v.year < d.year AND v.grade <= s.g) AS earlier
  FROM deliveries d CROSS JOIN range({GRADE_MIN}, {GRADE_MAX + 1}) s(g)),
sums AS (
  SELECT batch_id, max(own) AS n, max(earlier) AS m FROM counts GROUP BY batch_id HAVING max(earlier) > 0)
SELECT batch_id, n AS n_grades, m AS n_earlier, max(abs(own / n - earlier / m)) AS difference,
       max(abs(own / n - earlier / m)) > {SIGNIFICANT} * sqrt((n + m) / (n * m)) AS is_unusual
FROM counts JOIN sums USING (batch_id) GROUP BY batch_id, n, m"""
