"""Each pupil's classes over all deliveries; the stored pupil keeps only the class that was loaded first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.plans.feeds import CHECKED_LINES_SQL, STUDENTS
from recordflow.plans.validation import checked_students, surviving
from recordflow.sources.tables import SchoolTables


def class_runs(lines: DataFrame) -> DataFrame:
    """The runs of deliveries with the same class in ``lines``, which have one row for each pupil of a delivery."""
    in_order = Window.partitionBy("student_id").orderBy("batch_id")
    moved = F.col("class_code") != F.lag("class_code").over(in_order)
    runs = (
        lines.withColumn("moved", F.coalesce(moved.cast("int"), F.lit(0)))
        .withColumn("run", F.sum("moved").over(in_order))
        .groupBy("student_id", "run", "class_code")
        .agg(F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"), F.count("*").alias("n_deliveries"))
    )
    later = F.lead("run").over(Window.partitionBy("student_id").orderBy("run"))
    return runs.withColumn("is_current", later.isNull()).select(
        "student_id", "class_code", "first_batch_id", "last_batch_id", "n_deliveries", "is_current"
    )


def pupil_class_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per unbroken run of deliveries in which a pupil has the same class.

    Deliveries count in the order of their ids, so files that arrive late or twice change nothing.  Lines with errors
    are left out.  A class that a pupil returns to starts a new run; a delivery without the pupil breaks none.
    """
    return class_runs(surviving(checked_students(SchoolTables(spark, root)), STUDENTS, ["class_code"]))


# A run is named by the difference of two numberings: over all of a pupil's deliveries, and over those with the class.
PUPIL_CLASS_HISTORY_SQL = f"""WITH {CHECKED_LINES_SQL},
numbered AS (
  SELECT student_id, class_code, batch_id,
         row_number() OVER (PARTITION BY student_id ORDER BY batch_id)
         - row_number() OVER (PARTITION BY student_id, class_code ORDER BY batch_id) AS run
  FROM s_marked WHERE is_survivor)
SELECT student_id, class_code, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS n_deliveries,
       max(batch_id) = max(max(batch_id)) OVER (PARTITION BY student_id) AS is_current
FROM numbered GROUP BY student_id, class_code, run"""
