"""Documents regenerated after loads.

``documents_after_load`` loads every delivery and then renders one year's
documents from the targets as written.  ``documents_changed_by_batch`` loads one
delivery and renders only the pupil-years that received a new grade: the changed
pairs are a semi-join filter, so the rendering work is proportional to the
delivery, not to the whole target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.plans.documents import DEFAULT_YEAR, certificate_documents, documents_sql, filter_school_year_df
from recordflow.plans.load import (
    ALL_DELIVERIES_CTES,
    FIRST_GRADE_BATCH,
    ONE_DELIVERY_CTES,
    GRADES,
    STUDENTS,
    first_batch,
    load_delivery,
    load_every_delivery,
    open_store,
)


def _render(store, students: DataFrame, grades: DataFrame) -> DataFrame:
    t = store.tables
    return certificate_documents(students, grades, t["class_dict"], t["subject_dict"], t["grade_scale"])


def documents_after_load(
    spark: SparkSession, root: str, school_year: str = DEFAULT_YEAR, folder: str | None = None
) -> DataFrame:
    """Load every delivery, write the targets, then make one year's documents from them."""
    store = open_store(spark, root, folder, "documents_after_load")
    load_every_delivery(store)
    grades = filter_school_year_df(store.target(GRADES), school_year)
    return _render(store, store.target(STUDENTS), grades)


def documents_changed_by_batch(
    spark: SparkSession, root: str, batch_id: str | None = None, folder: str | None = None
) -> DataFrame:
    """Load one delivery, then regenerate only the documents of pupil-years it gave a new grade."""
    store = open_store(spark, root, folder, "documents_changed")
    batch_id = batch_id or first_batch(spark, root)
    load_delivery(store, batch_id)
    changed = (
        store.added(GRADES).where(F.col("batch_id") == F.lit(batch_id)).select("student_id", "school_year").distinct()
    )
    # the years a delivery touches are few (valid years come from the dictionary)
    years = [r[0] for r in changed.select("school_year").distinct().collect()]
    grades = store.target(GRADES).where(F.col("school_year").isin(years))
    grades = grades.join(changed, ["student_id", "school_year"], "left_semi")
    return _render(store, store.target(STUDENTS), grades)


# ---------------------------------------------------------------- reference SQL

_TARGETS_AFTER_ALL = f"""{ALL_DELIVERIES_CTES},
tgt_s AS (SELECT student_id, full_name, class_code, birth_date FROM stored_students
          UNION ALL SELECT student_id, full_name, class_code, birth_date FROM s_status WHERE status = 'inserted'),
tgt_g AS (SELECT student_id, school_year, subject_code, grade FROM stored_grades
          UNION ALL SELECT student_id, school_year, subject_code, grade FROM g_status WHERE status = 'inserted')"""

DOCUMENTS_AFTER_LOAD_SQL = f"""{_TARGETS_AFTER_ALL}
SELECT * FROM ({documents_sql('tgt_s', 'tgt_g', f"sg.school_year = '{DEFAULT_YEAR}'")})"""

DOCUMENTS_CHANGED_BY_BATCH_SQL = f"""{ONE_DELIVERY_CTES},
new_g AS (SELECT * FROM g_status WHERE status = 'inserted' AND {FIRST_GRADE_BATCH}),
tgt_s AS (SELECT student_id, full_name, class_code, birth_date FROM stored_students
          UNION ALL SELECT student_id, full_name, class_code, birth_date FROM s_status
          WHERE status = 'inserted' AND {FIRST_GRADE_BATCH}),
tgt_g AS (SELECT student_id, school_year, subject_code, grade FROM stored_grades
          UNION ALL SELECT student_id, school_year, subject_code, grade FROM new_g),
changed_g AS (SELECT * FROM tgt_g t WHERE EXISTS (SELECT 1 FROM new_g n
              WHERE n.student_id = t.student_id AND n.school_year = t.school_year))
SELECT * FROM ({documents_sql('tgt_s', 'changed_g', 'TRUE')})"""
