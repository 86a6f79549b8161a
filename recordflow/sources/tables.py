"""The school tables, always read with an explicit schema.

Inputs live as ``<root>/<name>.parquet``.  Passing the schema on every read keeps
types stable (no inference, no partition values turned into numbers) and lets the
Parquet scan prune columns and push filters.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw_line", T.StringType()),
    ]
)

CLASS_DICT = T.StructType(
    [T.StructField("class_code", T.StringType()), T.StructField("class_name", T.StringType())]
)

SUBJECT_DICT = T.StructType(
    [T.StructField("subject_code", T.StringType()), T.StructField("subject_name", T.StringType())]
)

YEAR_DICT = T.StructType(
    [
        T.StructField("school_year", T.StringType()),
        T.StructField("starts_on", T.DateType()),
        T.StructField("ends_on", T.DateType()),
    ]
)

GRADE_SCALE = T.StructType(
    [T.StructField("grade", T.IntegerType()), T.StructField("grade_label", T.StringType())]
)

DICTIONARY_ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("dictionary", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("school_no", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)

STUDENTS = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("class_code", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

GRADES = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("school_year", T.StringType()),
        T.StructField("subject_code", T.StringType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("graded_on", T.DateType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "student_lines": LINES,
    "grade_lines": LINES,
    "class_dict": CLASS_DICT,
    "subject_dict": SUBJECT_DICT,
    "year_dict": YEAR_DICT,
    "grade_scale": GRADE_SCALE,
    "dictionary_entries": DICTIONARY_ENTRIES,
    "dictionary_updates": DICTIONARY_ENTRIES,
    "semester_grade_lines": LINES,
    "stored_students": STUDENTS,
    "stored_grades": GRADES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Dictionaries that schools' submissions extend; a loaded one has these columns.
LOADED_DICTIONARIES = ("class_dict", "subject_dict")
LOADED = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("label", T.StringType()), T.StructField("is_new", T.BooleanType())]
)


def loaded_dictionary(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The dictionary that a dictionary load left in ``folder``, or None."""
    try:
        return spark.read.schema(LOADED).parquet(f"{folder}/{name}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass(frozen=True)
class SchoolTables:
    """The input tables of one records office, read lazily from ``root``.

    A dictionary that was loaded into the folder ``loaded`` is read from there.  Tables in ``given`` take the place of
    those in ``root``, such as lines read from text files.
    """

    spark: SparkSession
    root: str
    loaded: str | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if self.loaded and name in LOADED_DICTIONARIES:
            rows = loaded_dictionary(self.spark, self.loaded, name)
            if rows is not None:
                return rows.select("code", "label").toDF(*SCHEMAS[name].names)
        return read_table(self.spark, self.root, name)
