"""Run a caller's ordered SQL statements over the load's tables.

The tables are registered as temporary views under their own names; each
statement then goes to ``spark.sql`` with the caller's named parameters, in list
order.  Commands (such as ``CREATE TEMPORARY VIEW``) run at once; the last
statement's result is returned as a lazy DataFrame.  SQL text is never split:
one list item is one statement.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.tables import SchoolTables

# The tables a load works with, registered under these names.
LOAD_TABLES = (
    "student_lines",
    "grade_lines",
    "stored_students",
    "stored_grades",
    "class_dict",
    "year_dict",
    "subject_dict",
)

# Statements run when the caller gives none: grades and passes per year and subject.
DEFAULT_STEPS = (
    """CREATE OR REPLACE TEMPORARY VIEW graded AS
SELECT g.school_year, g.subject_code, g.grade, s.class_code
FROM stored_grades g JOIN stored_students s ON s.student_id = g.student_id""",
    """SELECT school_year, subject_name, count(*) AS n_grades, count_if(grade >= :pass_mark) AS n_passed
FROM graded JOIN subject_dict ON subject_dict.subject_code = graded.subject_code
GROUP BY school_year, subject_name""",
)
DEFAULT_ARGS = {"pass_mark": 2}


def register_tables(tables: SchoolTables, names: Sequence[str] = LOAD_TABLES) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        tables[name].createOrReplaceTempView(name)


def run_statements(spark: SparkSession, statements: Sequence[str], args: Mapping | None = None) -> DataFrame:
    """Run ``statements`` in order; return the last one's result."""
    if not statements:
        raise ValueError("no SQL statements to run")
    result = None
    for statement in statements:
        result = spark.sql(statement, args=dict(args)) if args else spark.sql(statement)
    return result


def run_sql_steps(
    spark: SparkSession,
    root: str,
    statements: Sequence[str] = DEFAULT_STEPS,
    args: Mapping | None = None,
) -> DataFrame:
    """Register the load's tables by name, then run the caller's statements."""
    register_tables(SchoolTables(spark, root))
    return run_statements(spark, statements, DEFAULT_ARGS if args is None and statements is DEFAULT_STEPS else args)


# ---------------------------------------------------------------- reference SQL

RUN_SQL_STEPS_SQL = """SELECT g.school_year, d.subject_name, count(*) AS n_grades, count_if(g.grade >= 2) AS n_passed
FROM stored_grades g JOIN stored_students s ON s.student_id = g.student_id
JOIN subject_dict d ON d.subject_code = g.subject_code
GROUP BY g.school_year, d.subject_name"""
