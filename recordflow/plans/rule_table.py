"""Checks that the office keeps in a table, as SQL conditions, so that a new check needs no new program."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.plans.validation import convert_fields, convert_student_fields

RULES = "rule_id int, feed string, condition string"

#: Used when no rule table is given.  The last rule names a column that doesn't exist, as a table kept by hand may.
DEFAULT_RULES = [
    (1, "grades", "grade BETWEEN 1 AND 6"),
    (2, "grades", "graded_on >= DATE '2017-01-01' AND school_year LIKE '20__/20__'"),
    (3, "students", "full_name LIKE '% %'"),
    (4, "grades", "grad > 0"),
]

ANSI = "spark.sql.ansi.enabled"


def compiled(rule_id: int, condition: str | None, lines: DataFrame) -> Column | None:
    """The rule's id where ``condition`` isn't true for a row of ``lines``, else NULL.  None if the rule is wrong.

    The condition has to be one SQL expression with a truth value that a WHERE clause on the lines takes.
    """
    try:
        # Alone it must be complete, and in brackets it can't be followed by a name.
        alone, truth = F.expr(condition or ""), F.expr(f"({condition}\n)")
        if lines.where(truth).select(alone, truth).schema[1].dataType != T.BooleanType():
            return None
        failed = F.when(~F.coalesce(truth, F.lit(False)), F.lit(rule_id))
        return failed if lines.select(failed).columns else None
    except PySparkException:
        return None


def rule_findings(rules: DataFrame, lines: Mapping[str, DataFrame]) -> DataFrame:
    """``rule_id`` and ``line_id`` for each line and rule of its feed whose condition isn't true for it.

    ``rules`` has ``rule_id``, ``feed`` and ``condition``, and ``lines`` the converted lines of each feed.  A condition that is NULL or that a line's values
    don't allow (a text that is no number, a division by zero) isn't true.  A wrong rule gives one row without a line; the others are applied as
    if it weren't there.  The rules are compiled on the driver, and all rules of a feed are checked in one pass over its lines.
    """
    spark = rules.sparkSession
    wrong, found = [], []
    checks: dict[str, list[Column]] = {feed: [] for feed in lines}
    before = spark.conf.get(ANSI)
    # Without ANSI mode, an expression that can't be computed is NULL and stops nothing.  Expressions keep the mode they were built in.
    spark.conf.set(ANSI, "false")
    try:
        for rule_id, feed, condition in rules.select("rule_id", "feed", "condition").collect():
            check = compiled(rule_id, condition, lines[feed]) if feed in lines else None
            if check is None:
                wrong.append((rule_id, None))
            else:
                checks[feed].append(check)
        for feed, some in checks.items():
            if some:
                found.append(lines[feed].select(F.explode(F.array_compact(F.array(*some))).alias("rule_id"), "line_id"))
    finally:
        spark.conf.set(ANSI, before)
    out = spark.createDataFrame(wrong, "rule_id int, line_id long")
    for rows in found:
        out = out.union(rows)
    return out


def validate_by_rule_table(spark: SparkSession, root: str, rules: DataFrame | None = None) -> DataFrame:
    """Every well-formed line of both feeds that breaks a rule of the table ``rules``, and every wrong rule."""
    if rules is None:
        rules = spark.createDataFrame(DEFAULT_RULES, RULES)
    return rule_findings(rules, {"students": convert_student_fields(spark, root), "grades": convert_fields(spark, root)})
