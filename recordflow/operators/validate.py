"""Declarative record checks (validate_records) and the valid/rejected split.

A rule is a code, the column it checks and a Column that is true when the rule
fails.  Each column gets at most one error, the first failing rule in list order;
a malformed line gets exactly one error.  The result is an ARRAY<STRUCT<error_code,
column_name>> column computed in one projection, so validation adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ERROR = T.StructType(
    [T.StructField("error_code", T.StringType()), T.StructField("column_name", T.StringType())]
)
ERRORS = T.ArrayType(ERROR)


@dataclass(frozen=True)
class Rule:
    """``code`` is raised for ``column`` when ``failed`` is true."""

    code: str
    column: str
    failed: Column


def error(code: str, column: str | None) -> Column:
    """One error struct."""
    return F.struct(F.lit(code).alias("error_code"), F.lit(column).cast("string").alias("column_name"))


def validate_records(
    df: DataFrame,
    rules: Sequence[Rule],
    malformed: Column | None = None,
    malformed_code: str = "MALFORMED_LINE",
) -> DataFrame:
    """``df`` with an ``errors`` column listing every failed rule, in column order.

    A rule whose predicate is NULL counts as passed only when it is certainly not
    failed: NULL is treated as "not failed" explicitly, never silently.
    """
    columns: list[str] = []
    for rule in rules:
        if rule.column not in columns:
            columns.append(rule.column)
    per_column = []
    for name in columns:
        expr = None
        for rule in (r for r in rules if r.column == name):
            failed = F.coalesce(rule.failed, F.lit(False))
            expr = F.when(failed, error(rule.code, name)) if expr is None else expr.when(
                failed, error(rule.code, name)
            )
        per_column.append(expr)
    # Most lines have no error, which is much cheaper to tell than to filter.
    errors = F.when(F.coalesce(*per_column).isNull(), F.array().cast(ERRORS)).otherwise(
        F.filter(F.array(*per_column), lambda e: e.isNotNull())
    )
    if malformed is not None:
        errors = F.when(malformed, F.array(error(malformed_code, None))).otherwise(errors)
    return df.withColumn("errors", errors.cast(ERRORS))
