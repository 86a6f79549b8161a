"""Dictionary lookups and matching against stored targets.

lookup_dictionary resolves codes; check_exists flags rows whose key is stored;
insert_if_absent keeps rows whose key is not stored; join_student_grades pairs
children with their parent row.  Only the target's key columns are read for the
existence checks, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.joins import left_lookup


def lookup_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    on: str,
    code_col: str,
    label_col: str,
    flag: str,
    spread_by: Column | None = None,
) -> DataFrame:
    """``df`` with ``label_col`` (the dictionary label of ``df[on]``) and ``flag``.

    ``dictionary`` has unique codes in ``code_col``.  Codes are compared exactly;
    ``flag`` is true exactly when a label was found, so a NULL code is unknown.
    """
    entries = dictionary.select(
        F.col(code_col).alias(on), F.col(label_col).alias(label_col), F.lit(True).alias(flag)
    )
    out = left_lookup(df, entries, [on], spread_by)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def stored_keys(target: DataFrame, key: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per stored key; ``carry`` values taken from the (identical) copies."""
    if not carry:
        return target.select(*key).distinct()
    return target.groupBy(*key).agg(*[F.min(c).alias(c) for c in carry])


def check_exists(
    df: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    flag: str = "already_stored",
    carry: Sequence[tuple[str, str]] = (),
    spread_by: Column | None = None,
) -> DataFrame:
    """``df`` with ``flag`` true when ``target`` holds a row with the same key.

    ``carry`` maps stored columns to output names, e.g. ``[("grade", "stored_grade")]``;
    they are NULL where the key is not stored.
    """
    keys = stored_keys(target, key, [c for c, _ in carry]).select(
        *key, *[F.col(c).alias(a) for c, a in carry], F.lit(True).alias(flag)
    )
    out = left_lookup(df, keys, list(key), spread_by)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _null_safe(left: DataFrame, right: DataFrame, key: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def insert_if_absent(df: DataFrame, target: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key has no row in ``target`` (NULL equals NULL).

    An anti join never updates anything; ``df`` must already be unique on ``key``
    (run dedupe_batch first) or in-batch duplicates would both pass.  Repeated
    keys in ``target`` cannot change an anti join's result, so the target's keys
    are joined as they are, without a distinct that would shuffle them twice.
    """
    stored = target.select(*key)
    return df.join(stored, _null_safe(df, stored, key), "left_anti")


def join_student_grades(students: DataFrame, grades: DataFrame, on: str = "student_id") -> DataFrame:
    """Each child row beside its parent's attributes; rows without a partner drop."""
    return grades.join(students, on, "inner")
