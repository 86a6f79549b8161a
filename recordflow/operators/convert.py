"""Convert text fields to their target types (convert_fields)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import to_date_strict, to_int_strict, to_long_strict

# How each field kind turns text into a typed value; NULL where it cannot.
CONVERTERS = {
    "id": lambda c: to_long_strict(c, 18),
    "int": lambda c: to_int_strict(c, 9),
    "date": to_date_strict,
    "text": lambda c: c,
}


def convert_fields(df: DataFrame, kinds: Mapping[str, str], raw_prefix: str = "raw_") -> DataFrame:
    """Add one typed column per field from its ``raw_<name>`` text column.

    ``kinds`` maps field name to ``id`` (1 to 18 ASCII digits as BIGINT), ``int``
    (1 to 9 digits as INT), ``date`` (exactly ``yyyy-MM-dd``, a real date) or
    ``text`` (unchanged).  Values that do not convert become NULL, never errors.
    """
    typed: list[Column] = [
        CONVERTERS[kind](F.col(raw_prefix + name)).alias(name) for name, kind in kinds.items()
    ]
    return df.select("*", *typed)
