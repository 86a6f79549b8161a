"""Gather child rows into one sorted list per parent (nest_children)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_children(df: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str) -> DataFrame:
    """One row per ``keys`` with ``name`` = the group's ``fields`` structs, sorted.

    The list is sorted by the struct's fields in order (strings by code point), so
    the result does not depend on input order or partitioning.  A group's list is
    built in one task: use it where the domain bounds the group size (one grade per
    pupil, year and subject), never to gather an unbounded group.
    """
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias(name)
    )
