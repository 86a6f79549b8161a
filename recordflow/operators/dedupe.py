"""Keep one row per key and mark the rest (dedupe_batch).

The survivor of each key group is found with a min over an ordering struct.  That
is an aggregation, so Spark combines rows map-side before the shuffle and a hot key
costs one row per task, not one task for all its rows.  Marking every row then joins
on the unique row id, which spreads evenly whatever the key distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

Order = Sequence[tuple[str, str]]


def _ascending(df: DataFrame, name: str, direction: str) -> Column:
    """An expression that sorts ascending the way ``name`` sorts in ``direction``."""
    if direction == "asc":
        return F.col(name)
    kind = df.schema[name].dataType
    if isinstance(kind, T.DateType):
        return -F.unix_date(F.col(name))
    if isinstance(kind, T.TimestampType):
        return -F.unix_micros(F.col(name))
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)):
        return -F.col(name)
    raise TypeError(f"cannot order {name} ({kind.simpleString()}) descending in a survivor pick")


def pick_survivors(df: DataFrame, key: Sequence[str], order: Order, carry: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first row by ``order`` with its ``carry`` columns.

    ``order`` lists ``(column, "asc" | "desc")``; it must end in a unique column so
    the survivor is fully determined.  Order columns should not be NULL.
    """
    carry = [c for c in dict.fromkeys(carry) if c not in key]
    ranks = [_ascending(df, name, d).alias(f"_o{i}") for i, (name, d) in enumerate(order)]
    payload = [F.col(c).alias(c) for c in carry]
    best = F.min(F.struct(*ranks, *payload)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in carry])


def mark_survivors(df: DataFrame, key: Sequence[str], order: Order, row_id: str, among: Column, name: str) -> DataFrame:
    """``df`` with a BOOLEAN column ``name``: true for the first row by ``order`` of each ``key`` among the rows where ``among`` holds.

    All rows of a key meet in one task, so the key needs a part that bounds them, such as the delivery.  In return wide rows
    move once, and not at all when a join on a part of the key came before; ``pick_survivors`` suits keys of any frequency.
    """
    ranks = [_ascending(df, c, d).alias(f"_o{i}") for i, (c, d) in enumerate(order)]
    best = F.min(F.when(among, F.struct(*ranks, F.col(row_id).alias("row_id")))).over(Window.partitionBy(*key))
    marked = df.withColumn("_best", best["row_id"])
    return marked.withColumn(name, among & F.coalesce(F.col(row_id) == F.col("_best"), F.lit(False))).drop("_best")


def dedupe_batch(df: DataFrame, key: Sequence[str], order: Order, row_id: str) -> DataFrame:
    """``df`` with ``is_survivor``: true for exactly one row per ``key``."""
    winners = pick_survivors(df, key, order, [row_id]).select(
        row_id, F.lit(True).alias("is_survivor")
    )
    return df.join(winners, row_id, "left").withColumn(
        "is_survivor", F.coalesce(F.col("is_survivor"), F.lit(False))
    )
