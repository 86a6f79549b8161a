"""Join helpers that stay fast when one side is large or one key is hot.

``left_lookup`` attaches the columns of a lookup table with unique keys.  Spark
picks broadcast or sort-merge from the lookup's size; for the sort-merge case,
rows with a NULL key (they can never match) and rows of hot keys are spread over
many tasks instead of piling up in one.  ``hot_keys`` finds the hot keys with a
map-side-combined count and fetches at most a bounded number of them, which is
the proof of size the one explicit broadcast (of that list) relies on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot when it carries at least this many rows of the big side.
HOT_KEY_ROWS = 2_000_000
# At most this many hot keys are handled by spreading; their list is broadcast.
HOT_KEYS_MAX = 10_000
# Number of tasks a hot key's rows are spread over.
SPREAD = 256

# A key's rows are dealt over this many tasks when tables are moved together by ``dealt``.
DEALT = 8
# A task gets about this many of the rows that are moved together, which bounds its memory however large the tables are.
TASK_ROWS = 250_000
# The column by which ``dealt`` moves rows; joins and windows that follow name it, and then move nothing again.
AT = "__at"

_HASH, _PART, _HOT = "__hash", "__part", "__hot"


def _any_null(on: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in on])


def hot_keys(
    df: DataFrame, on: Sequence[str], min_rows: int = HOT_KEY_ROWS, max_keys: int = HOT_KEYS_MAX
) -> DataFrame:
    """Distinct values of ``on`` carried by at least ``min_rows`` rows of ``df``, the ``max_keys`` most frequent at most.

    A key beyond those carries less than one ``max_keys``-th of the rows, so it needs no spreading.  The count is a
    partial (map-side) aggregation, so a hot key costs one row per task before the shuffle.  The bounded list is kept as
    a local relation, so the count does not run again.
    """
    counts = df.where(~_any_null(on)).groupBy(*on).count().where(F.col("count") >= min_rows)
    keys = counts.orderBy(F.desc("count"), *on).limit(max_keys).select(*on)
    return df.sparkSession.createDataFrame(keys.collect(), keys.schema)


def left_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | None = None,
    *,
    hot: DataFrame | None = None,
    spread: int = SPREAD,
) -> DataFrame:
    """``df`` left-joined with ``lookup``, whose rows are unique on ``on``.

    Every row of ``df`` appears exactly once; lookup columns are NULL where no key
    matches, and a NULL key never matches.

    The join strategy is Spark's: the lookup is broadcast only when its size
    statistics are under ``spark.sql.autoBroadcastJoinThreshold`` (and adaptive
    execution re-checks the real size at run time); beyond that it is a
    sort-merge join.  For that shuffle case both sides also carry a hash of the key to
    join on:

    * rows whose key is NULL have a hash of ``spread_by`` (a per-row value such as a
      line id) instead, so they scatter over all tasks rather than meet in one;
    * rows whose key is in ``hot`` add one of ``spread`` numbers to the hash, and only those hot
      lookup rows are replicated ``spread`` times to meet them.  ``hot`` is
      broadcast, so it must be a bounded list such as ``hot_keys`` returns.

    Under a broadcast the hash costs little per row.
    """
    on = list(on)
    if spread_by is None:
        return df.join(lookup, on, "left")

    # The lookup's keys are hashed as the type they have in df, as the hash depends on the type.
    kinds = {c: df.schema[c].dataType for c in on}
    hashed = lambda part: F.xxhash64(*[F.col(c).cast(kinds[c]) for c in on], part)
    part = F.lit(0)
    if hot is not None:
        flags = F.broadcast(hot.select(*on).distinct().withColumn(_HOT, F.lit(True)))
        df, lookup = df.join(flags, on, "left"), lookup.join(flags, on, "left")
        parts = F.when(F.col(_HOT), F.sequence(F.lit(1), F.lit(spread))).otherwise(F.array(F.lit(0)))
        lookup = lookup.withColumn(_PART, F.explode(parts)).withColumn(_HASH, hashed(F.col(_PART))).drop(_HOT, _PART)
        part = F.when(F.col(_HOT), F.pmod(F.xxhash64(spread_by), F.lit(spread)).cast("int") + 1).otherwise(0)
    else:
        lookup = lookup.withColumn(_HASH, hashed(part))
    own = F.when(_any_null(on), F.xxhash64(spread_by)).otherwise(hashed(part))
    return df.withColumn(_HASH, own).drop(_HOT).join(lookup, [*on, _HASH], "left").drop(_HASH)


def flag_in(
    df: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    name: str,
    spread_by: Column | None = None,
    **kwargs,
) -> DataFrame:
    """``df`` with a BOOLEAN column ``name``: whether the row's key is in ``keys``."""
    marks = keys.select(*on).distinct().withColumn(name, F.lit(True))
    out = left_lookup(df, marks, on, spread_by, **kwargs)
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def tasks_for(*tables: DataFrame) -> int:
    """The number of tasks over which to deal the rows of ``tables``."""
    rows = sum(t.count() for t in tables)
    return tables[0].sparkSession.sparkContext.defaultParallelism + rows // TASK_ROWS


def dealt(df: DataFrame, key: str, within: Sequence[str], spread_by: Column, tasks: int) -> DataFrame:
    """``df`` moved so that rows that agree on ``key`` and ``within`` meet in one task, told by ``key`` and the new column ``AT``.

    Rows of one key go to at most ``DEALT`` places, so a key on very many rows does not burden a single task.  Rows whose key
    is NULL are spread by ``spread_by``.  ``AT`` is only the number of the place, which takes hardly any room where rows are moved.
    """
    place = F.pmod(F.xxhash64(*within), F.lit(DEALT))
    return df.withColumn(AT, F.when(F.col(key).isNull(), F.xxhash64(spread_by)).otherwise(place)).repartition(tasks, AT, key)


def dealt_copies(lookup: DataFrame, key: str, tasks: int) -> DataFrame:
    """``lookup`` with a copy of each row in every place to which ``dealt`` sends rows of its key for the same number of ``tasks``."""
    places = F.sequence(F.lit(0).cast("long"), F.lit(DEALT - 1).cast("long"))
    return lookup.withColumn(AT, F.explode(places)).repartition(tasks, AT, key)
