"""Parse raw feed lines into fields (read_text_records)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import is_blank, split_fields, strip_line


def read_text_records(
    lines: DataFrame,
    n_fields: int,
    *,
    text_col: str = "raw_line",
    separator: str = ";",
    quote: str = '"',
) -> DataFrame:
    """One row per non-blank line with ``fields`` and ``is_malformed`` added.

    A leading byte order mark and a trailing carriage return are ignored; a line
    that is then empty or only spaces and tabs is blank and dropped.  ``fields`` is
    the quote-aware split of the line; ``is_malformed`` is true when the number of
    fields differs from ``n_fields``.  Every other column, lineage included, is kept.
    """
    clean = strip_line(F.col(text_col))
    split = lines.where(~is_blank(clean)).withColumn("_split", split_fields(clean, separator, quote))
    # The split passes through a generator so that filters on ``fields`` (such as
    # "not malformed") stay above it instead of being pushed down and re-splitting.
    # It is made below the generator, which would evaluate it without generated code.
    split = split.select(*lines.columns, F.inline(F.array(F.struct(F.col("_split").alias("fields")))))
    return split.withColumn("is_malformed", F.size("fields") != F.lit(n_fields))


def spread_fields(df: DataFrame, names: list[str], prefix: str = "") -> DataFrame:
    """Add the first ``len(names)`` fields as STRING columns (NULL where missing)."""
    return df.select(
        "*",
        *[F.get(F.col("fields"), i).alias(prefix + name) for i, name in enumerate(names)],
    )
