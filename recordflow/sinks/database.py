"""Deliver new rows to a table in a SQL database over JDBC.

The destination's key columns are read back first (a parallel JDBC read when a
numeric partition column is given), the batch is anti-joined against them, and
only missing keys are appended.  The write runs in parallel with at most
``max_connections`` partitions, each in one transaction of ``batch_size`` rows
per round trip.

Retries: Spark commits each partition in its own transaction, so a task that
fails before its commit leaves nothing behind.  A task lost after committing
would be written again by its retry; the destination's unique key on ``key``
is what turns such a repeat into an error instead of a duplicate, so create it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from recordflow.operators.match import insert_if_absent
from recordflow.sinks.tables import materialize


def read_destination_keys(
    df: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    properties: Mapping[str, str],
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    max_connections: int = 8,
) -> DataFrame:
    """The key columns of the destination table, read over JDBC."""
    query = f"(SELECT {', '.join(key)} FROM {table}) keys"
    reader = df.sparkSession.read.format("jdbc").options(url=url, dbtable=query, **properties)
    if partition_column and bounds:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(bounds[0]),
            upperBound=str(bounds[1]),
            numPartitions=str(max_connections),
        )
    return reader.load()


def write_database(
    df: DataFrame,
    url: str,
    table: str,
    key: Sequence[str],
    properties: Mapping[str, str],
    max_connections: int = 8,
    batch_size: int = 10_000,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Append the rows of ``df`` whose key the destination lacks; returns those rows.

    They are written to the shared folder first: compared with the destination again after the append, none
    would be new.
    """
    stored = read_destination_keys(df, url, table, key, properties, partition_column, bounds, max_connections)
    new = materialize(insert_if_absent(df, stored, key), "new_rows")
    (
        new.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), numPartitions=str(max_connections), **properties)
        .mode("append")
        .save()
    )
    return new
