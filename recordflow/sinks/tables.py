"""Parquet tables written by the jobs: staging, errors, targets and checkpoints.

Writes go under a folder the caller chooses (by default a run folder in the
cluster's shared ``spark.checkpoint.dir``).  Re-running a delivery replaces that
delivery's partition directory outright, so a corrected delivery never keeps old
rows (overwriting dynamic partitions with an empty result would).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import new_run_dir

# Tables of very many folders are written by this many tasks for each core.
FOLDER_TASKS = 4
# So many lines of a delivered file are written by one task.
FILE_LINES = 1_000_000
# A task that writes into folders gets about this many rows at most: it sorts them by folder, which takes memory for each row.
TASK_ROWS = 500_000

# Characters Spark escapes in partition directory names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_dir(column: str, value: str) -> str:
    """The directory name Spark uses for ``column=value``."""
    out = []
    for ch in value:
        out.append(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch)
    return f"{column}={''.join(out)}"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by these helpers, with its schema (missing folder = empty)."""
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except Exception as exc:  # an absent table reads as empty
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def overwrite_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the ``column=value`` partition of the table at ``path`` with ``df``."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{partition_dir(column, value)}")


def _partitioned_writer(df: DataFrame, mode: str, partition_by: list[str] | None):
    if not partition_by:
        return df.write.mode(mode)
    # Rebalance on the partition columns so each directory gets a few well-sized
    # files instead of one small file per task; adaptive execution splits a
    # partition value that holds too many rows.
    return df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path``."""
    _partitioned_writer(df, "overwrite", partition_by).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``; stored files are never rewritten.

    Rows for several folders are counted first and dealt by number, so a task's memory does not depend on how well they compress.
    """
    if partition_by:
        df = df.repartition(df.count() // TASK_ROWS + 1, *df.columns)
    df.write.mode("append").partitionBy(*partition_by or []).parquet(path)


def replace_partitions(df: DataFrame, covered: DataFrame, path: str, schema: T.StructType, column: str) -> None:
    """Replace the partitions of the table at ``path`` for every value of ``column`` in ``covered`` with the rows of ``df``.

    All other partitions stay.  One write replaces them all, however many there are: a value without rows in ``df`` gets one in
    which all other columns are NULL, so that it loses the rows it had.  Readers leave such rows out.
    """
    empty = covered.select(column).distinct().join(df.select(column).distinct(), column, "left_anti")
    rows = df.select(*schema.names).unionByName(empty, allowMissingColumns=True)
    # Each value costs a folder and a file, which takes longer than its rows.  So values are dealt over all cores by number, not by size.
    # A very long file's rows are dealt by their line number too.
    tasks = max(FOLDER_TASKS * df.sparkSession.sparkContext.defaultParallelism, covered.count() // TASK_ROWS)
    dealt = rows.repartition(tasks, F.col(column), F.floor(F.col("line_no") / FILE_LINES))
    writer = dealt.write.mode("overwrite").partitionBy(column)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def materialize(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once and read it back, so later steps share it and its lineage is cut.

    The copy lives in the shared folder; several consumers then scan only the
    columns they need instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    path = f"{folder or new_run_dir(spark, 'work')}/{name}"
    schema = df.schema
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


# Error table rows: one per line and failed rule, partitioned by batch_id.
ERROR_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw_line", T.StringType()),
        T.StructField("error_code", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)
