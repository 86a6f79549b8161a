"""Delivered text files as line rows, the same shape as the line tables.

A file may be of any size: Spark splits it, and lines are numbered within each split first.
Lineage comes from the file itself: its path, its modification time as
``received_at``, and a delivery id derived from the path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.sinks.tables import materialize


def batch_from_path(path: Column) -> Column:
    """Delivery id ``YYYYMMDD-<school_no>`` from ``.../incoming/<school_no>/<YYYYMMDD>/<file>``."""
    school = F.regexp_extract(path, r"/incoming/([^/]+)/([0-9]{8})/[^/]+$", 1)
    day = F.regexp_extract(path, r"/incoming/([^/]+)/([0-9]{8})/[^/]+$", 2)
    return F.concat_ws("-", day, school)


def decoded(line: Column, encoding: str) -> Column:
    """The text of a line that was read as raw bytes, in UTF-8 or a code page of single bytes such as windows-1250."""
    if encoding.lower().replace("-", "") == "utf8":
        return line
    high = bytes(range(128, 256))
    latin = F.decode(line.cast("binary"), "ISO-8859-1")
    # Most lines are plain ASCII and stay as they are, which their length tells much faster than a look at each character.
    plain = F.octet_length(latin) == F.octet_length(line)
    return F.when(plain, latin).otherwise(F.translate(latin, high.decode("latin-1"), high.decode(encoding, "replace")))


def read_delivery_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    batch_of: Callable[[Column], Column] = batch_from_path,
    root: str | None = None,
    encoding: str = "UTF-8",
    folder: str | None = None,
) -> DataFrame:
    """One row per physical line: ``line_id, batch_id, source_file, line_no, received_at, raw_line``.

    ``source_file`` is the path relative to ``root`` when given.  The lines are landed once, in ``folder`` or a run
    folder of their own, which fixes their ``line_id`` (unique within one call).  A final newline does not make an extra
    line.  A byte order mark stays at the start of the first line.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    source = F.col("_metadata.file_path")
    if root is not None:
        source = F.regexp_replace(source, "^(file:(//)?)?" + _quote(root.rstrip("/") + "/"), "")
    landed = reader.text(paths if isinstance(paths, str) else list(paths)).select(
        F.monotonically_increasing_id().alias("line_id"),
        batch_of(F.col("_metadata.file_path")).alias("batch_id"),
        source.alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_size").alias("file_size"),
        (F.octet_length("value") + 1).alias("size"),
        decoded(F.col("value"), encoding).alias("raw_line"),
    )
    landed = materialize(landed, "landed_lines", folder)
    # Ids rise by one from line to line of a split, so a split's first id and the lines before it give every line's number.
    file = Window.partitionBy("source_file")
    before = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Spark's reader leaves out a byte order mark, which a file's size shows: three bytes are missing from the lines then.
    splits = (
        landed.groupBy("source_file", "block", "file_size")
        .agg(F.min("line_id").alias("first"), F.count("*").alias("n"), F.sum("size").alias("size"))
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("marked", F.col("file_size") - F.sum("size").over(file) >= 2)
        .select("source_file", "block", "first", "before", "marked")
    )
    line_no = F.col("line_id") - F.col("first") + F.col("before") + 1
    mark = F.when(F.col("marked") & (line_no == 1), b"\xef\xbb\xbf".decode(encoding, "replace")).otherwise("")
    return landed.join(splits, ["source_file", "block"]).select(
        "line_id",
        "batch_id",
        "source_file",
        line_no.cast("int").alias("line_no"),
        "received_at",
        F.concat(mark, "raw_line").alias("raw_line"),
    )


def _quote(text: str) -> str:
    return "".join("\\" + c if c in "\\^$.|?*+()[]{}" else c for c in text)
