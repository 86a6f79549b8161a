"""Watch for delivered files that arrive again, which a load skips even if their content was corrected.

Each micro-batch writes a digest of every file arrival in it: how many lines it has, and sums of two hashes of each line and its
number.  Digests add up, so an arrival may be spread over files and micro-batches.  They are all that is
kept of a file, so arrivals are compared however long ago the last one was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.session import new_run_dir
from recordflow.sinks.tables import overwrite_partition, read_parquet
from recordflow.sources.tables import LINES
from recordflow.streaming.load import table_source

#: The kinds of files, with their tables.
FILES = {"students": "student_lines", "grades": "grade_lines", "semester_grades": "semester_grade_lines"}
SUMS = ["n", "one", "two"]
DIGESTS = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, T.DecimalType(38, 0)) for c in SUMS]
    + [T.StructField("epoch", T.LongType())]
)


def digest_arrivals(lines: DataFrame, path: str, epoch: int) -> None:
    """Write the digests of one micro-batch, in the place of any that a failed attempt left."""
    number = lambda x: F.sum(x.cast("decimal(20,0)")).cast("decimal(38,0)")
    digests = lines.groupBy("source_file", "received_at").agg(
        number(F.lit(1)).alias("n"),
        number(F.xxhash64("line_no", "raw_line")).alias("one"),
        number(F.xxhash64(F.lit("second"), "raw_line", "line_no")).alias("two"),
    )
    overwrite_partition(digests, path, "epoch", str(epoch))


def watch_files(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Digest every line file that is new under ``source``, and return all arrivals so far of files that had arrived before.

    Call it again with the same ``folder`` to go on.  It resumes after the last finished micro-batch.
    """
    path = f"{folder}/digests"
    query = (
        spark.readStream.schema(LINES).parquet(source)
        .writeStream.foreachBatch(lambda lines, epoch: digest_arrivals(lines, path, int(epoch)))
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    arrivals = read_parquet(spark, path, DIGESTS).groupBy("source_file", "received_at").agg(*(F.sum(c).alias(c) for c in SUMS))
    in_order = Window.partitionBy("source_file").orderBy("received_at")
    content = F.struct(*SUMS)
    pairs = arrivals.select(
        "source_file", "received_at", F.lag("received_at").over(in_order).alias("previous_at"), (content != F.lag(content).over(in_order)).alias("is_changed")
    )
    return pairs.where("previous_at is not null")


def watch_resent_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Arrivals of files that had arrived before in the same feed, and whether their lines differ from the arrival just before."""
    folder = folder or new_run_dir(spark, "resent")
    found = None
    for feed, table in FILES.items():
        of_feed = watch_files(spark, table_source(root, table), f"{folder}/{feed}").select(F.lit(feed).alias("feed"), "*")
        found = of_feed if found is None else found.union(of_feed)
    return found


WATCH_RESENT_FILES_SQL = """
WITH lines AS (
  SELECT 'students' AS feed, * FROM student_lines UNION ALL SELECT 'grades', * FROM grade_lines
  UNION ALL SELECT 'semester_grades', * FROM semester_grade_lines),
arrivals AS (
  SELECT feed, source_file, received_at, list({'no': line_no, 'line': raw_line} ORDER BY line_no, raw_line) AS content
  FROM lines GROUP BY feed, source_file, received_at),
pairs AS (
  SELECT feed, source_file, received_at, lag(received_at) OVER w AS previous_at, content <> lag(content) OVER w AS is_changed
  FROM arrivals WINDOW w AS (PARTITION BY feed, source_file ORDER BY received_at))
SELECT * FROM pairs WHERE previous_at IS NOT NULL"""
