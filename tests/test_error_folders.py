"""Tables with a folder for each delivery."""

from pyspark.sql import functions as F

from recordflow.sinks import tables
from recordflow.sinks.tables import ERROR_SCHEMA, append_table, replace_partitions


def test_error_folders_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(40).select(F.col("id").alias("line_id"), F.lit(1).alias("line_no"), F.col("id").cast("string").alias("batch_id"))
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit("x").alias(c) for c in ERROR_SCHEMA.names])
    replace_partitions(rows, rows, str(tmp_path / "errors"), ERROR_SCHEMA, "batch_id")
    files = [f.name for f in (tmp_path / "errors").rglob("part-*.parquet")]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 2


def files_per_task(folder):
    return {f.name.split("-")[1] for f in folder.rglob("part-*.parquet")}


def test_tasks_that_write_folders_grow_with_the_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    rows = spark.range(5000).select(F.col("id").alias("line_id"), F.col("id").alias("line_no"), (F.col("id") % 2).cast("string").alias("batch_id"))
    append_table(rows, str(tmp_path / "target"), ["batch_id"])
    assert len(files_per_task(tmp_path / "target")) > 90
    assert spark.read.parquet(str(tmp_path / "target")).count() == 5000
    rows = spark.range(5000).select(F.col("id").alias("line_id"), F.lit(1).alias("line_no"), (F.col("id") % 500).cast("string").alias("batch_id"))
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit("x").alias(c) for c in ERROR_SCHEMA.names])
    replace_partitions(rows, rows, str(tmp_path / "errors"), ERROR_SCHEMA, "batch_id")
    assert len(files_per_task(tmp_path / "errors")) > 4 * spark.sparkContext.defaultParallelism
