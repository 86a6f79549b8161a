"""Small helpers for building school tables in tests and reading plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.tables import SCHEMAS


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def lines(feed_file: str, batches: dict[str, list[str]], first_id: int) -> list[tuple]:
    """Line rows for the line tables: batch -> raw lines, numbered in order."""
    rows, line_id = [], first_id
    for day, (batch, raws) in enumerate(batches.items()):
        received = dt.datetime(2024, 6, 1 + day, 12, 0, 0)
        for no, raw in enumerate(raws, start=1):
            rows.append((line_id, batch, f"incoming/{batch}/{feed_file}", no, received, raw))
            line_id += 1
    return rows


def write_tables(spark: SparkSession, root: str, data: dict[str, list[tuple]]) -> str:
    """Write every school table under ``root`` (missing ones empty)."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(data.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet"
        )
    return root


# Made-up dictionaries for the hand-written cases.
GRADE_LABELS = [(1, "fail"), (2, "pass"), (3, "fair"), (4, "good"), (5, "very good"), (6, "excellent")]
YEARS = [
    ("2022/2023", dt.date(2022, 9, 1), dt.date(2023, 8, 31)),
    ("2023/2024", dt.date(2023, 9, 1), dt.date(2024, 8, 31)),
]
PLAN_DICTS = {
    "class_dict": [("1A", "Class 1A")],
    "subject_dict": [("MAT", "Mathematics"), ("BIO", "Biology")],
    "year_dict": YEARS,
    "grade_scale": GRADE_LABELS,
}
