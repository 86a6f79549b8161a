"""A delivery's result doesn't depend on how its lines are spread over files."""

from __future__ import annotations

from helpers import PLAN_DICTS, lines, write_tables
from recordflow.sources.tables import LINES
from recordflow.streaming.load import stream_load_grades


def test_a_delivery_split_over_files_loads_as_one(spark, tmp_path):
    # Made-up deliveries: the later date wins within one, and the earlier delivery wins between them.
    marks = {
        "b1": ["10;2023/2024;MAT;2;2024-01-10", "10;2023/2024;MAT;5;2024-06-10"],
        "b2": ["10;2023/2024;MAT;1;2024-06-20", "10;2023/2024;BIO;4;2024-06-20"],
    }
    data = dict(PLAN_DICTS)
    data["student_lines"] = lines("uczniowie.txt", {"b1": ["10;Anna Nowak;1A;2010-01-01"]}, 1)
    root = write_tables(spark, str(tmp_path), data)
    rows = lines("oceny.txt", marks, 100)
    parts = [spark.createDataFrame([row], LINES).coalesce(1) for row in reversed(rows)]
    parts[0].write.mode("overwrite").parquet(f"{root}/grade_lines.parquet")
    for part in parts[1:]:
        part.write.mode("append").parquet(f"{root}/grade_lines.parquet")
    found = {(r.subject_code, r.grade) for r in stream_load_grades(spark, root).collect()}
    assert found == {("MAT", 5), ("BIO", 4)}
