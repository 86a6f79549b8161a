"""Dictionary loads from submissions: trimming, case, repeats, conflicts and held codes."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import PLAN_DICTS, lines, write_tables
from recordflow.plans.dictionaries import dictionary_conflicts, load_dictionary
from recordflow.plans.load import run_load

T0 = dt.datetime(2024, 8, 25, 8, 0, 0)

# Made-up submissions from two schools.
ENTRIES = [
    (1, "subject", " ROB ", "Robotyka", 1, T0),
    (2, "subject", "ROB", "ROBOTYKA", 2, T0),
    (3, "subject", "CHE", "Chemia ", 1, T0),
    (4, "subject", "CHE", "Chemia", 2, T0),
    (5, "subject", "MAT", "Matma", 1, T0),
    (6, "subject", "NUL", None, 1, T0),
    (7, "class", "1B", "Class 1B", 1, T0),
    (8, "class", "1B", "Class 1B", 1, T0 + dt.timedelta(days=1)),
    (9, "class", "1A", "Klasa 1A", 1, T0),
    (10, "school_year", "2024/2025", None, 1, T0),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    data = dict(PLAN_DICTS)
    data["dictionary_entries"] = ENTRIES
    return write_tables(spark, str(tmp_path_factory.mktemp("dicts")), data)


def test_conflicts(spark, root):
    rows = [tuple(r) for r in dictionary_conflicts(spark, root).collect()]
    assert rows == [("subject", "ROB", ["ROBOTYKA", "Robotyka"], 2, False)]


def test_load_subjects_and_classes(spark, root):
    subjects = sorted(tuple(r) for r in load_dictionary(spark, root, "subject").collect())
    assert subjects == [
        ("BIO", "Biology", False),
        ("CHE", "Chemia", True),
        ("MAT", "Mathematics", False),
    ]
    classes = sorted(tuple(r) for r in load_dictionary(spark, root, "class").collect())
    assert classes == [("1A", "Class 1A", False), ("1B", "Class 1B", True)]


def test_loads_use_and_extend_a_loaded_dictionary(spark, root, tmp_path):
    folder, second = str(tmp_path / "targets"), str(tmp_path / "second")
    load_dictionary(spark, root, "subject", folder)
    assert [r.code for r in spark.read.parquet(f"{folder}/refused").collect()] == ["ROB"]
    data = dict(PLAN_DICTS)
    data["dictionary_entries"] = [(1, "subject", "FIZ", "Fizyka", 1, T0)]
    data["student_lines"] = lines("uczniowie.txt", {"b1": ["10;Anna Nowak;1A;2010-01-01"]}, 1)
    data["grade_lines"] = lines("oceny.txt", {"b1": [f"10;2023/2024;{s};5;2024-06-10" for s in ("CHE", "FIZ", "XXX")]}, 10)
    write_tables(spark, second, data)
    codes = {(r.code, r.is_new) for r in load_dictionary(spark, second, "subject", folder).collect()}
    assert codes == {("BIO", False), ("CHE", False), ("MAT", False), ("FIZ", True)}
    counts = {r.feed: (r.rejected, r.inserted) for r in run_load(spark, second, "b1", folder).collect()}
    assert counts["grades"] == (1, 2)
