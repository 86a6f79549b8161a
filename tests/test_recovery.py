"""Loads from text files of any size and encoding, repeated loads with grown dictionaries, and class histories."""

from __future__ import annotations

import datetime as dt
import os

from helpers import PLAN_DICTS, lines, write_tables
from recordflow.plans.feeds import GRADES, STUDENTS
from recordflow.plans.history import pupil_class_history
from recordflow.plans.load import load_all_batches, open_store
from recordflow.plans.recovery import TextFiles, load_text_files, recover_rejected_grades
from recordflow.sources.text import read_delivery_files

T0 = dt.datetime(2024, 8, 25, 8, 0, 0)


def _deliver(folder, school: str, day: str, name: str, raws: list[str], encoding: str) -> None:
    place = os.path.join(folder, "incoming", school, day)
    os.makedirs(place, exist_ok=True)
    with open(os.path.join(place, name), "wb") as file:
        file.write("".join(r + "\n" for r in raws).encode(encoding))


def test_large_files_are_split_and_numbered(spark, tmp_path):
    raws = {n: [f"{n}{i};Żółć {'ą' * (i % 50)} €" if i % 7 else "" for i in range(900)] for n in ("7", "8")}
    for school, rows in raws.items():
        _deliver(tmp_path, school, "20240628", "uczniowie.txt", rows, "cp1250")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "3000")
    try:
        found = read_delivery_files(spark, str(tmp_path), encoding="windows-1250")
    finally:
        spark.conf.set(size, before)
    rows = found.collect()
    got = {(r.batch_id, r.line_no): r.raw_line for r in rows}
    assert got == {(f"20240628-{n}", i + 1): raw for n, rows in raws.items() for i, raw in enumerate(rows)}
    assert len({r.line_id for r in rows}) == len(rows) == 1800


def test_text_files_load_like_line_tables(spark, tmp_path):
    # Made-up pupils and grades; one file of each feed in windows-1250, one in UTF-8.
    pupils = {"20240601-1": ["1;Żaneta Łoś;1A;2010-01-01", "2;Jan;9Z;2010-01-01"], "20240602-2": ["1;Other;1A;2010-01-01", "3;Ōta;1A;2011-01-01"]}
    grades = {"20240601-1": ["1;2023/2024;MAT;5;2024-06-10", "3;2023/2024;MAT;4;2024-06-10"], "20240602-2": ["3;2023/2024;BIO;7;2024-06-10", "1;2023/2024;BIO;6;2024-06-10"]}
    data = {**PLAN_DICTS, "student_lines": lines("u", pupils, 1), "grade_lines": lines("o", grades, 50)}
    root = write_tables(spark, str(tmp_path / "tables"), data)
    sources = []
    for feed, batches in ((STUDENTS, pupils), (GRADES, grades)):
        for (batch, raws), encoding in zip(batches.items(), ("windows-1250", "UTF-8"), strict=True):
            folder = str(tmp_path / feed.name / encoding)
            _deliver(folder, batch.split("-")[1], batch.split("-")[0], "f.txt", raws, encoding)
            sources.append(TextFiles(folder, feed, encoding))
    by_file, by_table = str(tmp_path / "by_file"), str(tmp_path / "by_table")
    found = sorted((r.student_id, r.full_name, r.batch_id, r.n_grades) for r in load_text_files(spark, root, sources, folder=by_file).collect())
    assert found == [(1, "Żaneta Łoś", "20240601-1", 2), (3, "Ōta", "20240602-2", 0)]
    load_all_batches(spark, root, by_table)
    for feed in (STUDENTS, GRADES):
        one, two = open_store(spark, root, by_file), open_store(spark, root, by_table)
        columns = [*feed.field_names, "batch_id"]
        assert sorted(one.target(feed).select(columns).collect()) == sorted(two.target(feed).select(columns).collect())
        errors = ["batch_id", "line_no", "raw_line", "error_code"]
        assert sorted(one.errors(feed).select(errors).collect()) == sorted(two.errors(feed).select(errors).collect())


def test_grades_recovered_by_grown_dictionaries(spark, tmp_path):
    # Made-up submissions: CHE comes in the first round, FIZ in the second, ROB with two labels.
    data = dict(PLAN_DICTS)
    data["dictionary_entries"] = [(1, "subject", "CHE", "Chemia", 1, T0), (2, "subject", "ROB", "a", 1, T0), (3, "subject", "ROB", "b", 1, T0)]
    data["dictionary_updates"] = [(4, "subject", "FIZ", "Fizyka", 1, T0), (5, "class", "1Z", "Class 1Z", 1, T0)]
    data["student_lines"] = lines("u", {"b1": ["1;Anna;1A;2010-01-01", "2;Ewa;1Z;2010-01-01"], "b2": ["3;Jan;1A;2010-01-01"]}, 1)
    marks = [f"1;2023/2024;{s};5;2024-06-10" for s in ("MAT", "CHE", "FIZ", "ROB")]
    marks += ["2;2023/2024;MAT;4;2024-06-10", "3;2023/2024;MAT;3;2024-06-10", "4;2023/2024;MAT;3;2024-06-10"]
    data["grade_lines"] = lines("o", {"b1": marks}, 50)
    root, folder = write_tables(spark, str(tmp_path / "tables"), data), str(tmp_path / "targets")
    found = sorted((r.student_id, r.subject_code, r.grade, r.batch_id) for r in recover_rejected_grades(spark, root, folder).collect())
    assert found == [(1, "CHE", 5, "b1"), (1, "FIZ", 5, "b1"), (2, "MAT", 4, "b1"), (3, "MAT", 3, "b1")]
    store = open_store(spark, root, folder)
    assert sorted(r.student_id for r in store.target(STUDENTS).collect()) == [1, 2, 3]
    assert store.target(GRADES).count() == 5
    assert sorted(r.error_code for r in store.errors(GRADES).collect()) == ["UNKNOWN_CODE", "UNKNOWN_PARENT"]
    assert [(r.code, r.labels) for r in spark.read.parquet(f"{folder}/refused").collect()] == [("ROB", ["a", "b"])]


def test_class_history(spark, tmp_path):
    data = {**PLAN_DICTS, "class_dict": [("1A", "a"), ("2A", "b")]}
    classes = {"b1": "1A", "b2": "1A", "b4": "2A", "b5": "1A", "b6": "9Z"}
    data["student_lines"] = lines("u", {b: [f"1;Anna;{c};2010-01-01"] * 2 for b, c in classes.items()}, 1)
    found = sorted((tuple(r) for r in pupil_class_history(spark, write_tables(spark, str(tmp_path), data)).collect()), key=lambda r: r[2])
    assert found == [(1, "1A", "b1", "b2", 2, False), (1, "2A", "b4", "b4", 1, False), (1, "1A", "b5", "b5", 1, True)]
