"""Withdrawing a delivery, and checks of damaged targets, with results worked out by hand from made-up records."""

from __future__ import annotations

import datetime as dt

from helpers import PLAN_DICTS, plan_text, write_tables
from recordflow.plans.reports import target_integrity_check, unknown_code_report

STAMP = dt.datetime(2023, 6, 30)


def _pupil(i, code="1A", batch="b0"):
    return (i, f"Pupil {i}", code, dt.date(2010, 1, 1), batch, STAMP)


def _grade(i, subject="MAT", grade=4, year="2022/2023", batch="b0"):
    return (i, year, subject, grade, dt.date(2023, 6, 1), batch, STAMP)


def test_every_kind_of_damage_is_reported(spark, tmp_path):
    data = dict(PLAN_DICTS)
    data["stored_students"] = [_pupil(1), _pupil(2), _pupil(2), _pupil(3, "9Z")]
    data["stored_grades"] = [_grade(1), _grade(1), _grade(2, grade=7), _grade(9), _grade(1, "XXX"), _grade(1, year="1999/2000"), _grade(8, "YYY", 0)]
    report = target_integrity_check(spark, write_tables(spark, str(tmp_path), data))
    assert sorted((r.table_name, r.check_name, r.column_name or "", r.row_key) for r in report.collect()) == [
        ("stored_grades", "duplicate_key", "", "1|2022/2023|MAT"),
        ("stored_grades", "out_of_range", "grade", "2|2022/2023|MAT"),
        ("stored_grades", "out_of_range", "grade", "8|2022/2023|YYY"),
        ("stored_grades", "unknown_code", "school_year", "1|1999/2000|MAT"),
        ("stored_grades", "unknown_code", "subject_code", "1|2022/2023|XXX"),
        ("stored_grades", "unknown_code", "subject_code", "8|2022/2023|YYY"),
        ("stored_grades", "unknown_parent", "student_id", "8|2022/2023|YYY"),
        ("stored_grades", "unknown_parent", "student_id", "9|2022/2023|MAT"),
        ("stored_students", "duplicate_key", "", "2"),
        ("stored_students", "unknown_code", "class_code", "3"),
    ]


def _scans(plan: str, table: str) -> int:
    return sum("Location" in line and f"{table}.parquet" in line for line in plan.splitlines())


def test_reports_read_large_tables_once(spark, small):
    codes = plan_text(unknown_code_report(spark, small))
    assert _scans(codes, "grade_lines") == 1 and _scans(codes, "student_lines") <= 2
    assert _scans(plan_text(target_integrity_check(spark, small)), "stored_grades") <= 2
