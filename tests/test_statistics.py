"""Grade statistics and late deliveries, with results worked out by hand from made-up records."""

from __future__ import annotations

import datetime as dt

from helpers import PLAN_DICTS, write_tables
from recordflow.plans.statistics import class_subject_statistics, late_delivery_report

STAMP = dt.datetime(2023, 6, 30)


def _pupil(i, code):
    return (i, f"Pupil {i}", code, dt.date(2010, 1, 1), "b0", STAMP)


def _grade(i, subject, grade, loaded=STAMP):
    return (i, "2022/2023", subject, grade, dt.date(2023, 6, 1), "b0", loaded)


def test_statistics_per_class_and_subject(spark, tmp_path):
    data = {
        "stored_students": [_pupil(1, "1A"), _pupil(2, "1A"), _pupil(3, "1a")],
        "stored_grades": [_grade(1, "MAT", 5), _grade(2, "MAT", 2), _grade(3, "MAT", 5), _grade(9, "MAT", 1), _grade(1, "BIO", 4)],
    }
    rows = class_subject_statistics(spark, write_tables(spark, str(tmp_path), data)).collect()
    assert sorted((r.class_code, r.subject_code, r.n_grades, r.mean_grade, [tuple(x) for x in r.distribution]) for r in rows) == [
        ("1A", "BIO", 1, 4.0, [(4, 1)]),
        ("1A", "MAT", 2, 3.5, [(2, 1), (5, 1)]),
        ("1a", "MAT", 1, 5.0, [(5, 1)]),
    ]


def test_late_deliveries(spark, tmp_path):
    on = lambda day: dt.datetime(2024, 7, day)
    line = lambda i, batch, file, at, text: (i, batch, f"{batch}/{file}", 1, on(at), text)
    data = dict(PLAN_DICTS)
    data["stored_students"] = [_pupil(10, "1A")]
    data["stored_grades"] = [_grade(10, "BIO", 3)]
    data["student_lines"] = [line(1, "20240601-1", "p", 9, "11;Jan Kos;1A;2010-02-02"), line(2, "20240601-2", "p", 9, "12;Ewa Lis;1A;2010-02-02")]
    data["grade_lines"] = [
        line(3, "20240620-1", "g", 2, "10;2023/2024;MAT;5;2024-06-10"),
        # Late: one key came with the later delivery, one is stored, one is new, and a broken line doesn't count.
        line(4, "20240610-1", "g", 5, "10;2023/2024;MAT;4;2024-06-09"),
        line(5, "20240610-1", "g", 5, "10;2022/2023;BIO;4;2023-06-09"),
        line(6, "20240610-1", "g", 5, "10;2023/2024;BIO;4;2024-06-09"),
        line(7, "20240610-1", "g", 5, "10;2023/2024;BIO;nine;2024-06-09"),
    ]
    data["semester_grade_lines"] = [line(8, "20240201-1", "g", 6, "77;2023/2024;MAT;4;2024-01-09")]
    rows = late_delivery_report(spark, write_tables(spark, str(tmp_path), data)).collect()
    assert sorted((r.feed, r.batch_id, r.n_keys, r.n_stored) for r in rows) == [
        ("grades", "20240201-1", 0, 0),
        ("grades", "20240610-1", 3, 2),
        ("students", "20240601-1", 1, 0),
    ]
