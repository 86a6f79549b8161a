"""Jobs for the records office, with results worked out by hand from made-up deliveries."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from helpers import PLAN_DICTS, write_tables
from recordflow.plans import certificates, identity, rule_table, schedule
from recordflow.streaming.resent import watch_resent_files
from recordflow.sources.tables import LINES

STAMP = dt.datetime(2022, 6, 30)
SCALE = [(g, f"label {g}") for g in range(1, 7)]


def pupil(i, name="Jan Kos", born=dt.date(2010, 1, 1), code="1-8A", batch="20220601-1"):
    return (i, name, code, born, batch, STAMP)


def line(i, batch, text, received=dt.datetime(2024, 7, 2), file=None, no=1):
    return (i, batch, file or f"{batch}/file", no, received, text)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_suggested_ids_are_one_slip_away(spark, tmp_path):
    known = [1234, 1243, 12345, 134, 9234, 4321, 999_999_999_999]
    unknown = {"1235": 2, "1324": 1, "99999999999": 1, "77": 5, "x1": 1}
    sent = [line(k, "20240601-1" if k % 2 else "20240601-2", f"{i};?;?;?;?") for k, i in enumerate(i for i, n in unknown.items() for _ in range(n))]
    data = PLAN_DICTS | {
        "stored_students": [pupil(i) for i in known],
        "student_lines": [line(900, "20240601-2", "1325;Ewa Lis;1A;2010-02-02"), line(901, "20240601-2", "1236;;1A;2010-02-02")],
        "grade_lines": sent[:5],
        "semester_grade_lines": sent[5:],
    }
    found = identity.suggest_pupil_ids(spark, write_tables(spark, str(tmp_path), data))
    # 1235: a changed digit (1234), an extra one (12345), none for 1243.  1324: swapped digits (1234), one changed (1325), one missing (134).
    want = [(1235, 1234, 2, 1), (1235, 1325, 2, 1), (1235, 12345, 2, 1), (1324, 134, 1, 0), (1324, 1234, 1, 0), (1324, 1325, 1, 1)]
    assert rows(found) == sorted(want, key=repr)


def test_records_of_one_pupil_are_linked(spark):
    day, other = dt.date(2010, 1, 1), dt.date(2010, 1, 2)
    names = [
        (1, "Łucja Żak-Nowak", day), (5, "LUCJA ZAK NOWAK", day), (4, "Lucja Zk-Nowak", day), (3, "Lucja Z-Nowak", day),
        (6, "Łucja Żak-Nowak", other), (7, "Jan Kos", day), (8, "Jan Kot", other), (9, "Ja", other), (10, None, day), (11, None, day), (12, "Jan Kos", None),
        (20, "Aabb", other), (21, "aaBB", other), (22, "Aabb ", other), (2, "Áabb", other),
    ]
    found = identity.linked_records(spark.createDataFrame(names, "student_id long, full_name string, birth_date date"))
    # The space in 5 is dropped, so it lacks the hyphen; 3 is linked through 4.
    assert rows(found) == sorted([(i, 1) for i in (1, 3, 4, 5)] + [(i, 2) for i in (2, 20, 21, 22)], key=repr)


def test_grades_on_the_day_of_printing(spark, tmp_path):
    late = dt.datetime(2025, 3, 1)
    data = PLAN_DICTS | {
        "stored_students": [pupil(7)],
        "stored_grades": [(7, "2023/2024", "MAT", 3, dt.date(2024, 6, 1), "b0", STAMP), (7, "1999/2000", "MAT", 3, dt.date(2000, 6, 1), "b0", STAMP)],
        # Pupil 8 is known from another delivery.
        "student_lines": [line(1, "20250601-1", "8;Ewa Lis;1A;2010-02-02")],
        "grade_lines": [
            line(2, "20240601-1", "7;2023/2024;MAT;4;2024-06-01"), line(3, "20240901-1", "7;2023/2024;MAT;2;2024-08-30"),
            line(4, "20240901-1", "8;2023/2024;BIO;5;2024-07-01"), line(5, "20240601-1", "8;2023/2024;MAT;5;2024-06-30", late),
            line(6, "20240601-1", "9;2023/2024;MAT;5;2024-06-30"), line(7, "20240601-1", "7;2023/2024;MAT;9;2024-06-30"),
        ],
        "semester_grade_lines": [line(8, "20240201-1", "7;2023/2024;BIO;6;2024-01-20", late)],
    }
    root = write_tables(spark, str(tmp_path), data)
    printed = dt.date(2024, 6, 30)
    assert rows(certificates.grades_on_certificate_day(spark, root)) == [
        (7, "2023/2024", "BIO", printed, 6, dt.date(2024, 1, 20), 6),
        (7, "2023/2024", "MAT", printed, 4, dt.date(2024, 6, 1), 2),
        (8, "2023/2024", "MAT", printed, 5, printed, 5),
    ]
    assert [r[3:] for r in rows(certificates.grades_on_certificate_day(spark, root, (2, 1)))] == [(dt.date(2024, 2, 1), 6, dt.date(2024, 1, 20), 6)]


def test_leavers_get_their_last_grade_in_every_subject(spark, tmp_path):
    data = PLAN_DICTS | {
        "class_dict": [("1-7A", "Class 7A"), ("1-8A", "Class 8A")], "grade_scale": SCALE,
        "stored_students": [pupil(7, code="1-7A"), pupil(9)],
        "stored_grades": [(7, "2022/2023", s, 3, dt.date(2023, 6, 1), "b0", STAMP) for s in ("MAT", "BIO")],
        "student_lines": [
            line(1, "20230601-1", "7;Jan Kos;1-7A;2010-01-01"), line(2, "20240601-1", "7;Jan Kós;1-8A;2010-01-01"),
            line(3, "20240601-1", "8;Ewa Lis;1-8A;2010-02-02"), line(4, "20230601-1", "6;Iga Bąk;1-8A;2010-02-02"), line(5, "20240601-1", "6;Iga Bąk;1-7A;2010-02-02"),
        ],
        "grade_lines": [line(6, "20240601-1", "7;2023/2024;MAT;5;2024-06-01"), line(7, "20240601-1", "6;2023/2024;MAT;5;2024-06-01")],
    }
    (found,) = certificates.leaving_certificates(spark, write_tables(spark, str(tmp_path), data)).collect()
    assert found.student_id == 7
    assert list(json.loads(found.document).items()) == [
        ("student_id", 7), ("full_name", "Jan Kos"), ("class_name", "Class 8A"), ("birth_date", "2010-01-01"),
        ("grades", [
            {"subject": "Biology", "school_year": "2022/2023", "grade": 3, "label": "label 3"},
            {"subject": "Mathematics", "school_year": "2023/2024", "grade": 5, "label": "label 5"},
        ]),
    ]


def test_written_documents_are_compared_field_by_field(spark):
    document = lambda i, **new: json.dumps({"school_year": "2023/2024", "student_id": i, "name": "Ż", "grades": [{"a": 1, "b": 2}, {"a": 3, "b": 4}]} | new)
    expected = [document(i) for i in range(6)]
    reordered = '{ "grades" : [{"b":2,"a":1},{"b":4,"a":3}], "name":"\\u017b", "student_id":0,"school_year":"2023/2024"}'
    written = [
        reordered, document(1), document(1, name="ż"), document(2, grades=[{"a": 3, "b": 4}, {"a": 1, "b": 2}], more=None), document(3)[:-1], "[1]", "", "null",
        '{"student_id": 4}', document(9), document(9), document(5, name=None), '{"student_id": 5, "school_year": "2023/2024", "name": null}',
    ]
    frame = lambda texts, name: spark.createDataFrame([(t,) for t in texts], f"{name} string")
    year = "2023/2024"
    assert rows(certificates.document_findings(frame(written, "value"), frame(expected, "document"))) == sorted([
        *[(None, None, "unreadable", None)] * 5,
        (year, 1, "repeated", None), (year, 1, "different", "name"), (year, 2, "different", "grades"), (year, 2, "different", "more"),
        (year, 3, "missing", None), (year, 4, "missing", None), (year, 9, "unexpected", None),
        (year, 5, "repeated", None), (year, 5, "different", "name"), (year, 5, "different", "grades"),
    ], key=repr)


def test_rules_from_a_table(spark, tmp_path):
    data = PLAN_DICTS | {
        "student_lines": [line(1, "b", "7;Jan Kos;1A;2010-01-01"), line(2, "b", "8;Cher;1A;x"), line(3, "b", "too;few"), line(4, "b", " ")],
        "grade_lines": [line(5, "b", "7;2023/2024;MAT;5;2024-06-01"), line(6, "b", "7;2023/2024;12;;2024-06-01")],
    }
    right = [(1, "students", "full_name LIKE '% %'"), (2, "grades", "grade < 6"), (3, "grades", "CAST(subject_code AS INT) / (grade - 5) IS NULL"), (4, "grades", "CAST(subject_code AS INT) = 12")]
    wrong = [
        (10, "grades", "grad > 0"), (11, "grades", "grade >"), (12, "marks", "true"), (13, "grades", "grade + 1"), (14, "grades", None), (15, None, "true"),
        (16, "grades", "count(*) > 0"), (17, "grades", "grade > 0 x"), (18, "grades", "grade > 0) OR (true"), (19, "students", "grade > 0"), (20, "grades", ""),
    ]
    root = write_tables(spark, str(tmp_path), data)
    check = lambda table: rows(rule_table.validate_by_rule_table(spark, root, spark.createDataFrame(table, rule_table.RULES)))
    findings = [(1, 2), (2, 6), (4, 5)]
    assert check(right + wrong) == sorted(findings + [(i, None) for i, _, _ in wrong], key=repr)
    assert check(right[1:3]) == [(2, 6)]
    assert spark.conf.get(rule_table.ANSI) == "true"


def test_missing_files_on_a_day(spark, tmp_path):
    data = PLAN_DICTS | {
        "class_dict": [("1-8A", "x"), ("1-8B", "x"), ("2-1A", "x")],
        "student_lines": [line(1, "20240620-1", "?", dt.datetime(2024, 7, 1, 23, 59)), line(2, "20230905-1", "?")],
        "grade_lines": [line(3, "20240620-1", "?", dt.datetime(2024, 7, 2)), line(4, "20230620-1", "?"), line(5, "20230901-2", "?")],
        "semester_grade_lines": [line(6, "20240301-1", "?"), line(7, "20230201-1", "?", dt.datetime(2023, 2, 2))],
    }
    root = write_tables(spark, str(tmp_path), data)
    on = lambda *day: [(r[0], r[1], r[2]) for r in rows(schedule.missing_deliveries(spark, root, dt.date(*day)))]
    three = ["grades", "semester_grades", "students"]
    assert on(2023, 2, 28) == []
    assert on(2023, 3, 1) == [(2, "2022/2023", "semester_grades")]
    first = [(1, "2022/2023", "students"), (1, "2023/2024", "grades"), (1, "2023/2024", "semester_grades")]
    never = [(2, y, f) for y in ("2022/2023", "2023/2024") for f in three]
    assert on(2024, 7, 1) == sorted([(1, "2022/2023", "grades"), *first, *never])
    assert on(2024, 7, 2) == sorted([first[0], first[2], *never])
    assert len(schedule.missing_deliveries(spark, root).collect()) == 10


def test_unusual_deliveries(spark, tmp_path):
    marks = lambda batch, first, grades: [line(first + k, batch, f"7;2023/2024;S{k};{g};2024-06-01") for k, g in enumerate(grades)]
    data = PLAN_DICTS | {
        "subject_dict": [(f"S{k}", "x") for k in range(40)], "stored_students": [pupil(7)],
        "grade_lines": marks("20220620-1", 0, [5] * 20) + marks("20230625-1", 100, [4, 5]) + marks("20240620-1", 200, [1] * 20 + [5] * 2)
        + marks("20240910-1", 300, [1]) + marks("20230620-2", 400, [1]),
    }
    found = rows(schedule.unusual_deliveries(spark, write_tables(spark, str(tmp_path), data)))
    assert [(b, n, m, flag) for b, n, m, _, flag in found] == [("20230625-1", 2, 20, False), ("20240620-1", 22, 22, True)]
    assert [r[3] for r in found] == pytest.approx([0.5, 20 / 22])


def test_resent_files_are_flagged_once_over_restarts(spark, tmp_path):
    root, folder = str(tmp_path / "tables"), str(tmp_path / "watch")
    at = lambda day: dt.datetime(2024, 7, day)
    arrival = lambda day, texts, file="a": [line(0, "b", t, at(day), file, no) for no, t in texts]
    for name in ("grade_lines", "semester_grade_lines"):
        spark.createDataFrame(arrival(1, [(1, "x")]), LINES).write.parquet(f"{root}/{name}.parquet")
    land = lambda found: spark.createDataFrame(found, LINES).coalesce(1).write.mode("append").parquet(f"{root}/student_lines.parquet")
    land(arrival(1, [(1, "x"), (2, "y"), (2, "y")]) + arrival(2, [(2, "y"), (1, "x"), (2, "y")]))
    same = ("students", "a", at(2), at(1), False)
    assert rows(watch_resent_files(spark, root, folder)) == [same]
    # The third arrival is spread over two files, of which the first lands with a new file.
    land(arrival(9, [(1, "x")]) + arrival(9, [(1, "x")], "b"))
    watch_resent_files(spark, root, folder).collect()
    land(arrival(9, [(2, "y"), (2, "Y")]))
    want = [same, ("students", "a", at(9), at(2), True)]
    assert rows(watch_resent_files(spark, root, folder)) == want == rows(watch_resent_files(spark, root, folder))
