"""A hand-written delivery case with every error code, quoting, non-ASCII text,
a second delivery, a replay and exact JSON documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import PLAN_DICTS, lines, write_tables
from recordflow.plans.documents import certificate_documents, filter_school_year_df
from recordflow.plans.feeds import GRADES, STUDENTS
from recordflow.plans.load import open_store, run_load

# Made-up pupils and grades of two deliveries.
PUPILS = {
    "b1": [
        "1;Zofia Żak;1A;2010-03-04",
        '2;"Lee; Sam";1A;2010-07-21',
        "3;;9Z;2010-02-30",
        "4;Short Line",
        "1;Zofia Żak;1A;2010-03-04",
        "5; Kim Park ;1A;2010-11-30",
    ]
}
MARKS = {
    "b1": [
        "1;2023/2024;MAT;4;2024-01-15",
        "1;2023/2024;MAT;5;2024-06-10",
        "1;2023/2024;BIO;6;2024-06-11",
        "1;2022/2023;MAT;3;2023-06-12",
        "",
        "2;2023/2024;MAT;2;2024-06-10",
        "2;2023/2024;BIO;7;2024-06-11",
        "2;2023/2024;ART;4.5;2024-06-12",
        "3;2023/2024;MAT;4;2024-06-10",
        "5;2023/2024;MAT;4;2024-06-10;extra",
    ],
    "b2": ["1;2023/2024;MAT;1;2024-06-20", "2;2023/2024;BIO;4;2024-06-11"],
}

DOCS = [
    '{"school_year":"2023/2024","student_id":1,"full_name":"Zofia Żak","class_name":"Class 1A",'
    '"birth_date":"2010-03-04","grades":[{"subject":"Biology","grade":6,"label":"excellent"},'
    '{"subject":"Mathematics","grade":5,"label":"very good"}]}',
    '{"school_year":"2023/2024","student_id":2,"full_name":"Lee; Sam","class_name":"Class 1A",'
    '"birth_date":"2010-07-21","grades":[{"subject":"Biology","grade":4,"label":"good"},'
    '{"subject":"Mathematics","grade":2,"label":"pass"}]}',
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    data = dict(PLAN_DICTS)
    data["student_lines"] = lines("uczniowie.txt", PUPILS, 1)
    data["grade_lines"] = lines("oceny.txt", MARKS, 1000)
    return write_tables(spark, root, data)


def counts(df):
    return {r.feed: (r.staged, r.rejected, r.existing, r.inserted) for r in df.collect()}


def test_two_deliveries_replay_and_documents(spark, golden):
    folder = f"{golden}/store"
    first = counts(run_load(spark, golden, "b1", folder))
    assert first == {"students": (6, 3, 0, 3), "grades": (9, 5, 0, 4)}

    store = open_store(spark, golden, folder)
    errs = store.errors(STUDENTS).where(F.col("batch_id") == "b1").collect()
    by_line = {}
    for e in errs:
        by_line.setdefault(e.raw_line, set()).add((e.error_code, e.column_name))
    assert by_line == {
        "3;;9Z;2010-02-30": {
            ("REQUIRED", "full_name"),
            ("UNKNOWN_CODE", "class_code"),
            ("BAD_FORMAT", "birth_date"),
        },
        "4;Short Line": {("MALFORMED_LINE", None)},
        "1;Zofia Żak;1A;2010-03-04": {("DUPLICATE_KEY", None)},
    }
    grade_errs = {(e.raw_line, e.error_code) for e in store.errors(GRADES).collect()}
    assert grade_errs == {
        ("1;2023/2024;MAT;4;2024-01-15", "DUPLICATE_KEY"),
        ("2;2023/2024;BIO;7;2024-06-11", "OUT_OF_RANGE"),
        ("2;2023/2024;ART;4.5;2024-06-12", "UNKNOWN_CODE"),
        ("2;2023/2024;ART;4.5;2024-06-12", "BAD_FORMAT"),
        ("3;2023/2024;MAT;4;2024-06-10", "UNKNOWN_PARENT"),
        ("5;2023/2024;MAT;4;2024-06-10;extra", "MALFORMED_LINE"),
    }

    second = counts(run_load(spark, golden, "b2", folder))
    assert second == {"students": (0, 0, 0, 0), "grades": (2, 0, 1, 1)}
    again = counts(run_load(spark, golden, "b2", folder))
    assert again == {"students": (0, 0, 0, 0), "grades": (2, 0, 2, 0)}

    tables = store.tables
    grades = store.target(GRADES)
    keys = grades.groupBy("student_id", "school_year", "subject_code").count()
    assert keys.where("count > 1").count() == 0
    assert grades.count() == 5
    docs = certificate_documents(
        store.target(STUDENTS),
        filter_school_year_df(grades, "2023/2024"),
        tables["class_dict"],
        tables["subject_dict"],
        tables["grade_scale"],
    )
    assert sorted(r.document for r in docs.collect()) == DOCS
    none = certificate_documents(
        store.target(STUDENTS),
        filter_school_year_df(grades, "2030/2031"),
        tables["class_dict"],
        tables["subject_dict"],
        tables["grade_scale"],
    )
    assert none.count() == 0
