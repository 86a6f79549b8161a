"""Loading many deliveries at once equals loading them one by one, and load laws hold."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import PLAN_DICTS, lines, plan_text, write_tables
from recordflow.functions.joins import AT, dealt, dealt_copies
from recordflow.plans import load
from recordflow.plans.feeds import GRADES, STUDENTS
from recordflow.plans.load import load_all_batches, load_delivery, load_every_delivery, open_store, run_load
from recordflow.plans.validation import checked_both, checked_grades, with_duplicates
from recordflow.sinks.tables import materialize
from recordflow.sources.tables import SchoolTables

# Made-up deliveries: a pupil first sent after their grades (b1 -> b3), a grade key
# sent by two deliveries (first wins), an already stored pupil and grade, repeated
# and re-sent lines, and a pupil whose class changes between deliveries.
PUPILS = {
    "b1": ["10;Anna Nowak;1A;2010-01-01", "11;Jan Kos;1A;2010-02-02", "11;Jan Kos;1A;2010-02-02"],
    "b2": ["12;Ewa Lis;1A;2010-03-03", "10;Anna Nowak;1B;2010-01-01", "13;;1A;2010-04-04"],
    "b3": ["14;Piotr Wróbel;1A;2010-05-05", "12;Ewa Lis;1A;2010-03-03"],
}
MARKS = {
    "b1": [
        "10;2023/2024;MAT;5;2024-06-10",
        "14;2023/2024;MAT;4;2024-06-10",
        "99;2023/2024;BIO;3;2024-06-10",
        "10;2023/2024;BIO;2;2024-01-10",
        "10;2023/2024;BIO;3;2024-06-10",
    ],
    "b2": [
        "10;2023/2024;MAT;2;2024-06-20",
        "12;2023/2024;MAT;6;2024-06-20",
        "11;2023/2024;BIO;x;2024-06-20",
        "11;2022/2023;BIO;4;2023-06-20",
    ],
    "b3": [
        "14;2023/2024;MAT;4;2024-06-10",
        "00014;2023/2024;BIO;5;2024-06-11",
        "99;2023/2024;MAT;5;2024-06-12",
        "12;2023/2024;MAT;1;2024-06-21",
    ],
}


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    import datetime as dt

    root = str(tmp_path_factory.mktemp("deliveries"))
    data = dict(PLAN_DICTS)
    data["student_lines"] = lines("uczniowie.txt", PUPILS, 1)
    data["grade_lines"] = lines("oceny.txt", MARKS, 1000)
    stamp = dt.datetime(2023, 6, 30)
    data["stored_students"] = [(99, "Catch All", "1A", dt.date(1900, 1, 1), "b0", stamp)]
    data["stored_grades"] = [(99, "2023/2024", "BIO", 2, dt.date(2023, 6, 1), "b0", stamp)]
    return write_tables(spark, root, data)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_all_at_once_equals_one_by_one(spark, deliveries, tmp_path):
    at_once = open_store(spark, deliveries, str(tmp_path / "at_once"))
    counts = {(r.batch_id, r.feed): tuple(r)[2:] for r in load_every_delivery(at_once).collect()}

    one_by_one = open_store(spark, deliveries, str(tmp_path / "one_by_one"))
    expected = {}
    for batch in ["b1", "b2", "b3"]:
        for r in load_delivery(one_by_one, batch).collect():
            expected[(batch, r.feed)] = tuple(r)[1:]
    assert counts == expected

    for feed in (STUDENTS, GRADES):
        cols = [*feed.field_names, "batch_id"]
        assert _rows(at_once.target(feed), cols) == _rows(one_by_one.target(feed), cols)
        err_cols = ["line_id", "error_code", "column_name", "batch_id"]
        assert _rows(at_once.errors(feed), err_cols) == _rows(one_by_one.errors(feed), err_cols)


def test_load_laws(spark, deliveries, tmp_path):
    store = open_store(spark, deliveries, str(tmp_path / "laws"))
    counts = load_every_delivery(store).collect()
    for r in counts:
        assert r.staged == r.rejected + r.existing + r.inserted
    tables = SchoolTables(spark, deliveries)
    for feed in (STUDENTS, GRADES):
        inserted = sum(r.inserted for r in counts if r.feed == feed.name)
        target = store.target(feed)
        assert target.count() == tables[feed.target_table].count() + inserted
        assert target.groupBy(*feed.key).count().where("count > 1").count() == 0
    pupils = store.target(STUDENTS).select("student_id")
    assert store.target(GRADES).join(pupils, "student_id", "left_anti").count() == 0
    # the late pupil 14 is known to b3's grades but not to b1's
    b1 = store.errors(GRADES).where((F.col("batch_id") == "b1") & (F.col("error_code") == "UNKNOWN_PARENT"))
    assert sorted(r.raw_line for r in b1.collect()) == ["14;2023/2024;MAT;4;2024-06-10"]


def test_replay_after_stop_duplicates_nothing(spark, deliveries, tmp_path):
    once = open_store(spark, deliveries, str(tmp_path / "once"))
    plain = {r.feed: tuple(r)[1:] for r in load_delivery(once, "b2").collect()}

    stopped = open_store(spark, deliveries, str(tmp_path / "stopped"))
    load_delivery(stopped, "b2", stop_after_students=True)
    rerun = {r.feed: tuple(r)[1:] for r in load_delivery(stopped, "b2").collect()}
    s = plain["students"]
    assert rerun["students"] == (s[0], s[1], s[2] + s[3], 0)
    assert rerun["grades"] == plain["grades"]
    for feed in (STUDENTS, GRADES):
        cols = [*feed.field_names, "batch_id"]
        assert _rows(stopped.target(feed), cols) == _rows(once.target(feed), cols)
        err_cols = ["line_id", "error_code", "column_name", "batch_id"]
        assert _rows(stopped.errors(feed), err_cols) == _rows(once.errors(feed), err_cols)
        stg = ["line_id", "raw_line", "is_malformed"]
        assert _rows(stopped.staging(feed), stg) == _rows(once.staging(feed), stg)


def test_loading_all_keeps_what_earlier_loads_appended(spark, deliveries, tmp_path):
    """One delivery is loaded, then all deliveries of tables that hold only another one, into the same folder."""
    folder, second = str(tmp_path / "targets"), str(tmp_path / "second")
    run_load(spark, deliveries, "b1", folder).collect()
    data = dict(PLAN_DICTS)
    data["student_lines"] = lines("uczniowie.txt", {"b2": PUPILS["b2"]}, 5000)
    data["grade_lines"] = lines("oceny.txt", {"b2": MARKS["b2"]}, 6000)
    data["stored_students"] = [(99, "Catch All", "1A", dt.date(1900, 1, 1), "b0", dt.datetime(2023, 6, 30))]
    load_all_batches(spark, write_tables(spark, second, data), folder).collect()
    store = open_store(spark, second, folder)
    assert _rows(store.added(GRADES), ["student_id", "subject_code", "grade"]) == [(10, "BIO", 3), (10, "MAT", 5), (11, "BIO", 4), (12, "MAT", 6)]
    assert {r.batch_id for r in store.errors(GRADES).select("batch_id").distinct().collect()} == {"b1", "b2"}


def test_number_of_jobs_does_not_depend_on_deliveries_that_lost_their_errors(spark, tmp_path):
    """A delivery without errors replaces the rows of its earlier, faulty version; so do many, with the same jobs."""
    jobs = {}
    for count in (2, 9):
        faulty = lines("g", {f"2024060{k}-1": ["x;;"] for k in range(count)}, 1)
        sound = lines("g", {f"2024060{k}-1": [f"7;2023/2024;MAT;{1 + k % 6};2024-06-01"] for k in range(count)}, 1)
        pupils = [(7, "Jan Kos", "1A", dt.date(2010, 2, 2), "b0", dt.datetime(2020, 1, 1))]
        folder, group = str(tmp_path / f"targets{count}"), f"load of {count}"
        for version, rows in (("faulty", faulty), ("sound", sound)):
            root = write_tables(spark, str(tmp_path / f"{version}{count}"), PLAN_DICTS | {"grade_lines": rows, "stored_students": pupils})
            spark.sparkContext.setJobGroup(f"{group} {version}", "")
            load_all_batches(spark, root, folder)
            found = open_store(spark, root, folder).errors(GRADES).count()
            assert found == (count if version == "faulty" else 0)
        jobs[count] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{group} sound"))
    spark.sparkContext.setJobGroup("", "")
    assert jobs[2] == jobs[9] > 0


def test_grade_lines_move_once(spark, deliveries, tmp_path, monkeypatch):
    """Lines are moved to their pupil, and not again by line to bring verdicts back."""
    plans = {}

    def keep_plan(df, name, folder=None):
        plans[name] = plan_text(df, "simple")
        return materialize(df, name, folder)

    monkeypatch.setattr(load, "materialize", keep_plan)
    load.settle_all(open_store(spark, deliveries, str(tmp_path / "moves")))
    above_lines = plans["settled_grades"].split("Union")[0]
    assert above_lines.count("Exchange") == above_lines.count(" Sort ") == 1
    assert "hashpartitioning(line_id" not in plans["settled_grades"]


def test_lines_of_one_pupil_are_dealt_over_tasks(spark):
    rows = spark.range(4000).select(F.lit(7).cast("long").alias("pupil"), (F.col("id") % 100).alias("subject"), "id")
    moved = dealt(rows, "pupil", ["subject"], F.col("id"), 64).withColumn("task", F.spark_partition_id())
    assert moved.select("task").distinct().count() > 2
    assert moved.groupBy("subject").agg(F.countDistinct("task").alias("n")).where("n > 1").count() == 0
    known = spark.createDataFrame([(7, True)], "pupil long, known boolean")
    assert moved.join(dealt_copies(known, "pupil", 64), [AT, "pupil"]).count() == 4000
    # A place is named by a small number, which compresses well; only rows without a pupil need more.
    assert moved.where("pupil is not null").select(AT).distinct().count() <= 8


def test_error_reports_move_grade_lines_once(spark, deliveries, tmp_path):
    """One move brings lines to stored and delivered pupils and to their duplicates, and errors are those of the plain check."""
    tables = SchoolTables(spark, deliveries)
    _, grades = checked_both(tables, folder=str(tmp_path / "work"))
    assert plan_text(with_duplicates(grades, GRADES), "simple").split("Union")[0].count("Exchange") == 1
    assert _rows(grades, ["line_id", "errors"]) == _rows(checked_grades(tables), ["line_id", "errors"])
