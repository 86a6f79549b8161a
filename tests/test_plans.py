"""The plans Spark runs: pruning, broadcast of small dictionaries, no Python in the hot path."""

from __future__ import annotations

import os
import re

import pytest
from helpers import plan_text
from recordflow.plans import certificates, documents, load, reports, validation
from recordflow.plans.feeds import GRADES
from recordflow.plans.load import open_store
from recordflow.sources.tables import SchoolTables

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_year_reaches_the_scan_and_dictionaries_are_broadcast(spark, small):
    plan = plan_text(documents.school_year_documents(spark, small))
    assert "EqualTo(school_year,2018/2019)" in plan.split("ReadSchema: struct<student_id:bigint,school_year")[0]
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<student_id:bigint,school_year:string,subject_code:string,grade:int>" in plan


def test_loaded_grades_are_pruned_by_year(spark, small, tmp_path):
    store = open_store(spark, small, str(tmp_path / "store"))
    load.load_delivery(store, load.first_batch(spark, small))
    plan = plan_text(documents.filter_school_year_df(store.added(GRADES), "2016/2017"))
    assert "PartitionFilters: [isnotnull(school_year" in plan
    assert "(school_year#" in plan and "= 2016/2017)" in plan


def test_existence_check_reads_only_key_columns(spark, small):
    plan = plan_text(validation.insert_if_absent(spark, small, "20170627-100000"))
    assert "ReadSchema: struct<student_id:bigint,school_year:string,subject_code:string>" in plan


def test_no_python_evaluation(spark, small):
    for df in (
        validation.validate_grade_lines(spark, small),
        validation.split_valid(spark, small),
        documents.all_year_documents(spark, small),
        reports.unknown_code_report(spark, small),
    ):
        plan = plan_text(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_survivors_are_combined_before_the_shuffle(spark, small):
    plan = plan_text(validation.split_valid(spark, small))
    # a partial aggregate runs before the exchange on the delivery and key
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
    assert "hashpartitioning(batch_id" in plan


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are between large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_are_split_in_generated_code(spark, small):
    plan = plan_text(validation.read_text_records(spark, small), "simple")
    generators = [line for line in plan.splitlines() if "Generate inline" in line]
    assert generators and not any("split(" in line for line in generators)


def test_pupils_of_certificate_grades_are_looked_up_after_their_lines_are_combined(spark, small, no_broadcast):
    plan = plan_text(certificates.grades_on_certificate_day(spark, small), "simple")
    assert "LeftSemi" in plan
    assert not re.search(r"hashpartitioning\(student_id#\d+L, __hash", plan)


def test_explicit_hot_pupil_split_keeps_results(spark, small):
    import oracle

    from recordflow.plans.feeds import HOT_KEY_SETTING

    want = oracle.rows_of_sql(oracle.connect(small), validation.VALIDATE_GRADE_LINES_SQL)
    spark.conf.set(HOT_KEY_SETTING, "50")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = validation.validate_grade_lines(spark, small)
        assert "Generate explode(CASE WHEN __hot" in plan_text(df, "extended")
        assert oracle.rows_of_spark(df) == want
        all_loads = load.load_all_batches(spark, small)
        assert oracle.rows_of_spark(all_loads) == oracle.rows_of_sql(oracle.connect(small), load.LOAD_ALL_BATCHES_SQL)
    finally:
        spark.conf.unset(HOT_KEY_SETTING)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_existence_check_reads_only_the_delivery_years(spark, small, tmp_path):
    from recordflow.plans.load import relevant_target
    from recordflow.plans.validation import checked_grades
    from recordflow.sources.tables import SchoolTables

    store = open_store(spark, small, str(tmp_path / "years"))
    load.load_delivery(store, load.first_batch(spark, small))
    checked = checked_grades(SchoolTables(spark, small), load.first_batch(spark, small))
    plan = plan_text(relevant_target(store, GRADES, checked))
    # appended rows: one directory per year; stored rows: the year filter is pushed
    assert "PartitionFilters: [isnotnull(school_year" in plan
    assert "PushedFilters: [IsNotNull(school_year)," in plan


def test_documents_do_not_depend_on_partitioning(spark, small):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in documents.all_year_documents(spark, small).collect()))
        assert results[0] == results[1]
        assert len(results[0]) > 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_quarantine_writes_grade_lines_only_once(spark, small, tmp_path):
    reports.rejected_line_report(spark, small, str(tmp_path))
    assert os.listdir(tmp_path / "_work") == ["checked_students"]


def test_error_summary_moves_no_raw_text(spark, small, no_broadcast):
    plan = plan_text(reports.error_summary(spark, small))
    assert "checked_grades" not in plan
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert moved and not any("raw_line" in columns for columns in moved)
