"""Every job compared with its reference SQL (DuckDB) on the small and the odd tables."""

from __future__ import annotations

import pytest

import oracle
from recordflow.plans import certificates, dictionaries, documents, history, identity, load, refresh, reports, schedule, sql_steps, validation
from recordflow.streaming import load as stream
from recordflow.streaming import resent

# (job, reference SQL) for each job that has one.
JOBS = [
    (documents.school_year_documents, documents.SCHOOL_YEAR_DOCUMENTS_SQL),
    (documents.all_year_documents, documents.ALL_YEAR_DOCUMENTS_SQL),
    (documents.write_documents, documents.WRITE_DOCUMENTS_SQL),
    (documents.filter_school_year, documents.FILTER_SCHOOL_YEAR_SQL),
    (documents.join_student_grades, documents.JOIN_STUDENT_GRADES_SQL),
    (documents.nest_grades, documents.NEST_GRADES_SQL),
    (documents.render_students, documents.RENDER_STUDENTS_SQL),
    (documents.students_without_grades, documents.STUDENTS_WITHOUT_GRADES_SQL),
    (history.pupil_class_history, history.PUPIL_CLASS_HISTORY_SQL),
    (documents.certificate_averages, documents.CERTIFICATE_AVERAGES_SQL),
    (refresh.documents_after_load, refresh.DOCUMENTS_AFTER_LOAD_SQL),
    (refresh.documents_changed_by_batch, refresh.DOCUMENTS_CHANGED_BY_BATCH_SQL),
    (load.run_load, load.RUN_LOAD_SQL),
    (load.load_all_batches, load.LOAD_ALL_BATCHES_SQL),
    (load.replay_batch, load.REPLAY_BATCH_SQL),
    (load.load_target, load.LOAD_TARGET_SQL),
    (load.load_student_target, load.LOAD_STUDENT_TARGET_SQL),
    (load.stage_batch, load.STAGE_BATCH_SQL),
    (load.stage_student_batch, load.STAGE_STUDENT_BATCH_SQL),
    (stream.stream_load_students, stream.STREAM_LOAD_STUDENTS_SQL),
    (stream.stream_load_grades, stream.STREAM_LOAD_GRADES_SQL),
    (validation.read_text_records, validation.READ_TEXT_RECORDS_SQL),
    (validation.convert_fields, validation.CONVERT_FIELDS_SQL),
    (validation.convert_student_fields, validation.CONVERT_STUDENT_FIELDS_SQL),
    (validation.validate_student_lines, validation.VALIDATE_STUDENT_LINES_SQL),
    (validation.validate_grade_lines, validation.VALIDATE_GRADE_LINES_SQL),
    (validation.lookup_dictionary, validation.LOOKUP_DICTIONARY_SQL),
    (validation.dedupe_batch, validation.DEDUPE_BATCH_SQL),
    (validation.dedupe_student_batch, validation.DEDUPE_STUDENT_BATCH_SQL),
    (validation.split_valid, validation.SPLIT_VALID_SQL),
    (validation.check_exists, validation.CHECK_EXISTS_SQL),
    (validation.insert_if_absent, validation.INSERT_IF_ABSENT_SQL),
    (validation.log_errors, validation.LOG_ERRORS_SQL),
    (reports.error_summary, reports.ERROR_SUMMARY_SQL),
    (reports.rejected_line_report, reports.REJECTED_LINE_REPORT_SQL),
    (reports.unknown_code_report, reports.UNKNOWN_CODE_REPORT_SQL),
    (reports.orphan_grade_report, reports.ORPHAN_GRADE_REPORT_SQL),
    (reports.changed_student_conflicts, reports.CHANGED_STUDENT_CONFLICTS_SQL),
    (reports.changed_grade_conflicts, reports.CHANGED_GRADE_CONFLICTS_SQL),
    (reports.duplicate_key_report, reports.DUPLICATE_KEY_REPORT_SQL),
    (reports.target_integrity_check, reports.TARGET_INTEGRITY_CHECK_SQL),
    (dictionaries.dictionary_conflicts, dictionaries.DICTIONARY_CONFLICTS_SQL),
    (dictionaries.load_dictionary, dictionaries.LOAD_DICTIONARY_SQL),
    (sql_steps.run_sql_steps, sql_steps.RUN_SQL_STEPS_SQL),
    (identity.suggest_pupil_ids, identity.SUGGEST_PUPIL_IDS_SQL),
    (certificates.grades_on_certificate_day, certificates.GRADES_ON_CERTIFICATE_DAY_SQL),
    (resent.watch_resent_files, resent.WATCH_RESENT_FILES_SQL),
]

# Jobs whose results depend most on odd rows (NULLs, repeats, junk lines).
ODD_JOBS = {
    "read_text_records",
    "validate_student_lines",
    "validate_grade_lines",
    "dedupe_batch",
    "log_errors",
    "load_all_batches",
    "all_year_documents",
    "dictionary_conflicts",
}


def _compare(spark, root, job, sql):
    con = oracle.connect(root)
    got = oracle.rows_of_spark(job(spark, root))
    want = oracle.rows_of_sql(con, sql)
    assert got == want, oracle.diff(got, want)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_small_tables(spark, small, job, sql):
    _compare(spark, small, job, sql)


@pytest.mark.parametrize(
    "job,sql", [(j, s) for j, s in JOBS if j.__name__ in ODD_JOBS], ids=sorted(ODD_JOBS, key=[j.__name__ for j, _ in JOBS].index)
)
def test_odd_tables(spark, odd, job, sql):
    _compare(spark, odd, job, sql)
