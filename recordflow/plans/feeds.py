"""The two school feeds, their checks and their survivor rules.

Pupil lines read ``student_id;full_name;class_code;birth_date`` and grade lines
``student_id;school_year;subject_code;grade;graded_on``, ``;``-separated with
``"`` quotes.  Every field is required.  Each column gets at most the first failing
of, in order: REQUIRED, BAD_FORMAT, OUT_OF_RANGE, UNKNOWN_CODE, UNKNOWN_PARENT.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.joins import hot_keys
from recordflow.operators.convert import convert_fields
from recordflow.operators.dedupe import Order
from recordflow.operators.match import lookup_dictionary
from recordflow.operators.parse import read_text_records, spread_fields
from recordflow.operators.validate import ERRORS, Rule, error, validate_records
from recordflow.sources.tables import SchoolTables

# The lowest and highest grade of the Polish school scale.
GRADE_MIN, GRADE_MAX = 1, 6


@dataclass(frozen=True)
class Feed:
    """One kind of delivered text file."""

    name: str
    lines_table: str
    fields: dict[str, str]
    key: tuple[str, ...]
    survivor_order: Order
    target_table: str
    separator: str = ";"
    quote: str = '"'

    @property
    def field_names(self) -> list[str]:
        return list(self.fields)


STUDENTS = Feed(
    name="students",
    lines_table="student_lines",
    fields={"student_id": "id", "full_name": "text", "class_code": "text", "birth_date": "date"},
    key=("student_id",),
    survivor_order=[("full_name", "asc"), ("class_code", "asc"), ("birth_date", "asc"), ("line_id", "asc")],
    target_table="stored_students",
)

GRADES = Feed(
    name="grades",
    lines_table="grade_lines",
    fields={
        "student_id": "id",
        "school_year": "text",
        "subject_code": "text",
        "grade": "int",
        "graded_on": "date",
    },
    key=("student_id", "school_year", "subject_code"),
    survivor_order=[("graded_on", "desc"), ("grade", "desc"), ("line_id", "asc")],
    target_table="stored_grades",
)


def feed_lines(tables: SchoolTables, feed: Feed, batch_id: str | None = None) -> DataFrame:
    """The feed's raw lines, optionally one delivery's (the filter reaches the scan)."""
    lines = tables[feed.lines_table]
    if batch_id is not None:
        lines = lines.where(F.col("batch_id") == F.lit(batch_id))
    return lines


def earliest_delivery(tables: SchoolTables, table: str = "grade_lines") -> str:
    """The earliest delivery id of a feed (the default delivery of one-delivery jobs)."""
    return tables[table].agg(F.min("batch_id")).first()[0]


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Non-blank lines with ``fields`` and ``is_malformed``."""
    return read_text_records(lines, len(feed.fields), separator=feed.separator, quote=feed.quote)


def typed_lines(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Parsed lines with ``raw_<field>`` text and typed ``<field>`` columns."""
    raw = spread_fields(parsed, feed.field_names, prefix="raw_")
    return convert_fields(raw, feed.fields)


def _required(name: str) -> Rule:
    return Rule("REQUIRED", name, F.col(f"raw_{name}").isNull())


def _bad_format(name: str) -> Rule:
    return Rule("BAD_FORMAT", name, F.col(name).isNull())


def validate_students(typed: DataFrame, class_dict: DataFrame) -> DataFrame:
    """Pupil lines with ``errors`` (DUPLICATE_KEY is decided later, per delivery)."""
    df = lookup_dictionary(
        typed, class_dict, "class_code", "class_code", "class_name", "class_known", F.col("line_id")
    )
    rules = [
        _required("student_id"),
        _bad_format("student_id"),
        _required("full_name"),
        _required("class_code"),
        Rule("UNKNOWN_CODE", "class_code", ~F.col("class_known")),
        _required("birth_date"),
        _bad_format("birth_date"),
    ]
    return validate_records(df, rules, malformed=F.col("is_malformed"))


ParentCheck = Callable[[DataFrame], DataFrame]


def validate_grades(
    typed: DataFrame, year_dict: DataFrame, subject_dict: DataFrame, parents: ParentCheck
) -> DataFrame:
    """Grade lines with ``errors``; ``parents`` adds the ``parent_known`` flag.

    A line's own errors are found before its pupil is looked up, so the lookup moves no field as text beside its value.
    """
    df = lookup_dictionary(
        typed, year_dict, "school_year", "school_year", "starts_on", "year_known", F.col("line_id")
    ).drop("starts_on")
    df = lookup_dictionary(
        df, subject_dict, "subject_code", "subject_code", "subject_name", "subject_known", F.col("line_id")
    )
    rules = [
        _required("student_id"),
        _bad_format("student_id"),
        _required("school_year"),
        Rule("UNKNOWN_CODE", "school_year", ~F.col("year_known")),
        _required("subject_code"),
        Rule("UNKNOWN_CODE", "subject_code", ~F.col("subject_known")),
        _required("grade"),
        _bad_format("grade"),
        Rule("OUT_OF_RANGE", "grade", ~F.col("grade").between(GRADE_MIN, GRADE_MAX)),
        _required("graded_on"),
        _bad_format("graded_on"),
    ]
    df = parents(validate_records(df, rules, malformed=F.col("is_malformed")))
    # The pupil id is the first field, so its error comes first; a line without a readable id has one already.
    orphan = ~F.col("is_malformed") & F.col("student_id").isNotNull() & ~F.col("parent_known")
    unknown = F.array(error("UNKNOWN_PARENT", "student_id")).cast(ERRORS)
    return df.withColumn("errors", F.when(orphan, F.concat(unknown, "errors")).otherwise(F.col("errors")))


# Session setting: pupil ids carried by at least this many grade lines are split
# explicitly in the parent check (unset: adaptive execution splits skewed tasks).
HOT_KEY_SETTING = "spark.recordflow.hotKeyRows"


def hot_pupils(df: DataFrame) -> DataFrame | None:
    """Pupil ids of ``df`` heavy enough to split, when the session asks for it."""
    rows = df.sparkSession.conf.get(HOT_KEY_SETTING, None)
    if not rows:
        return None
    return hot_keys(df, ["student_id"], min_rows=int(rows))


def no_errors(df: DataFrame) -> DataFrame:
    return df.where(F.size("errors") == 0)


# ---------------------------------------------------------------- reference SQL
#
# The same rules written as plain SQL over the tables registered as views by name
# (DuckDB dialect).  Tests run it beside the Spark jobs and compare results.  The
# quote-aware split works differently here: the line is cut at every quote, and
# separators in the odd-numbered pieces (outside quotes) are the field breaks.

_BLANKS = "' ' || chr(9)"


def _sql_piece(p: str) -> str:
    t = f"trim({p}, {_BLANKS})"
    return (
        f"nullif(CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
        f"THEN trim(replace(substring({t}, 2, length({t}) - 2), '\"\"', '\"'), {_BLANKS}) "
        f"ELSE {t} END, '')"
    )


def _sql_parsed(prefix: str, table: str, names: list[str]) -> str:
    raw = ", ".join(f"fields[{i + 1}] AS raw_{n}" for i, n in enumerate(names))
    return f"""{prefix}_clean AS (
  SELECT line_id, batch_id, source_file, line_no, received_at, raw_line,
         regexp_replace(regexp_replace(raw_line, '^\\x{{FEFF}}', ''), '\\r$', '') AS clean
  FROM {table}),
{prefix}_parsed AS (
  SELECT * EXCLUDE (clean, pieces),
         list_transform(pieces, lambda p: {_sql_piece('p')}) AS fields
  FROM (SELECT *, string_split(array_to_string(list_transform(string_split(clean, '"'),
               lambda s, i: CASE WHEN i % 2 = 1 THEN replace(s, ';', chr(31)) ELSE s END), '"'),
               chr(31)) AS pieces
        FROM {prefix}_clean WHERE trim(clean, {_BLANKS}) <> '')),
{prefix}_raw AS (
  SELECT *, len(fields) <> {len(names)} AS is_malformed, {raw} FROM {prefix}_parsed)"""


def _sql_id(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,18}}') THEN CAST({c} AS BIGINT) END"


def _sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,9}}') THEN CAST({c} AS INTEGER) END"


def _sql_date(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substring({c}, 1, 4) <> '0000' "
        f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
    )


def _sql_err(code: str, column: str | None) -> str:
    col = f"'{column}'" if column else "NULL::VARCHAR"
    return f"{{'error_code': '{code}', 'column_name': {col}}}"


def _sql_errors(cases: list[str]) -> str:
    return (
        f"CASE WHEN is_malformed THEN [{_sql_err('MALFORMED_LINE', None)}] "
        f"ELSE list_filter([{', '.join(cases)}], lambda e: e IS NOT NULL) END"
    )


# How a grade's pupil becomes known, as a condition on grade line ``t``.
SQL_PARENT_SAME_DELIVERY = "s.batch_id = t.batch_id"
SQL_PARENT_BY_BATCH_ORDER = "s.batch_id <= t.batch_id"
SQL_PARENT_BY_ARRIVAL = "s.received_at <= t.received_at"
SQL_PARENT_ANYWHERE = "TRUE"


# Both kinds of grade files.
SQL_EVERY_GRADE_LINE = "(SELECT * FROM grade_lines UNION ALL SELECT * FROM semester_grade_lines)"


def checked_lines_sql(
    group: str = "batch_id", parent: str = SQL_PARENT_SAME_DELIVERY, grade_lines: str = "grade_lines"
) -> str:
    """CTEs of parsed, typed and checked lines of both feeds and their survivor marks.

    ``group`` names the delivery columns that de-duplication works within;
    ``parent`` is the condition under which a valid pupil line ``s`` makes grade
    line ``t``'s pupil known (besides being stored).
    """
    return f"""{_sql_parsed('s', 'student_lines', STUDENTS.field_names)},
s_typed AS (
  SELECT *, {_sql_id('raw_student_id')} AS student_id, raw_full_name AS full_name,
         raw_class_code AS class_code, {_sql_date('raw_birth_date')} AS birth_date
  FROM s_raw),
s_checked AS (
  SELECT *, {_sql_errors([
      f"CASE WHEN raw_student_id IS NULL THEN {_sql_err('REQUIRED', 'student_id')} "
      f"WHEN student_id IS NULL THEN {_sql_err('BAD_FORMAT', 'student_id')} END",
      f"CASE WHEN raw_full_name IS NULL THEN {_sql_err('REQUIRED', 'full_name')} END",
      f"CASE WHEN raw_class_code IS NULL THEN {_sql_err('REQUIRED', 'class_code')} "
      f"WHEN NOT EXISTS (SELECT 1 FROM class_dict d WHERE d.class_code = t.class_code) "
      f"THEN {_sql_err('UNKNOWN_CODE', 'class_code')} END",
      f"CASE WHEN raw_birth_date IS NULL THEN {_sql_err('REQUIRED', 'birth_date')} "
      f"WHEN birth_date IS NULL THEN {_sql_err('BAD_FORMAT', 'birth_date')} END",
  ])} AS errors
  FROM s_typed t),
s_marked AS (
  SELECT *, row_number() OVER (PARTITION BY {group}, student_id
                               ORDER BY full_name, class_code, birth_date, line_id) = 1 AS is_survivor
  FROM s_checked WHERE len(errors) = 0),
{_sql_parsed('g', grade_lines, GRADES.field_names)},
g_typed AS (
  SELECT *, {_sql_id('raw_student_id')} AS student_id, raw_school_year AS school_year,
         raw_subject_code AS subject_code, {_sql_int('raw_grade')} AS grade,
         {_sql_date('raw_graded_on')} AS graded_on
  FROM g_raw),
g_checked AS (
  SELECT *, {_sql_errors([
      f"CASE WHEN raw_student_id IS NULL THEN {_sql_err('REQUIRED', 'student_id')} "
      f"WHEN student_id IS NULL THEN {_sql_err('BAD_FORMAT', 'student_id')} "
      f"WHEN NOT (EXISTS (SELECT 1 FROM stored_students p WHERE p.student_id = t.student_id) "
      f"OR EXISTS (SELECT 1 FROM s_checked s WHERE len(s.errors) = 0 AND {parent} "
      f"AND s.student_id = t.student_id)) THEN {_sql_err('UNKNOWN_PARENT', 'student_id')} END",
      f"CASE WHEN raw_school_year IS NULL THEN {_sql_err('REQUIRED', 'school_year')} "
      f"WHEN NOT EXISTS (SELECT 1 FROM year_dict d WHERE d.school_year = t.school_year) "
      f"THEN {_sql_err('UNKNOWN_CODE', 'school_year')} END",
      f"CASE WHEN raw_subject_code IS NULL THEN {_sql_err('REQUIRED', 'subject_code')} "
      f"WHEN NOT EXISTS (SELECT 1 FROM subject_dict d WHERE d.subject_code = t.subject_code) "
      f"THEN {_sql_err('UNKNOWN_CODE', 'subject_code')} END",
      f"CASE WHEN raw_grade IS NULL THEN {_sql_err('REQUIRED', 'grade')} "
      f"WHEN grade IS NULL THEN {_sql_err('BAD_FORMAT', 'grade')} "
      f"WHEN grade NOT BETWEEN {GRADE_MIN} AND {GRADE_MAX} THEN {_sql_err('OUT_OF_RANGE', 'grade')} END",
      f"CASE WHEN raw_graded_on IS NULL THEN {_sql_err('REQUIRED', 'graded_on')} "
      f"WHEN graded_on IS NULL THEN {_sql_err('BAD_FORMAT', 'graded_on')} END",
  ])} AS errors
  FROM g_typed t),
g_marked AS (
  SELECT *, row_number() OVER (PARTITION BY {group}, student_id, school_year, subject_code
                               ORDER BY graded_on DESC, grade DESC, line_id) = 1 AS is_survivor
  FROM g_checked WHERE len(errors) = 0)"""


# Checked lines of every delivery, each delivery on its own.
CHECKED_LINES_SQL = checked_lines_sql()
# Checked lines of all deliveries and both kinds of grade files, with the pupils of any delivery.
ALL_CHECKED_LINES_SQL = checked_lines_sql(parent=SQL_PARENT_ANYWHERE, grade_lines=SQL_EVERY_GRADE_LINE)
