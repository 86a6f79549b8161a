"""Continuous loads: files arriving in several runs, and a replayed micro-batch,
give the same inserted rows as one run and as the reference SQL."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import oracle
from helpers import PLAN_DICTS, lines, write_tables
from recordflow.plans.feeds import GRADES, STUDENTS
from recordflow.sources.tables import SchoolTables
from recordflow.streaming.load import (
    STREAM_LOAD_GRADES_SQL,
    STREAM_LOAD_STUDENTS_SQL,
    StreamStore,
    pupils_known_by_stream,
    run_stream,
)
from test_loads import MARKS, PUPILS

ARROW_LINES = pa.schema(
    [
        ("line_id", pa.int64()),
        ("batch_id", pa.string()),
        ("source_file", pa.string()),
        ("line_no", pa.int32()),
        ("received_at", pa.timestamp("us", tz="UTC")),
        ("raw_line", pa.string()),
    ]
)


def _deliveries(rows):
    """Rows grouped per (source_file, received_at), in arrival order."""
    groups = {}
    for r in rows:
        groups.setdefault((r[4], r[2]), []).append(r)
    return [groups[k] for k in sorted(groups)]


def _land(folder, deliveries):
    os.makedirs(folder, exist_ok=True)
    for rows in deliveries:
        name = f"{folder}/d{len(os.listdir(folder)):04d}.parquet"
        cols = list(zip(*rows))
        table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, ARROW_LINES)], schema=ARROW_LINES)
        pq.write_table(table, name)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream_tables"))
    import datetime as dt

    data = dict(PLAN_DICTS)
    pupils = lines("uczniowie.txt", PUPILS, 1)
    marks = lines("oceny.txt", MARKS, 1000)
    # the same grade file arrives again two days later with new line ids
    resent = [(r[0] + 500, r[1], r[2], r[3], r[4] + dt.timedelta(days=2), r[5]) for r in marks if r[1] == "b2"]
    data["student_lines"] = pupils
    data["grade_lines"] = marks + resent
    stamp = dt.datetime(2023, 6, 30)
    data["stored_students"] = [(99, "Catch All", "1A", dt.date(1900, 1, 1), "b0", stamp)]
    data["stored_grades"] = [(99, "2023/2024", "BIO", 2, dt.date(2023, 6, 1), "b0", stamp)]
    write_tables(spark, root, data)
    return root, _deliveries(pupils), _deliveries(marks + resent)


def _run(spark, root, folder, pupil_parts, grade_parts):
    tables = SchoolTables(spark, root)
    pupils = StreamStore(tables, f"{folder}/out", STUDENTS)
    grades = StreamStore(tables, f"{folder}/out", GRADES)
    for part in pupil_parts:
        _land(f"{folder}/src_s", part)
        run_stream(pupils, f"{folder}/src_s")
    for part in grade_parts:
        _land(f"{folder}/src_g", part)
        run_stream(grades, f"{folder}/src_g", pupils_known_by_stream(tables, pupils))
    return pupils, grades


def _inserted(store, feed):
    return oracle.rows_of_spark(store.inserted().select(*feed.field_names, "line_id", "batch_id"))


def test_stream_restarts_and_replays(spark, feeds, tmp_path):
    root, pupil_files, grade_files = feeds
    one_s, one_g = _run(spark, root, str(tmp_path / "one"), [pupil_files], [grade_files])
    half_p, half_g = len(pupil_files) // 2, len(grade_files) // 2
    parts_s, parts_g = _run(
        spark,
        root,
        str(tmp_path / "parts"),
        [pupil_files[:half_p], pupil_files[half_p:]],
        [grade_files[:half_g], grade_files[half_g:]],
    )
    assert _inserted(parts_s, STUDENTS) == _inserted(one_s, STUDENTS)
    assert _inserted(parts_g, GRADES) == _inserted(one_g, GRADES)

    con = oracle.connect(root)
    assert _inserted(one_s, STUDENTS) == oracle.rows_of_sql(con, STREAM_LOAD_STUDENTS_SQL)
    assert _inserted(one_g, GRADES) == oracle.rows_of_sql(con, STREAM_LOAD_GRADES_SQL)

    # A stop after the last micro-batch wrote its rows but before it was committed:
    # the restart replays that batch, which must write the same rows again.
    commits = f"{one_g.checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    tables = SchoolTables(spark, root)
    pupils = StreamStore(tables, one_s.folder, STUDENTS)
    run_stream(one_g, str(tmp_path / "one" / "src_g"), pupils_known_by_stream(tables, pupils))
    assert _inserted(one_g, GRADES) == oracle.rows_of_sql(con, STREAM_LOAD_GRADES_SQL)
