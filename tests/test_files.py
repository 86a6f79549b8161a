"""Reading delivered text files gives the same lines, and the same checks, as the line tables."""

from __future__ import annotations

import os

from helpers import plan_text
from pyspark.sql import functions as F

from recordflow.plans.feeds import STUDENTS, parse_lines
from recordflow.sources.text import decoded, read_delivery_files


def test_text_files_round_trip(spark, tmp_path):
    # Made-up delivery: a byte order mark, a quoted name, a blank line and CRLF endings.
    folder = tmp_path / "incoming" / "100003" / "20240628"
    os.makedirs(folder)
    text = '﻿1;Zofia Żak;1A;2010-03-04\r\n2;"Lee; Sam";1A;2010-07-21\r\n\r\n4;Short Line\r\n'
    (folder / "uczniowie.txt").write_bytes(text.encode("utf-8"))
    lines = read_delivery_files(spark, str(tmp_path / "incoming"), root=str(tmp_path))
    rows = sorted((r.batch_id, r.source_file, r.line_no, r.raw_line) for r in lines.collect())
    assert rows == [
        ("20240628-100003", "incoming/100003/20240628/uczniowie.txt", 1, "﻿1;Zofia Żak;1A;2010-03-04\r"),
        ("20240628-100003", "incoming/100003/20240628/uczniowie.txt", 2, '2;"Lee; Sam";1A;2010-07-21\r'),
        ("20240628-100003", "incoming/100003/20240628/uczniowie.txt", 3, "\r"),
        ("20240628-100003", "incoming/100003/20240628/uczniowie.txt", 4, "4;Short Line\r"),
    ]
    assert lines.select("line_id").distinct().count() == 4
    parsed = sorted((r.line_no, r.fields, r.is_malformed) for r in parse_lines(lines, STUDENTS).collect())
    assert parsed == [
        (1, ["1", "Zofia Żak", "1A", "2010-03-04"], False),
        (2, ["2", "Lee; Sam", "1A", "2010-07-21"], False),
        (4, ["4", "Short Line"], True),
    ]


def test_plain_lines_of_a_code_page_are_not_translated(spark, tmp_path):
    # Made-up lines, with letters of the code page and without.
    texts = ["1;Zofia Żak;1A", "2;Lee;1A", "", "łąka €\x7f"]
    (tmp_path / "lines.txt").write_bytes("\n".join(texts).encode("cp1250"))
    lines = spark.read.text(str(tmp_path / "lines.txt")).select(decoded(F.col("value"), "windows-1250").alias("line"))
    assert [r.line for r in lines.collect()] == texts
    assert "CASE WHEN (octet_length" in plan_text(lines, "simple")
