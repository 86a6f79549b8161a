"""Splitting lines into fields and strict conversions, on hand-made odd lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recordflow.functions.text import (
    is_blank,
    split_fields,
    strip_line,
    to_date_strict,
    to_int_strict,
    to_long_strict,
)

# Made-up delivery lines covering quoting, padding and junk.
LINES = [
    ("a;b", ["a", "b"]),
    ("a;", ["a", None]),
    (";", [None, None]),
    (" a ;\tb\t", ["a", "b"]),
    ('"x;y"z;w', ['"x;y"z', "w"]),
    ('a;"b;c', ["a", '"b;c']),
    ('"a""b";c', ['a"b', "c"]),
    ('  "  q "" r  " ;\t"";"', ['q " r', None, '"']),
    ('"Lee; Sam";1A', ["Lee; Sam", "1A"]),
    ("a,b", ["a,b"]),
    ("Zofia Żak;Ä", ["Zofia Żak", "Ä"]),
    ("x" * 3000 + ";y", ["x" * 3000, "y"]),
]


def test_split_fields(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(LINES)], "i int, line string")
    got = dict(df.select("i", split_fields(F.col("line")).alias("f")).collect())
    for i, (_, want) in enumerate(LINES):
        assert got[i] == want, LINES[i][0][:40]


def test_strip_and_blank(spark):
    rows = [("﻿a;b\r",), ("a;b\r\r",), (" \t ",), ("",), ("﻿\r",)]
    df = spark.createDataFrame(rows, "line string").select(
        strip_line(F.col("line")).alias("c"), is_blank(strip_line(F.col("line"))).alias("b")
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [("a;b", False), ("a;b\r", False), (" \t ", True), ("", True), ("", True)]


def test_strict_conversions(spark):
    rows = [
        ("410000000707", "5", "2014-02-28"),
        ("0007", "0", "2014-02-30"),
        ("x410", "4.5", "12.03.2014"),
        ("1234567890123456789", "5+", "2014-2-3"),
        ("12\r", "1234567890", "0000-01-01"),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "i string, g string, d string").select(
        to_long_strict(F.col("i")), to_int_strict(F.col("g")), to_date_strict(F.col("d"))
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [
        (410000000707, 5, dt.date(2014, 2, 28)),
        (7, 0, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]
