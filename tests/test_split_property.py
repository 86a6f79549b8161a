"""The Spark field split against a direct, character-by-character reading of the rules."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.functions.text import is_blank, split_fields, strip_line

BLANKS = " \t"


def fields_by_hand(line: str) -> list[str | None] | None:
    """The rules, one character at a time; None for a blank line."""
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip(BLANKS) == "":
        return None
    pieces, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == ";" and not quoted:
            pieces.append("".join(current))
            current = []
        else:
            current.append(ch)
    pieces.append("".join(current))
    out = []
    for piece in pieces:
        t = piece.strip(BLANKS)
        if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
            t = t[1:-1].replace('""', '"').strip(BLANKS)
        out.append(t or None)
    return out


# Lines over a small, hostile alphabet (made up for the test).
ALPHABET = st.sampled_from(["a", "Ż", ";", '"', " ", "\t", "\r", "﻿", ","])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=200, max_size=200)


@settings(max_examples=3, deadline=None)
@given(LINES)
def test_split_matches_the_rules(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    clean = strip_line(F.col("line"))
    got = {
        r.i: r.f
        for r in df.select("i", F.when(~is_blank(clean), split_fields(clean)).alias("f")).collect()
    }
    for i, line in enumerate(lines):
        assert got[i] == fields_by_hand(line), repr(line)
