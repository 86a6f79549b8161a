"""Generic operators: rules, survivors, lookups under skew, matching, nesting, JSON."""

from __future__ import annotations

import json

import pytest

from pyspark.sql import functions as F

from recordflow.functions.joins import hot_keys, left_lookup
from recordflow.operators.dedupe import dedupe_batch, pick_survivors
from recordflow.operators.match import check_exists, insert_if_absent
from recordflow.operators.nest import nest_children
from recordflow.operators.render import json_document
from recordflow.operators.validate import Rule, validate_records
from helpers import plan_text


def test_first_failing_rule_per_column(spark):
    df = spark.createDataFrame(
        [(1, None, None, False), (2, "x", None, False), (3, "x", 9, False), (4, None, None, True)],
        "id int, a string, b int, bad boolean",
    )
    rules = [
        Rule("REQUIRED", "a", F.col("a").isNull()),
        Rule("BAD", "a", F.col("a") == "x"),
        Rule("RANGE", "b", ~F.col("b").between(1, 6)),
    ]
    out = validate_records(df, rules, malformed=F.col("bad")).orderBy("id").collect()
    codes = [[(e.error_code, e.column_name) for e in r.errors] for r in out]
    assert codes == [
        [("REQUIRED", "a")],  # the NULL range predicate counts as passed
        [("BAD", "a")],
        [("BAD", "a"), ("RANGE", "b")],
        [("MALFORMED_LINE", None)],
    ]


def test_survivor_order_and_marks(spark):
    df = spark.createDataFrame(
        [
            (1, "k", "2024-01-15", 4),
            (2, "k", "2024-06-10", 5),
            (3, "k", "2024-06-10", 5),
            (4, "m", "2024-06-10", 2),
        ],
        "line_id long, key string, d string, grade int",
    ).withColumn("d", F.to_date("d"))
    order = [("d", "desc"), ("grade", "desc"), ("line_id", "asc")]
    winners = {r.key: r.line_id for r in pick_survivors(df, ["key"], order, ["line_id"]).collect()}
    assert winners == {"k": 2, "m": 4}
    marks = {r.line_id: r.is_survivor for r in dedupe_batch(df, ["key"], order, "line_id").collect()}
    assert marks == {1: False, 2: True, 3: False, 4: True}


def _lookup_case(spark):
    # One hot key (7) on most rows, a few NULL keys, and keys without a match.
    rows = [(i, 7) for i in range(200)] + [(200 + i, None) for i in range(20)] + [(300, 8), (301, 9)]
    big = spark.createDataFrame(rows, "row_id long, k long")
    lookup = spark.createDataFrame([(7, "seven"), (8, "eight")], "k long, name string")
    return big, lookup


def _names(df):
    return sorted((r.row_id, r.name) for r in df.collect())


def test_left_lookup_spreads_nulls_and_hot_keys(spark):
    big, lookup = _lookup_case(spark)
    expected = sorted([(i, "seven") for i in range(200)] + [(200 + i, None) for i in range(20)] + [(300, "eight"), (301, None)])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = left_lookup(big, lookup, ["k"], F.col("row_id"))
        assert _names(plain) == expected
        hot = hot_keys(big, ["k"], min_rows=100)
        assert [r.k for r in hot.collect()] == [7]
        spread = left_lookup(big, lookup, ["k"], F.col("row_id"), hot=hot, spread=4)
        assert _names(spread) == expected
        plan = plan_text(spread)
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_hot_key_list_is_bounded(spark):
    df = spark.range(1000).selectExpr("id % 10 AS k")
    assert sorted(r.k for r in hot_keys(df, ["k"], min_rows=100).collect()) == list(range(10))
    more = df.union(spark.range(50).selectExpr("7 AS k"))
    assert [r.k for r in hot_keys(more, ["k"], min_rows=100, max_keys=1).collect()] == [7]
    assert hot_keys(more, ["k"], min_rows=100, max_keys=9).count() == 9


def test_left_lookup_spreads_null_keys_over_tasks(spark):
    big = spark.range(5000).selectExpr("id AS row_id", "CAST(NULL AS long) AS k")
    lookup = spark.createDataFrame([(7, "seven")], "k long, name string")
    keep = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in keep}
    try:
        for k, v in keep.items():
            spark.conf.set(k, v)
        joined = left_lookup(big, lookup, ["k"], F.col("row_id"))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 5000 and len(sizes) == 8 and max(sizes) < 1000


def test_insert_if_absent_and_check_exists(spark):
    rows = spark.createDataFrame([(1, "a", 5), (2, "b", 4), (3, None, 3)], "id long, y string, g int")
    target = spark.createDataFrame([(1, "a", 1), (3, None, 2)], "id long, y string, g int")
    new = insert_if_absent(rows, target, ["id", "y"])
    assert sorted(r.id for r in new.collect()) == [2]  # NULL equals NULL: row 3 is stored
    flagged = check_exists(rows.where("y IS NOT NULL"), target, ["id", "y"], "stored", [("g", "stored_g")])
    assert sorted((r.id, r.stored, r.stored_g) for r in flagged.collect()) == [(1, True, 1), (2, False, None)]


def test_nest_is_sorted_and_order_free(spark):
    rows = [(1, "b", 2), (1, "a", 5), (1, "a", 3), (2, "z", 1)]
    a = spark.createDataFrame(rows, "p int, s string, g int")
    b = spark.createDataFrame(list(reversed(rows)), "p int, s string, g int").repartition(3)
    got_a = {r.p: [tuple(x) for x in r.items] for r in nest_children(a, ["p"], ["s", "g"], "items").collect()}
    got_b = {r.p: [tuple(x) for x in r.items] for r in nest_children(b, ["p"], ["s", "g"], "items").collect()}
    assert got_a == got_b == {1: [("a", 3), ("a", 5), ("b", 2)], 2: [("z", 1)]}


def test_json_document_compact_and_pretty(spark):
    df = spark.createDataFrame([(1, "Zofia Żak", None)], "id long, name string, code string").withColumn(
        "d", F.to_date(F.lit("2010-03-04"))
    )
    compact = df.select(json_document(["id", "name", "code", "d"]).alias("j")).first().j
    assert compact == '{"id":1,"name":"Zofia Żak","code":null,"d":"2010-03-04"}'
    pretty = df.select(json_document(["id", "name", "code", "d"], pretty=True).alias("j")).first().j
    assert "\n" in pretty
    assert list(json.loads(pretty)) == ["id", "name", "code", "d"]
    assert json.loads(pretty) == json.loads(compact)
