"""Operators on small tables built here, odd rows included."""

from __future__ import annotations

import os

from pyspark.sql import Row
from pyspark.sql import functions as F
from feedframe.operators import tables as T
from feedframe.operators.aggregates import count_gate, count_rows
from feedframe.operators.routing import Condition, ControlTable, PositionField, load_control_feed, route_records
from feedframe.operators.sql import bind_placeholders, run_stored_query

LINE_SCHEMA = "file_name string, line_no long, value string"


def test_control_routing_first_match_wildcard_and_cleaning(spark):
    # Made-up mixed-record lines for the test.
    rows = [("a", 1, "9ctl\x00 "), ("a", 2, "5abc  "), ("a", 3, " 5x"), ("a", 4, ""), ("b", 1, "5zz\x00"), ("b", 2, "\x005")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    tables = [
        ControlTable("CTL", Condition(1, 1, ("9",)), (PositionField("REST", 2, 10),)),
        ControlTable("DATA", Condition(1, 1, ("5", "9")), (PositionField("REST", 2, 10),)),
        ControlTable("ANY", Condition(1, 1, ("-1",), negate=True), (PositionField("ALL", 1, 10),)),
    ]
    routed = {(r.file_name, r.line_no): r.table_name for r in route_records(lines, tables).collect()}
    assert routed == {("a", 1): "CTL", ("a", 2): "DATA", ("a", 3): "ANY", ("a", 4): "ANY", ("b", 1): "DATA", ("b", 2): "ANY"}
    load = load_control_feed(lines, tables)
    data = sorted((r.row_num, r.file_name, r.REST) for r in load.tables["DATA"].collect())
    assert data == [(1, "a", "abc"), (2, "b", "zz")]
    assert load.tables["CTL"].first().REST == "ctl\x00"
    assert load.unmatched.count() == 0


def test_upsert_delete_insert(spark):
    target = spark.createDataFrame(
        [(11, "open", 40, 2.25), (14, "held", None, None), (17, "open", 75, 2.25), (None, "held", 8, 0.5)],
        "id long, b string, c long, d double",
    )
    changes = spark.createDataFrame([(11, "shut"), (14, None), (17, "shut"), (17, "sold"), (30, "fresh"), (None, "lost")], "id long, b string")
    merged = T.upsert(target, changes, ["id"], ["b"])
    assert merged.columns == ["id", "c", "d", "b"]
    rows = sorted((r.id or 0, r.b, r.c) for r in merged.collect())
    assert rows == [
        (0, "held", 8), (0, "lost", None), (11, "shut", 40), (14, "held", None), (17, "shut", 75), (17, "sold", 75), (30, "fresh", None)
    ]
    kept = T.delete_where(target, F.col("d") == 2.25)
    assert sorted(r.id for r in kept.collect() if r.id is not None) == []
    assert kept.count() == 1
    new = T.new_keys_only(changes, target, ["id"])
    assert [r.id for r in new.collect()] == [30]
    assert T.insert_rows(target, target).count() == 8


def test_cross_join_suffixes_every_clash(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    pairs = T.cross_join(df, df)
    assert pairs.columns == ["id_1", "v_1", "id_2", "v_2"] and pairs.count() == 4
    assert T.cross_join(spark.range(12_000), df).count() == 24_000


def test_stored_query_binds_values(spark):
    runs = spark.createDataFrame([(1, "test1"), (2, "it's"), (3, None)], "id long, test string")
    text = "SELECT * FROM runs WHERE test = '{test1}'"
    assert bind_placeholders(text) == "SELECT * FROM runs WHERE test = :test1"
    assert run_stored_query(spark, text, {"test1": "test1"}, {"runs": runs}).count() == 1
    assert run_stored_query(spark, text, {"test1": "x' OR '1'='1"}, {"runs": runs}).count() == 0
    gate = count_gate(runs.filter("test = 'none'")).collect()
    assert [(r.rec_count, r.stat) for r in gate] == [(0, "FAIL")]
    assert count_rows(runs, F.col("test").isNull(), "n", "nulls").first() == Row(n=3, nulls=1)
