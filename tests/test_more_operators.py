"""Smaller operators: readers, reshapers, aggregates, stream helpers."""

from __future__ import annotations

import json
import os
from pyspark.sql import functions as F
from feedframe.operators.aggregates import limit_rows, partition_profile, sort_rows
from feedframe.operators.routing import Condition, ControlTable, PositionField, load_control_feed, record_lengths, route_records, split_control_detail
from feedframe.sources.files import from_records, from_rows


def test_rows_records_and_ordering(spark):
    df = from_rows(spark, [("x", 3), ("y", 1), ("z", 2)], ["k", "v"])
    assert [r.k for r in sort_rows(df, F.col("v").desc()).collect()] == ["x", "z", "y"]
    assert [r.k for r in limit_rows(df, 2, [F.col("v")]).collect()] == ["y", "z"]
    recs = from_records(spark, [{"town": "Oslo", "trips": 7}, {"town": "Bern", "trips": 4}])
    assert sorted(recs.columns) == ["town", "trips"]
    assert sum(r.rows for r in partition_profile(df.repartition(2)).collect()) == 3


def test_control_split_and_lengths(spark):
    # Made-up mixed-record lines for the test.
    lines = spark.createDataFrame([("b", 1, "5xy  "), ("a", 2, "9c"), ("a", 3, "5abc")], "file_name string, line_no long, value string")
    tables = [
        ControlTable("CTL", Condition(1, 1, ("9",)), (PositionField("R", 2, 3),), constants={"SRC": "ledger x"}),
        ControlTable("DATA", Condition(1, 1, ("5",)), (PositionField("R", 2, 3),)),
    ]
    load = load_control_feed(lines, tables)
    ctl, data = split_control_detail(load, "CTL")
    assert ctl.first().SRC == "ledger x" and data.count() == 2
    lengths = {r.table_name: r.record_length for r in record_lengths(route_records(lines, tables)).collect()}
    assert lengths == {"CTL": 2, "DATA": 4}


def test_slice_by_json_layout_and_control_check(spark):
    from feedframe.operators.feeds import slice_by_layout
    from feedframe.operators.routing import check_control_record

    # Made-up staged lines and layout for the test.
    lines = spark.createDataFrame([("f", 1, "0010101 nam12345"), ("f", 2, "002")], "file_name string, line_no long, value string")
    layout = '{"schema": [{"Column": "id", "From": "1", "To": "3"}, {"Column": "name", "From": "8", "To": "4"}]}'
    got = sorted((r.id, r.name) for r in slice_by_layout(lines, layout).collect())
    assert got == [("001", " nam"), ("002", "")]
    assert check_control_record(lines).first().has_one_control is False
    assert check_control_record(lines.limit(1)).first().has_one_control is True


def test_stored_query_files_local_and_by_uri(spark, scratch):
    from feedframe.operators.sql import run_sql_file

    path = os.path.join(scratch, "check.sql")
    with open(path, "w") as fh:
        fh.write("SELECT * FROM runs WHERE test = :test")
    runs = spark.createDataFrame([(1, "test1"), (2, "test2")], "id long, test string")
    assert run_sql_file(spark, path, {"test": "test1"}, {"runs": runs}).count() == 1
    assert run_sql_file(spark, "file://" + path, {"test": "test2"}, {"runs": runs}).first().id == 2
