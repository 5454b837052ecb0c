"""Column helpers on hand-built values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedframe.functions import text as X


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_cleaning_helpers(spark):
    assert _one(spark, X.drop_trailing_cr("v"), ["a\r", "a\r\r", "a\rb", "", None]) == ["a", "a\r", "a\rb", "", None]
    got = _one(spark, X.clean_field("v"), ["\x00ab \x00", "\x00 ab\x00\x00 ", "a\x00b\t\r ", None])
    assert got == [v.strip("\x00").rstrip() for v in ["\x00ab \x00", "\x00 ab\x00\x00 ", "a\x00b\t\r "]] + [None]
    assert got[1] == " ab\x00\x00"
    assert _one(spark, X.clean_field("v", strip_newlines=True), ["\nab\n\x00 "]) == ["ab\n\x00"]
    assert _one(spark, X.scrub_non_printable("v"), ["a\tb\x00é😀~"]) == ["a b   ~"]
    assert _one(spark, X.skip_prefix("v", 1), ["éab", "", "x"]) == ["ab", "", ""]


def test_strict_parsing(spark):
    assert _one(spark, X.strict_int("v"), ["-0042", "+5", "1.5", "9.5E1", " 4", "", "99999999999", None]) == [
        -42, 5, None, None, None, None, None, None
    ]
    assert _one(spark, X.digits_to_int("v"), ["00123", "123456", "12a", "7"]) == [123, 123456, None, 7]
    stamps = _one(spark, X.strict_timestamp("v"), ["20260316132229", "2026031613222", "20261316132229", None])
    assert stamps == [dt.datetime(2026, 3, 16, 13, 22, 29), None, None, None]
    assert _one(spark, X.strict_date("v", "yyyyMMdd"), ["20260229", "20240229", "2024022"]) == [
        None, dt.date(2024, 2, 29), None
    ]


def test_utf8_repair(spark):
    raw = [b"ok", b"a\xffb", b"\xe2\x82", None, b""]
    got = _one(spark, X.utf8_text(F.col("v")), raw, "v binary")
    assert got == [b.decode("utf-8", "replace") if b is not None else None for b in raw]


def test_regex_literal_quotes_every_symbol(spark):
    df = spark.createDataFrame([("a||b|.c",)], "v string")
    parts = df.select(F.split("v", X.regex_literal("||")).alias("p")).first().p
    assert parts == ["a", "b|.c"]


def test_only_whole_json_objects_are_valid(spark):
    from feedframe.functions.columns import is_json_object

    # Deliberately damaged texts, made up for the test.
    texts = {'{"x": 1}': True, "{}": True, '{"x": 1, "x": 2}': True, "": False, "{'x': 1}": False, '{"x": 1} junk': False, '{"x": [1': False, "[1]": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok")).collect()
    assert {r.t: bool(r.ok) for r in rows} == texts


def test_digits_with_many_leading_zeros_are_read(spark):
    from feedframe.functions.text import digits_to_int

    rows = spark.createDataFrame([("0000000000012",), ("7",), ("-1",), ("",), ("99999999999",)], "t string")
    assert [r[0] for r in rows.select(digits_to_int("t")).collect()] == [12, 7, None, None, None]
