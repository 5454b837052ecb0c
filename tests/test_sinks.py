"""Writers and readers round-trip their tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedframe.sources.files import read_csv_exact, read_partitioned, read_quoted_csv
from feedframe.sources.sinks import export_tables_csv, spread_for_folders, write_partitioned, write_partitioned_text, write_quoted_csv


def test_csv_export_keeps_values_and_empty_tables(spark, scratch):
    # Made-up values for the test: padding, quotes, commas, NULs, an empty string and a NULL.
    rows = [(1, ""), (2, None), (3, " a "), (4, 'q"q'), (5, "a,b"), (6, "x\x00"), (7, "two\nlines"), (8, "a\r\nb\r"), (9, "\\N")]
    df = spark.createDataFrame(rows, "id long, s string")
    empty = spark.createDataFrame([], "id long, s string")
    paths = export_tables_csv({"T": df, "E": empty}, scratch, feed="feed1")
    assert os.path.isdir(os.path.join(scratch, "feed1", "E"))
    assert sorted(read_csv_exact(spark, paths["T"], df.schema).collect()) == sorted(df.collect())
    assert read_csv_exact(spark, paths["E"], df.schema).count() == 0


def test_quoted_csv_tells_null_from_its_marker(spark, scratch):
    # Made-up values for the test: the null marker as text, line breaks, an empty text and a NULL.
    df = spark.createDataFrame([(1, "\\N"), (2, "\\\\N"), (3, None), (4, ""), (5, 'a\n"b"\r\n')], "id long, s string")
    path = write_quoted_csv(df, os.path.join(scratch, "marker"))
    assert sorted(read_quoted_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_quoted_csv_quotes_text_and_keeps_nulls(spark, scratch):
    df = spark.createDataFrame([(1, "A", None), (2, None, "2026-01-02")], "id long, s string, d string").withColumn(
        "d", F.to_date("d")
    )
    path = write_quoted_csv(df, os.path.join(scratch, "q"))
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.startswith("part"))
    assert '"A"' in text and '"2026-01-02"' in text
    assert sorted(read_quoted_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_partition_values_typed_by_schema_and_pruned(spark, scratch):
    df = spark.createDataFrame([(1, "007", "x"), (2, "7", "y"), (3, "8", "z")], "id long, k string, v string")
    root = write_partitioned(df, os.path.join(scratch, "p"), ["k"], fmt="parquet")
    typed = read_partitioned(spark, root, "parquet", where="k = 7", schema="id long, v string, k long")
    assert sorted(r.id for r in typed.collect()) == [1, 2]
    assert read_partitioned(spark, root, "parquet", where="k = 9", schema="id long, v string, k long").count() == 0


def test_leading_keys_list_only_their_folders(spark, scratch):
    rows = [(1, "007", "a"), (2, "7", "a"), (3, "0017", "a"), (4, "8", "a"), (5, "7", "b"), (6, "-7", "a")]
    df = spark.createDataFrame(rows, "id long, k string, v string").withColumn("n", F.lit(1))
    root = write_partitioned(df, os.path.join(scratch, "lead"), ["k", "v"])
    schema = "id long, n int, k long, v string"
    read = read_partitioned(spark, root, schema=schema, leading={"k": 7})
    assert sorted((r.id, r.k, r.v) for r in read.collect()) == [(1, 7, "a"), (2, 7, "a"), (5, 7, "b")]
    assert not [f for f in read.inputFiles() if "k=8" in f]
    assert [r.id for r in read_partitioned(spark, root, schema=schema, leading={"k": -7}).collect()] == [6]
    assert read_partitioned(spark, root, schema=schema, leading={"k": 9}).count() == 0


def test_small_folders_of_one_parent_are_written_together(spark, scratch):
    df = spark.range(400).selectExpr("id", "id % 2 AS a", "id % 40 AS b")
    root = write_partitioned(df, os.path.join(scratch, "near"), ["a", "b"])
    files = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if "part-" in name:
                files.setdefault(os.path.relpath(folder, root).split("/")[0], []).append(name)
    assert {k: len(v) for k, v in files.items()} == {"a=0": 20, "a=1": 20}  # one file a folder, no checksum files
    assert all(len({name.split("-")[1] for name in names}) == 1 for names in files.values())
    assert read_partitioned(spark, root, schema="id long, a long, b long").count() == 400


def test_large_parents_and_folders_are_written_by_several_tasks(spark):
    df = spark.range(3000).selectExpr("id", "0 AS a", "IF(id < 2000, 0, id) AS b")
    placed = spread_for_folders(df, ["a", "b"], rows_per_file=500, folders_per_task=100).withColumn("task", F.spark_partition_id())
    assert placed.select("id").distinct().count() == placed.count() == 3000
    assert placed.where("b = 0").select("task").distinct().count() > 1
    assert placed.where("b > 0").select("task").distinct().count() > 1
    assert placed.where("b > 0").groupBy("b").agg(F.count_distinct("task").alias("n")).where("n > 1").count() == 0


def test_partitioned_text_appends_on_rerun(spark, scratch):
    df = spark.createDataFrame([("m1", 1), ("m2", 2)], "message string, occ long")
    out = os.path.join(scratch, "text")
    write_partitioned_text(df, out, ["occ"])
    write_partitioned_text(df, out, ["occ"])
    lines = spark.read.text(out).collect()
    assert sorted(r.value for r in lines) == ["m1", "m1", "m2", "m2"]


def test_partitioned_write_with_a_map_column(spark, scratch):
    df = spark.createDataFrame([(1, "a", {"k": "v"}), (2, "b", None)], "id long, p string, m map<string,string>")
    root = write_partitioned(df, os.path.join(scratch, "maps"), ["p"], fmt="parquet")
    assert sorted(r.id for r in spark.read.parquet(root).collect()) == [1, 2]
