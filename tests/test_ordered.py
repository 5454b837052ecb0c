"""The bucketed running aggregates and ranks must equal Spark's plain windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from feedframe.operators.ordered import running_aggregate, value_ranks


def _rows(n=600, seed=3):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = rng.choice(["hot"] * 6 + ["a", "b", None])
        o = rng.choice([None] + list(range(20)))
        v = rng.choice([None, None] + [round(rng.uniform(-50, 50), 2) for _ in range(3)])
        out.append((i, g, o, v))
    return out


def _df(spark):
    return spark.createDataFrame(_rows(), "id long, g string, o long, v double")


def test_running_rows_frame_matches_window(spark):
    df = _df(spark)
    got = running_aggregate(df, ["g"], ["o", "id"], {"run": "v"}, count_as="pos", totals=True, buckets=5)
    w = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first(), "id")
    exp = df.select(
        "id",
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.row_number().over(w).alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("g")).alias("pos_total"),
    )
    a = {r.id: (None if r.run is None else round(r.run, 6), r.pos, r.pos_total) for r in got.collect()}
    b = {r.id: (None if r.run is None else round(r.run, 6), r.pos, r.pos_total) for r in exp.collect()}
    assert a == b


def test_running_global_single_bucket_and_many(spark):
    df = _df(spark)
    for buckets in (1, 3, 50):
        got = running_aggregate(df, [], ["id"], {"run": "v"}, buckets=buckets)
        exp = df.select("id", F.sum("v").over(Window.orderBy("id")).alias("run"))
        a = {r.id: None if r.run is None else round(r.run, 6) for r in got.collect()}
        b = {r.id: None if r.run is None else round(r.run, 6) for r in exp.collect()}
        assert a == b


def test_value_ranks_match_window(spark):
    df = _df(spark)
    got = value_ranks(df, ["g"], ["o"], buckets=4)
    w = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first())
    exp = df.select(
        "id",
        F.rank().over(w).alias("rank"),
        F.dense_rank().over(w).alias("dense_rank"),
        F.cume_dist().over(w).alias("cume_dist"),
        F.percent_rank().over(w).alias("percent_rank"),
    )
    a = {r.id: (r.rank, r.dense_rank, round(r.cume_dist, 9), round(r.percent_rank, 9)) for r in got.collect()}
    b = {r.id: (r.rank, r.dense_rank, round(r.cume_dist, 9), round(r.percent_rank, 9)) for r in exp.collect()}
    assert a == b


def test_many_buckets_use_the_binary_search_and_still_match(spark):
    df = _df(spark)
    got = running_aggregate(df, ["g"], ["o", "id"], {"run": "v"}, count_as="pos", buckets=300)
    w = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first(), "id")
    exp = df.select("id", F.sum("v").over(w).alias("run"), F.row_number().over(w).alias("pos"))
    a = {r.id: (None if r.run is None else round(r.run, 6), r.pos) for r in got.collect()}
    b = {r.id: (None if r.run is None else round(r.run, 6), r.pos) for r in exp.collect()}
    assert a == b
    ranks = value_ranks(df, ["g"], ["o"], buckets=300)
    v = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first())
    exp_r = df.select("id", F.rank().over(v).alias("rank"), F.cume_dist().over(v).alias("cd"))
    assert {(r.id, r.rank, round(r.cume_dist, 9)) for r in ranks.collect()} == {
        (r.id, r.rank, round(r.cd, 9)) for r in exp_r.collect()
    }


def test_bucket_search_matches_the_case_tree(spark):
    from feedframe.operators.ordered import range_bucket, sample_split_points, with_range_bucket

    df = spark.createDataFrame(
        [(g, o, str(o)) for g in (None, "a", "b") for o in (None, *range(40))], "g string, o long, t string"
    )
    keys = [F.col("g"), F.col("o"), F.col("t")]
    points = sample_split_points(df, keys, 100)
    assert len(points) > 63
    got = with_range_bucket(df, keys, points, "x").withColumn("y", range_bucket(keys, points))
    assert got.filter("x != y").count() == 0


def test_hot_group_spreads_over_buckets(spark):
    from feedframe.operators.ordered import sample_split_points, with_range_bucket

    # Half of all rows belong to one group, as a shared hot ledger would.
    df = spark.range(0, 200_000).select(
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 1000).alias("g"), F.col("id").alias("o")
    )
    keys = [F.col("g"), F.col("o")]
    spread = with_range_bucket(df, keys, sample_split_points(df, keys, 64), "b")
    sizes = spread.groupBy("b", "g").count()
    largest = sizes.agg(F.max("count")).first()[0]
    assert largest < 200_000 * 0.05, largest
    hot_buckets = sizes.filter("g = 1").count()
    assert hot_buckets >= 16, hot_buckets
