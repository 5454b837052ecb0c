"""Properties over generated tables: bucketed windows equal plain windows, routing loses no line, upserts settle."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedframe.operators.ordered import running_aggregate, value_ranks
from feedframe.operators.routing import Condition, ControlTable, PositionField, route_records
from feedframe.operators.tables import upsert

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.sampled_from(["hot", "hot", "hot", "a", "b", None])
orders = st.one_of(st.none(), st.integers(-3, 5))
values = st.one_of(st.none(), st.integers(-100, 100))
rows = st.lists(st.tuples(groups, orders, values), min_size=1, max_size=60)


@SETTINGS
@given(data=rows, buckets=st.integers(1, 9))
def test_running_sums_and_ranks_equal_plain_windows(spark, data, buckets):
    df = spark.createDataFrame([(i, g, o, v) for i, (g, o, v) in enumerate(data)], "id long, g string, o long, v long")
    got = running_aggregate(df, ["g"], ["o", "id"], {"run": "v"}, count_as="pos", buckets=buckets)
    w = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first(), "id")
    exp = df.select("id", F.sum("v").over(w).alias("run"), F.row_number().over(w).alias("pos"))
    assert {(r.id, r.run, r.pos) for r in got.collect()} == {(r.id, r.run, r.pos) for r in exp.collect()}
    ranks = value_ranks(df, ["g"], ["o"], buckets=buckets)
    v = Window.partitionBy("g").orderBy(F.col("o").asc_nulls_first())
    exp_ranks = df.select("id", F.rank().over(v).alias("rank"), F.dense_rank().over(v).alias("dense_rank"))
    assert {(r.id, r.rank, r.dense_rank) for r in ranks.collect()} == {
        (r.id, r.rank, r.dense_rank) for r in exp_ranks.collect()
    }


lines = st.lists(st.text(alphabet="95 \x00x\t", max_size=6), min_size=1, max_size=40)


@SETTINGS
@given(values=lines)
def test_routed_and_unmatched_lines_are_the_input(spark, values):
    # Made-up mixed-record lines for the test.
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")
    tables = [
        ControlTable("C", Condition(1, 1, ("9",)), (PositionField("A", 1, 1),)),
        ControlTable("D", Condition(1, 1, ("5", "9")), (PositionField("A", 1, 1),)),
    ]
    routed = route_records(df, tables).collect()
    assert sorted(r.line_no for r in routed) == list(range(len(values)))
    for r in routed:
        first = r.value[:1]
        cleaned = first.strip("\x00").rstrip()
        expected = "C" if r.value and cleaned == "9" else "D" if r.value and cleaned == "5" else None
        assert r.table_name == expected


keys = st.lists(st.integers(0, 30), min_size=1, max_size=20, unique=True)


@SETTINGS
@given(target_keys=keys, change_keys=keys)
def test_upsert_on_unique_keys_is_idempotent(spark, target_keys, change_keys):
    target = spark.createDataFrame([(k, "t", k * 10) for k in target_keys], "id long, name string, status long")
    changes = spark.createDataFrame([(k, k % 3 or None) for k in change_keys], "id long, status long")
    once = upsert(target, changes, ["id"], ["status"])
    twice = upsert(once, changes, ["id"], ["status"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len(set(target_keys) | set(change_keys))
