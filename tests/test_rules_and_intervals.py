"""Rule index, exact quantiles, open intervals and undeclared JSON against brute force on small rows."""

from __future__ import annotations

import json
import random
import tracemalloc

import pyarrow as pa

from feedframe.operators.intervals import with_open_count
from feedframe.operators.quantiles import exact_quantiles
from feedframe.operators.rules import with_first_rule
from feedframe.operators.undeclared import document_values, field_types, json_values, values_of_all


def test_first_rule_equals_trying_all_rules(spark):
    draw = random.Random(3)
    some = lambda *values: draw.choice([None, *values])
    rules = [(i, draw.randrange(5), some("a", "b"), some(*range(9)), some(*range(9))) for i in range(80)]
    rows = [(i, draw.choice(["a", "b", "c", None]), some(*range(-1, 10))) for i in range(60)]

    def best(name, x):
        fit = [
            (p, i) for i, p, n, low, high in rules
            if (n is None or n == name) and (low is None or x is not None and x >= low)
            and (high is None or x is not None and x < high) and not (low is not None and high is not None and low >= high)
        ]
        return min(fit)[1] if fit else None

    left = spark.createDataFrame(rows, "id int, name string, x int")
    for kept in (rules, [r for r in rules if r[3] is not None], []):
        rules = kept
        table = spark.createDataFrame(rules, "rule int, priority int, name string, low int, high int")
        for cells in (1, 4):
            found = with_first_rule(left, table, ("name", "name"), [("x", "low", "high")], ["priority", "rule"], ["rule"], cells)
            assert {r["id"]: r["rule"] for r in found.collect()} == {i: best(n, x) for i, n, x in rows}


def test_quantiles_are_values_that_reach_their_share(spark):
    rows = [("a", float(x)) for x in (5, 1, 1, 2, 9)] + [("b", 3.0), ("b", None), ("c", None), (None, 4.0), (None, 6.0)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", {"q1": (1, 4), "q3": (3, 4)})
    assert {tuple(r) for r in found.collect()} == {("a", 1.0, 5.0), ("b", 3.0, 3.0), (None, 4.0, 6.0)}


def test_open_count_includes_both_ends(spark):
    intervals = [(1, 4), (4, 4), (2, 9), (5, 6), (2, 9)]
    starts, ends = (spark.createDataFrame([(x[i],) for x in intervals], "at int") for i in (0, 1))
    rows = spark.createDataFrame([(f"r{x}", x) for x in [*range(11), 4]], "name string, at int")
    found = with_open_count(rows, "at", starts, ends, "open")
    expected = sorted((f"r{x}", x, sum(a <= x <= b for a, b in intervals)) for x in [*range(11), 4])
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_values_of_undeclared_documents(spark):
    bodies = ['{"a": {"b/c": [1, null, {"d": "x"}]}, "e": true, "f": 2.0, "g": []}', '{"a": {"b/c": [1e2]}, "e": "no", "f": 12345678901234567890}']
    table = spark.createDataFrame([(b,) for b in bodies], "body string").select(json_values("body").alias("v")).selectExpr("inline(v)")
    assert {(r["path"], r["column_name"], r["text_value"], r["number_value"]) for r in table.collect()} == {
        ("/a/b~1c/0", "a_b/c", None, 1.0), ("/a/b~1c/2/d", "a_b/c_d", "x", None), ("/e", "e", "true", None), ("/f", "f", None, 2.0),
        ("/a/b~1c/0", "a_b/c", None, 100.0), ("/e", "e", "no", None), ("/f", "f", None, 12345678901234567890.0),
    }
    types = {r["column_name"]: r["column_type"] for r in field_types(table, ["column_name"]).collect()}
    assert types == {"a_b/c": "double", "a_b/c_d": "string", "e": "string", "f": "double"}


def test_only_whole_json_objects_have_values():
    for body in (None, "", "[1]", "3", "{'a': 1}", '{"a": 1} x', '{"a": NaN}', '{"a": 1'):
        assert document_values(body) is None
    assert document_values(" {} ") == []


def test_few_documents_are_python_objects_at_once():
    bodies = pa.array([json.dumps({f"field{i}": [n, "text"] for i in range(50)}) for n in range(3000)])
    tracemalloc.start()
    found = values_of_all(bodies)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(x) for x in found] == [100] * 3000
    assert found[2999].as_py() == document_values(bodies[2999].as_py())
    assert peak < 20_000_000
