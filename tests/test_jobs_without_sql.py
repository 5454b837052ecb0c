"""Jobs whose results plain SQL cannot state, checked against Python over the same tables or by their laws."""

from __future__ import annotations

import json
import os
from collections import Counter

import pyarrow.parquet as pq

from feedframe.plans import accounts as A
from feedframe.plans import check_runs as C
from feedframe.plans import ledger_loads as L
from feedframe.plans import ledger_steps as LS


def _rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def _utf8(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def _json_key(meta, key):
    if meta is None:
        return None, False
    try:
        pairs = json.loads(meta, object_pairs_hook=list)
    except ValueError:
        return None, False
    if not isinstance(pairs, list):
        return None, False
    values = [v for k, v in pairs if k == key]
    if not values:
        return None, False
    v = values[0]
    if v is None:
        return None, len(values) > 1
    text = v if isinstance(v, str) else json.dumps(v)
    return text, len(values) > 1


def test_extract_meta_keys_matches_python_json(spark, tables_dir):
    src = {r["row_id"]: r["meta"] for r in _rows(tables_dir, "check_runs")}
    for r in C.extract_meta_keys(spark, tables_dir).collect():
        x, x_twice = _json_key(src[r.row_id], "x")
        y, _ = _json_key(src[r.row_id], "y")
        if not x_twice:
            assert r.x == x, (r.row_id, src[r.row_id])
        assert r.y == y, (r.row_id, src[r.row_id])


def _documents(tables_dir):
    docs = {}
    for r in _rows(tables_dir, "package_docs"):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, dict):
            docs[r["doc_id"]] = doc
    return docs


def test_company_sector_flags(spark, tables_dir):
    sectors = {r["sector_name"]: r for r in _rows(tables_dir, "sectors")}
    joined = [(a, sectors[a["sector"]]) for a in _rows(tables_dir, "accounts") if a["sector"] in sectors]
    flags = [f for f in A.SECTOR_FLAGS if not joined or not all(s[f] == 0 for _, s in joined)]
    got = A.company_sector_flags(spark, tables_dir)
    assert got.columns == ["acct_id", "company_name", "sector", *flags]
    exp = sorted((a["acct_id"], *[s[f] for f in flags]) for a, s in joined)
    assert sorted((r.acct_id, *[r[f] for f in flags]) for r in got.collect()) == exp


def test_csv_exports_round_trip(spark, tables_dir):
    load = L.ledger_load(spark, tables_dir)
    expected = {name: df.count() for name, df in load.tables.items()}
    assert {r.table_name: r.rows for r in L.export_ledger_tables_csv(spark, tables_dir).collect()} == expected
    by_feed = L.export_ledger_by_feed(spark, tables_dir).collect()
    assert {r.table_name: r.rows for r in by_feed} == expected
    assert {(r.feed, r.workflow) for r in by_feed} == {("ledger_load", "daily")}


def test_ledger_pairs_law(spark, sf_dir):
    pairs = LS.ledger_totals_as_pairs(spark, sf_dir)
    per_entry = Counter(r.entry_id for r in pairs.select("entry_id").collect())
    assert set(per_entry.values()) == {12}


def _words(messages):
    out = Counter()
    for r in messages:
        if r["value"] is not None:
            out.update(_utf8(r["value"]).split(" "))
    return out


def test_ledger_pairs_match_sql_within_a_cent(spark, tables_dir):
    from tests.oracle import duck_rows

    cols, rows = duck_rows(tables_dir, LS.LEDGER_TOTALS_AS_PAIRS_SQL)
    expected = {(r[0], r[1]): r[2] for r in rows}
    got = {(r.entry_id, r.key): r.value for r in LS.ledger_totals_as_pairs(spark, tables_dir).collect()}
    assert got.keys() == expected.keys()
    for k, v in got.items():
        e = expected[k]
        if k[1] in ("debit", "credit", "adj_debit", "adj_credit", "adj_amount") and v is not None and e is not None:
            assert abs(float(v) - float(e)) <= 0.0100001 and len(v.split(".")[1]) == 2, (k, v, e)
        else:
            assert v == e, (k, v, e)


def test_a_rerun_adds_status_reports(spark, scratch):
    rows = [(i, 1, 2, i % 2, "test1" if i else None) for i in range(4)]  # made-up check runs
    runs = spark.createDataFrame(rows, "row_id long, occ_id long, ccy_id long, run_id long, test string")
    more = {"code": "string", "amt": "string", "tags": "array<string>", "meta": "string", "checked_at": "timestamp_ntz"}
    runs.selectExpr("*", *(f"CAST(NULL AS {t}) AS {c}" for c, t in more.items())).write.parquet(f"{scratch}/check_runs.parquet")
    lines = []
    for _ in range(2):
        assert C.check_status_report(spark, scratch, outbound=f"{scratch}/out").count() == 4
        lines.append(spark.read.text(f"{scratch}/out").count())
    assert lines == [12, 24]
