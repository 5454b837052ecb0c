"""Ranked search against scores computed for every document, on made-up texts."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from feedframe.llm import lexical_search
from feedframe.llm.lexical_search import search_index, write_index

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))


def expected(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], count: int) -> list[tuple]:
    known = [(i, Counter(terms(text))) for i, text in docs if terms(text)]
    total = sum(sum(c.values()) for _, c in known)
    rows = []
    for item, text in set(items):
        scores = []
        for doc_id, counts in known:
            m, score = 100 - 90 + 90 * sum(counts.values()) * len(known) // total, 0
            for term in set(terms(text)) & set(counts):
                holding = sum(term in c for _, c in known)
                score += floor(1000 * log((2 * len(known) + 2) / (2 * holding + 1))) * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            scores += [(-score, doc_id is not None, doc_id)] * (score > 0)
        rows += [(item, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:count])]
    return sorted(rows)


@pytest.mark.parametrize("few_cells", [0, 1 << 20])
def test_best_documents_equal_a_full_scan(spark, tmp_path, monkeypatch, few_cells):
    monkeypatch.setattr(lexical_search, "FEW_CELLS", few_cells)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 60)
    dice = random.Random(5)
    words = ["Alpha", "beta", "été", "Ä", "b2", "x_y", "the", "the", "the", "日本", "don't"]
    texts = [" ".join(dice.choices(words, k=dice.choice([1, 2, 3, 3, 40]))) for _ in range(200)]
    texts += [None, "", " .,-", "rare word", "rare word", "beta " * 5000, *["the same"] * 60]
    docs = [(None, "twice rare"), *enumerate(texts)]
    items = [(1, "the beta"), (2, None), (3, "RARE, été!"), (4, "nowhere"), (5, "Alpha alpha x 日本 Ä"), (5, "Alpha alpha x 日本 Ä"), (6, "same the word"), (7, "twice")]
    table = spark.createDataFrame([(i, t, 7, "y") for i, t in docs], "doc_id long, text string, m int, terms string").repartition(4)
    write_index(spark, table, str(tmp_path / "index"))
    found = search_index(spark, str(tmp_path / "index"), spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, found.collect())) == expected(docs, items, 4)


def test_empty_tables_give_no_hits(spark, tmp_path):
    write_index(spark, spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "index"))
    for items in ([], [(1, "word")]):
        assert search_index(spark, str(tmp_path / "index"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
