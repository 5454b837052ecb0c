"""Ranked lexical search over an inverted index whose documents are grouped by length.

A score divides the occurrences of a term by a normaliser that grows with the document's length. Documents with the same
normaliser form a stratum, so within it the impact of a term depends on its occurrences alone and is computed once for each
number of them. The index holds blocks of one stratum each: its documents, its terms, and the postings of each term
with the most occurrences first.

A search reads every block once. What a stratum can add to a query at most follows from the first posting of each
term; strata are visited in the order of these bounds, and those that can't reach the best scores so far are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.texts import slices, text_or_empty
from feedframe.session import read_table, work_dir

#: Postings in one block of the index.
BLOCK_POSTINGS = 500_000
#: A stratum with more than this part of all postings is dealt to several tasks; there are fewer such strata than parts.
COMMON_PARTS = 1000
#: Bytes of query texts answered in one pass over the index.
QUERY_BYTES = 4 << 20
#: Query terms times documents up to which all queries are scored at once.
FEW_CELLS = 1 << 20

#: Stands for a null id in the index.
NO_ID = -(2**63)

# Terms are runs of ASCII letters and digits and of all bytes beyond ASCII, A to Z in lower case.
TO_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | bytes) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text.encode() if isinstance(text, str) else text).translate(TO_TERMS).split()


def normaliser(length: int, documents: int, total: int) -> int:
    """How much the length of a document (in terms) weighs against its terms' occurrences, in hundredths."""
    return 10 + 90 * length * documents // total


def impact(occurrences: np.ndarray, m: int) -> np.ndarray:
    return 1_000_000_000 * occurrences // (1000 * occurrences + 8 * m)


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def document_terms(docs: DataFrame) -> DataFrame:
    """Each document that has terms: doc_id, n (its terms with repeats), postings (its distinct terms), terms, joined by
    spaces, and their occurrences as 32-bit integers."""
    columns = ["doc_id", "n", "postings", "terms", "occurrences"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 << 20):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if some := terms(text.as_buffer().to_pybytes()):
                    counts = Counter(some)
                    times = np.fromiter(counts.values(), "<i4", len(counts))
                    rows.append((doc_id, len(some), len(counts), b" ".join(counts), times.tobytes()))
            kinds = [pa.int64()] * 3 + [pa.binary()] * 2
            values = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(values, kinds, strict=True)], columns)

    found = docs.select("doc_id", text_or_empty("text").alias("text"))
    return found.mapInArrow(count, "doc_id long, n long, postings long, terms binary, occurrences binary")


def blocks_of_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index blocks from documents sorted by normaliser and id."""
    names = ["m", "docs", "terms", "ends", "occurrences", "places"]
    held: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        some = pa.Table.from_batches(held)
        held.clear()
        coded = pa.array(b" ".join(some["terms"].to_pylist()).split(b" "), pa.binary()).dictionary_encode()
        codes, times = coded.indices.to_numpy(), np.frombuffer(b"".join(some["occurrences"].to_pylist()), "<i4")
        places = np.repeat(np.arange(len(some), dtype="<i4"), some["postings"].to_numpy())
        order = np.lexsort((places, -times, codes))
        ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary))).astype("<i4")
        docs = some["doc_id"].fill_null(NO_ID).to_numpy().astype("<i8")
        values = [docs.tobytes(), b" ".join(coded.dictionary.to_pylist()), *(x.tobytes() for x in (ends, times[order], places[order]))]
        return pa.RecordBatch.from_arrays([some["m"].chunk(0)[:1], *(pa.array([x], pa.binary()) for x in values)], names)

    postings = 0
    for batch in slices(batches, 4 << 20):
        strata = batch["m"].to_numpy()
        edges = [0, *(np.flatnonzero(strata[1:] != strata[:-1]) + 1).tolist(), len(strata)]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            if begin == end:
                continue
            if held and (postings >= BLOCK_POSTINGS or held[0]["m"][0].as_py() != strata[begin]):
                yield block()
                postings = 0
            held.append(batch.slice(begin, end - begin))
            postings += pc.sum(held[-1]["postings"]).as_py()
    if held:
        yield block()


def write_index(spark: SparkSession, docs: DataFrame, folder: str) -> None:
    """Index all terms of ``docs`` (doc_id, text; other columns are ignored) in ``folder``.

    Documents without terms, null texts among them, are left out. Repeated rows count as documents of their own. An
    empty table gives an index without blocks.
    """
    document_terms(docs).write.parquet(f"{folder}/documents")
    found = spark.read.parquet(f"{folder}/documents")
    size = found.agg(F.count("*").alias("documents"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "postings")))
    size.write.parquet(f"{folder}/size")
    documents, total, postings = spark.read.parquet(f"{folder}/size").first()
    found = found.withColumn("m", F.expr(f"10 + (90 * n * {documents}L) DIV {max(total, 1)}L"))
    strata = found.groupBy("m").agg(F.sum("postings").alias("held")).where(F.col("held") * COMMON_PARTS > postings)
    common = strata.select("m", F.ceil(F.col("held") * COMMON_PARTS / postings).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0))
    dealt = found.join(F.broadcast(common), "m", "left").withColumn("part", part).repartition("m", "part").sortWithinPartitions("m", "doc_id")
    kinds = "m long, docs binary, terms binary, ends binary, occurrences binary, places binary"
    dealt.select("m", "doc_id", "postings", "terms", "occurrences").mapInArrow(blocks_of_strata, kinds).write.parquet(f"{folder}/blocks")


def split_terms(joined: pa.Scalar) -> pa.Array:
    return pa.array(joined.as_py().split(b" "), pa.binary())


class Block:
    """One block of the index, as far as it concerns the terms of the queries."""

    def __init__(self, row: dict[str, pa.Scalar], vocabulary: pa.Array, weights: np.ndarray):
        self.docs = np.frombuffer(row["docs"].as_buffer(), "<i8")
        held = pc.index_in(vocabulary, split_terms(row["terms"]))
        self.held = held.fill_null(-1).to_numpy()  # where each term of the queries is in this block
        self.ends, self.places, occurrences = (np.frombuffer(row[c].as_buffer(), "<i4") for c in ("ends", "places", "occurrences"))
        self.begins = np.concatenate([[0], self.ends[:-1]])
        distinct, which = np.unique(occurrences, return_inverse=True)
        self.impacts = impact(distinct.astype(np.int64), row["m"].as_py())[which]
        self.most = np.where(self.held >= 0, self.impacts[self.begins[self.held]], 0) * weights

    def scores(self, wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What one query gives each document."""
        found = np.zeros(len(self.docs), np.int64)
        for term in wanted:
            if (at := self.held[term]) >= 0:
                postings = slice(self.begins[at], self.ends[at])
                found[self.places[postings]] += weights[term] * self.impacts[postings]
        return found

    def all_scores(self, joined: np.ndarray, firsts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What each query gives each document, all at once: quicker where documents are few."""
        terms = np.flatnonzero(self.held >= 0)
        row = np.full(len(self.begins), -1)
        row[self.held[terms]] = np.arange(len(terms))
        rows = np.repeat(row, self.ends - self.begins)
        asked = rows >= 0
        table = np.zeros((len(terms) + 1, len(self.docs)), np.int64)  # the last row stands for terms not held
        table[rows[asked], self.places[asked]] = self.impacts[asked]
        table[:-1] *= weights[terms][:, None]
        place = np.full(len(self.held), len(terms))
        place[terms] = np.arange(len(terms))
        return np.add.reduceat(table[place[joined]], firsts)


def best(scores: np.ndarray, docs: np.ndarray, count: int) -> np.ndarray:
    """Positions of the highest scores, equal ones by id."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        kept = np.flatnonzero(scores >= least)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((docs[kept], -scores[kept]))[:count]]


def search_index(spark: SparkSession, folder: str, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best documents for each row of ``items`` (item_id, text): item_id, rank, doc_id and score.

    A term counts once for each item. Only scores above 0 are given; equal ones go by ascending doc_id. Items without
    terms give no row, and items repeated as a whole are answered once.
    """
    documents = spark.read.parquet(f"{folder}/size").first()["documents"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    answers, some, held = [], [], 0
    for row in items.select("item_id", text_or_empty("text").alias("text")).distinct().toLocalIterator():
        some.append((row["item_id"], sorted(set(terms(row["text"])))))
        held += len(row["text"])
        if held >= QUERY_BYTES:
            answers.append(_answers(blocks, documents, some, count))
            some, held = [], 0
    answers.append(_answers(blocks, documents, some, count))
    found = answers[0]
    for more in answers[1:]:
        found = found.union(more)
    return found


def _answers(blocks: DataFrame, documents: int, items: list[tuple[int, list[bytes]]], count: int) -> DataFrame:
    vocabulary = pa.array(sorted({t for _, some in items for t in some}), pa.binary())
    place = {t: i for i, t in enumerate(vocabulary.to_pylist())}

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block_terms, ends in zip(batch["terms"], batch["ends"], strict=True):
                at = pc.index_in(vocabulary, split_terms(block_terms)).fill_null(-1).to_numpy()
                total += np.where(at >= 0, np.diff(np.frombuffer(ends.as_buffer(), "<i4"), prepend=0)[at], 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "n"])

    weights = np.zeros(len(vocabulary), np.int64)
    counted = blocks.select("terms", "ends").mapInArrow(holding, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in counted.toLocalIterator():  # at most one row per term of these queries
        weights[row["term"]] = term_weight(documents, row["n"])
    wanted = [np.array([place[t] for t in some], np.int64) for _, some in items]
    asked = [i for i, some in enumerate(wanted) if len(some)]
    joined = np.concatenate([np.zeros(0, np.int64), *(wanted[i] for i in asked)])
    firsts = np.cumsum([0, *(len(wanted[i]) for i in asked)])[:-1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = [np.zeros(0, np.int64)] * len(asked)
        scores = [np.zeros(0, np.int64)] * len(asked)
        least = np.ones(len(asked), np.int64)  # the score that a document needs to count
        for batch in slices(batches, 16 << 20) if asked else ():
            strata = [Block({c: batch[c][i] for c in batch.schema.names}, vocabulary, weights) for i in range(batch.num_rows)]
            bounds = np.array([np.add.reduceat(x.most[joined], firsts) for x in strata])
            for at in np.argsort(-bounds.max(axis=1), kind="stable"):
                open_ = np.flatnonzero(bounds[at] >= least)
                few = len(joined) * len(strata[at].docs) <= FEW_CELLS and len(open_)
                together = strata[at].all_scores(joined, firsts, weights) if few else None
                if few:
                    open_ = np.flatnonzero(together.max(axis=1) >= least)
                for i in open_:
                    found = together[i] if few else strata[at].scores(wanted[asked[i]], weights)
                    some = np.flatnonzero(found >= least[i])
                    more_scores, more_docs = np.append(scores[i], found[some]), np.append(docs[i], strata[at].docs[some])
                    kept = best(more_scores, more_docs, count)
                    scores[i], docs[i] = more_scores[kept], more_docs[kept]
                    if len(kept) == count:
                        least[i] = scores[i][-1]
        numbers = np.repeat(np.array(asked, np.int64), [len(x) for x in docs])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in ([numbers], docs, scores)], ["item", "doc_id", "score"])

    found = blocks.mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    ids = F.array(*(F.lit(x) for x, _ in items)) if items else F.array(F.lit(None))
    return found.select(F.get(ids, F.col("item").cast("int")).cast("long").alias("item_id"), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    folder = work_dir(spark, "lexical-index")
    write_index(spark, read_table(spark, tables_dir, "documents"), folder)
    return search_index(spark, folder, read_table(spark, tables_dir, "benchmark"))
