"""Near-duplicate documents by SimHash, linked with BK-trees.

Fingerprints within ``bits`` differing bits agree in at least one of ``bits + 1`` blocks, so each block value names a
shard in which all such pairs meet. Each shard builds BK-trees over its distinct fingerprints: children hang at their
whole-number distance from the parent, and a search follows only the edges within the radius. A shard reports one
link from each linked fingerprint to its group's smallest one, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.components import component_roots
from feedframe.llm.texts import text_or_empty
from feedframe.session import read_table, work_dir

#: Fingerprints in one BK-tree; a larger shard is split and its trees are searched pair by pair.
TREE_SIZE = 4096


def simhash(text: str, words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes."""
    tokens = text.encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and ASCII white space only
    if not tokens:
        return 0
    joined = [b" ".join(tokens)] if len(tokens) < words else map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(x, seed) for x in joined], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    whole = len(bits) // 255 * 255  # sums of 255 rows fit in a byte
    votes = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    votes = votes + bits[whole:].sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


class BkTree:
    """Distinct whole numbers by Hamming distance."""

    def __init__(self, root: int):
        self.root = root
        self.children: dict[int, dict[int, int]] = {root: {}}

    def add(self, value: int) -> None:
        node = self.root
        while node != value:
            edges = self.children[node]
            distance = (node ^ value).bit_count()
            if distance not in edges:
                edges[distance] = value
                self.children[value] = {}
                return
            node = edges[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        todo = [self.root]
        while todo:
            node = todo.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            edges = self.children[node]
            if len(edges) <= 2 * radius + 1:
                todo += [child for edge, child in edges.items() if abs(edge - distance) <= radius]
            else:
                todo += [edges[edge] for edge in range(distance - radius, distance + radius + 1) if edge in edges]


def linked(tree_values: list[int], queries: list[int], radius: int) -> dict[int, int]:
    """The smallest value of its group for each value that has a link, over the links from queries to tree values."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    tree = BkTree(tree_values[0])
    for value in tree_values[1:]:
        tree.add(value)
    for value in queries:
        for near in tree.within(value, radius):
            a, b = sorted((root(value), root(near)))
            parent[b] = a
    return {x: r for x in list(parent) if (r := root(x)) != x}


def near_links(fingerprints: DataFrame, bits: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that connect all pairs within ``bits`` differing bits."""
    blocks, width = bits + 1, 64 // (bits + 1)
    cuts = [(i * width, 64 - (blocks - 1) * width if i == blocks - 1 else width) for i in range(blocks)]
    keys = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", at).bitwiseAND((1 << size) - 1).alias("value"))
        for i, (at, size) in enumerate(cuts)
    ]
    members = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    sizes = members.groupBy("block", "value").count().where("count > 1")
    trees = F.ceil(F.col("count") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    # Of a split shard, each tree meets each other tree once: its fingerprints go to every pair that holds it.
    pair = F.transform(
        F.sequence(F.lit(0), F.col("trees") - 1),
        lambda other: F.struct(F.least("own", other).alias("tree"), F.greatest("own", other).alias("query")),
    )
    shards = (
        members.join(sizes.withColumn("trees", trees), ["block", "value"])
        .withColumn("own", own)
        .withColumn("pair", F.explode(pair))
        .select("fingerprint", "block", "value", "own", "pair.*")
    )

    order = ["block", "value", "tree", "query"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[int, int]] = []
        for (*_, tree, query), shard in groupby(rows, key=itemgetter(0, 1, 2, 3)):
            trees: dict[int, list[int]] = {tree: [], query: []}
            for *_, own, value in shard:
                trees[own].append(value & (2**64 - 1))
            if trees[tree] and trees[query]:
                found += linked(trees[tree], trees[query], bits).items()
            if len(found) > 100_000:
                yield as_batch(found)
                found = []
        yield as_batch(found)

    def as_batch(found: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    together = shards.select(*order, "own", "fingerprint").repartition(*order).sortWithinPartitions(*order)
    return together.mapInArrow(search, "a long, b long").distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (a long's bits) and component_id of every document.

    Documents link at ``bits`` or fewer differing fingerprint bits; component_id is the smallest doc_id that links
    reach. Takes ``doc_id`` and ``text``; other columns are ignored. Texts without words, null ones included, have
    the fingerprint zero. Repeated rows stay, with equal results.
    """

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(x, words) for x in texts], np.uint64).view(np.int64))

    path = work_dir(spark, "simhash")
    docs.select("doc_id", fingerprint(text_or_empty("text")).alias("fingerprint")).write.parquet(path)
    marked = spark.read.parquet(path)
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = component_roots(spark, near_links(first.select("fingerprint"), bits))
    groups = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    All columns stay. Rows that repeat a kept doc_id stay as well.
    """
    groups = near_duplicate_groups(spark, docs, words, bits)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def corpus_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hex) and component of every row of the documents table."""
    found = near_duplicate_groups(spark, read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
