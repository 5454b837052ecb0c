"""Exact top-k search by inner product over a bit-sliced index.

Vector components are whole numbers. An index block holds up to ``BLOCK`` vectors as bitmaps: for each component, one
bitmap per binary digit. For a query, the bitmaps of all components are added digit by digit with bitwise full
adders, which gives the scores of all vectors of the block as bitmaps too. The best k are then picked from the most
significant digit downward; only the last tie needs the order of ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.session import read_table, shuffle_partitions, work_dir

#: Vectors in one index block.
BLOCK = 1 << 16


class SlicedBlock:
    """Vectors (rows of whole numbers, sorted by id) as bitmaps by component and binary digit."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low = int(vectors.min(initial=0))
        raised = (vectors - low).astype(np.uint64)
        self.digits = max(1, int(raised.max(initial=0)).bit_length())
        self.words = -(-len(vectors) // 64)
        bits = np.zeros((vectors.shape[1], self.digits, self.words * 64), np.uint8)
        for d in range(self.digits):
            bits[:, d, : len(vectors)] = (raised >> np.uint64(d) & np.uint64(1)).T
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.flipped = ~self.slices
        self.all = np.packbits(np.arange(self.words * 64) < len(vectors), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """The digits of every vector's score, up to a constant, least significant first.

        A negative factor takes the flipped bitmaps, so that only positive numbers are added.
        """
        columns: dict[int, list[np.ndarray]] = {}
        for digit in range(int(np.abs(query).max(initial=0)).bit_length()):
            for i in np.flatnonzero(np.abs(query) >> digit & 1):
                columns.setdefault(digit, []).append(self.slices[i] if query[i] > 0 else self.flipped[i])
        # Add whole numbers of one weight three at a time: a sum without carries, and the carries at double weight.
        level = min(columns, default=0)
        while any(len(x) > 2 for x in columns.values()):
            rows = columns.get(level, [])
            while len(rows) > 2:
                a, b, c = rows.pop(), rows.pop(), rows.pop()
                half = a ^ b
                rows.append(half ^ c)
                columns.setdefault(level + 1, []).append(a & b | half & c)
            level += 1
        digits: dict[int, list[np.ndarray]] = {}
        for weight, rows in columns.items():
            for row in rows:
                for d in range(self.digits):
                    digits.setdefault(weight + d, []).append(row[d])
        out, place = [], 0
        while place <= max(digits, default=-1):
            rows = digits.get(place, [])
            while len(rows) > 1:
                a, b = rows.pop(), rows.pop()
                c = rows.pop() if rows else None
                half = a ^ b
                rows.append(half if c is None else half ^ c)
                digits.setdefault(place + 1, []).append(a & b if c is None else a & b | half & c)
            out.append(rows[0] if rows else np.zeros(self.words, np.uint64))
            place += 1
        return out

    def top(self, query: np.ndarray, k: int, leave_out: np.ndarray) -> np.ndarray:
        """Row numbers of the k highest scores, ties to the first rows, in no order, without the rows ``leave_out``."""
        sure, tied = np.zeros(self.words, np.uint64), self.all.copy()
        for row in leave_out.tolist():
            tied[row // 64] &= ~np.uint64(1 << row % 64)
        have = 0
        for digit in reversed(self.scores(query)):
            with_digit = tied & digit
            n = have + int(np.bitwise_count(with_digit).sum())
            if n >= k:
                tied = with_digit
            else:
                sure, have, tied = sure | with_digit, n, tied & ~digit
        rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, tied)]
        return np.concatenate([rows[0], rows[1][: k - have]])


def whole_vectors(table: DataFrame, id_column: str, vector: str, scale: int) -> DataFrame:
    """id and floor(scale * x) of every component; vectors that are null, empty or hold a null, NaN or infinity are
    left out. Components must stay below 2^31 after scaling, so that scores fit in a long."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return table.where(F.col(id_column).isNotNull() & (F.size(vector) > 0) & usable).select(F.col(id_column).alias("id"), whole.alias("v"))


def packed_groups(rows: DataFrame, groups: int) -> DataFrame:
    """The rows in so many groups of about equal size, each as one row: its ids and vectors, sorted by id, as bytes."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        vectors = np.array(group["v"].tolist(), np.int64)
        small = np.result_type(np.min_scalar_type(vectors.min()), np.min_scalar_type(vectors.max()), np.int8)
        one = {"group": group["group"].iloc[0], "ids": group["id"].to_numpy(np.int64).tobytes(), "kind": small.str, "vectors": vectors.astype(small).tobytes()}
        return pd.DataFrame([one])

    numbered = rows.select(F.pmod(F.xxhash64("id", "v"), F.lit(groups)).cast("int").alias("group"), "id", "v")
    return numbered.groupBy("group").applyInPandas(pack, "group int, ids binary, kind string, vectors binary")


def unpacked(ids: bytes, kind: str, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of a packed group."""
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(vectors, kind).reshape(len(numbers), -1).astype(np.int64)


def exact_top_k(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank (from 1), vec_id, score.

    Both tables have ``id`` and ``v``, a non-empty array of whole numbers of one length. A query's own id is no
    answer to it. Ties go to the smaller id; repeated rows are answers of their own, and a repeated query is asked
    once. Groups of queries meet the index block by block; each block answers a query with k rows at most.
    """
    folder = work_dir(spark, "top-k")
    blocks = max(1, -(-vectors.count() // block))
    asked = queries.dropDuplicates(["id"])
    parts = max(-(-asked.count() // block), -(-shuffle_partitions(spark) // blocks))
    packed_groups(vectors, blocks).write.parquet(f"{folder}/index")
    packed_groups(asked, parts).write.parquet(f"{folder}/queries")
    index = spark.read.parquet(f"{folder}/index").withColumnRenamed("group", "block")
    groups = spark.read.parquet(f"{folder}/queries").select("group", *(F.col(c).alias(f"q_{c}") for c in ("ids", "kind", "vectors")))
    meetings = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(index, "block")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            ids, rows = unpacked(row.ids, row.kind, row.vectors)
            sliced = SlicedBlock(rows)
            for query, v in zip(*unpacked(row.q_ids, row.q_kind, row.q_vectors), strict=True):
                own = np.arange(*np.searchsorted(ids, [query, query + 1]))
                best = sliced.top(v, k, own)
                found = pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": rows[best] @ v})
                yield found.sort_values(["score", "vec_id"], ascending=[False, True])

    found = meetings.repartition(blocks * parts, "group", "block").mapInPandas(answer, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 64)
    return exact_top_k(spark, vectors, vectors.where("id % 20 = 0"), k=20)
