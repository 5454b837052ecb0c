"""Packing of token sequences: best-fit decreasing over remaining capacities.

Documents longer than the capacity are cut into full pieces and a shorter rest. Only the number of pieces of each
length reaches the driver, at most ``capacity`` numbers however many documents there are. The plan made from them
says which sequences take the pieces of each length; every piece then finds its own place by its number among the
pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.texts import slices, text_or_empty
from feedframe.llm.tokenizing import id_encoder, tokenizer_file
from feedframe.session import read_table, work_dir


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_spaces: bool = False, known: int = 1_100_000
) -> DataFrame:
    """Token ids of every document and its end id, cut into pieces of at most ``capacity`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, piece (from 0), start (the document's
    ids before the piece), length and ids (little-endian unsigned 32-bit). A null or empty text is one piece with
    the end id alone. Repeated rows are documents of their own. Each worker remembers the ids of up to ``known`` words.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, step = id_encoder(tokenizer, keep_spaces, known).encode, end_id.to_bytes(4, "little"), 4 * capacity
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, part))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select("doc_id", text_or_empty("text").alias("text")).mapInArrow(cut, schema)


class OpenBins:
    """Sequences by remaining capacity, under a segment tree that finds the tightest one that still fits."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.size)
        self.ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # first sequence and count, by remaining

    def change(self, remaining: int, by: int) -> None:
        node = remaining + self.size
        while node:
            self.counts[node] += by
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that an open sequence has."""
        node = length + self.size
        if self.counts[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.counts[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.size
            node >>= 1
        return None

    def put(self, remaining: int, first: int, count: int) -> None:
        self.ranges[remaining].append((first, count))
        self.change(remaining, count)

    def take(self, remaining: int, most: int) -> tuple[int, int]:
        """Up to ``most`` neighbouring sequences with this remaining capacity: the first and how many."""
        first, count = self.ranges[remaining].pop()
        if count > most:
            self.ranges[remaining].append((first + most, count - most))
            count = most
        self.change(remaining, -count)
        return first, count


def best_fit_plan(pieces_by_length: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing for so many pieces of each length.

    Returns rows (length, number of the first piece, how many pieces, first sequence, offset): the pieces numbered
    from there on lie at that offset of consecutive sequences. The work depends on the capacity, not on the number
    of pieces, since equal lengths are placed together.
    """
    bins, plan, sequences = OpenBins(capacity), [], 0
    for length in sorted(pieces_by_length, reverse=True):
        placed, total = 0, pieces_by_length[length]
        while placed < total:
            remaining = bins.tightest(length)
            if remaining is None:
                new = -(-(total - placed) // (capacity // length))
                bins.put(capacity, sequences, new)
                sequences, remaining = sequences + new, capacity
            first, count = bins.take(remaining, total - placed)
            plan.append((length, placed, count, first, capacity - remaining))
            placed += count
            if remaining > length:
                bins.put(remaining - length, first, count)
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_best_fit(spark: SparkSession, pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Give every piece a place: its columns plus sequence_id and offset (gapless from 0 in each sequence).

    ``length`` must lie between 1 and ``capacity``. The pieces are written once to the shared work folder, since
    their numbering must not change between the passes over them.
    """
    path = work_dir(spark, "packing")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_row", 33))
    by_part = rows.groupBy(F.col(length).alias("_length"), "_part").count()
    counts = {r["_length"]: r["n"] for r in by_part.groupBy("_length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    earlier = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("_length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        keys = plan[:, 0] * (1 << 44) + plan[:, 1]
        at = np.searchsorted(keys, lengths.to_numpy() * (1 << 44) + numbers.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[at, 3] + numbers.to_numpy() - plan[at, 1], "offset": plan[at, 4]})

    same = Window.partitionBy("_length", "_part").orderBy("_row")
    return (
        rows.withColumn("_length", F.col(length))
        .withColumn("_number", F.row_number().over(same) - 1)
        .join(starts, ["_length", "_part"])
        .withColumn("_place", place(F.col("_length"), F.col("_number") + F.col("_before")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def packed_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1, known: int = 1_100_000
) -> DataFrame:
    """Pack all documents: one row per piece with the checksum of its ids and its place.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. An empty table gives no rows.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    pieces = token_pieces(docs, path, capacity, end_id, known=known)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_best_fit(spark, checked, capacity)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole documents table into sequences of 4096 tokens."""
    return packed_documents(spark, read_table(spark, tables_dir, "documents"))
