"""Document fingerprints: one-permutation MinHash with optimal densification and packed low-order bits.

Each word shingle is hashed once. The hash's high bits name one of ``BINS`` bins, which keeps its smallest hash. An
empty bin borrows from the first filled bin in an order of its own that is the same for all documents. Of each bin
``BITS`` low-order bits are stored; the likeness of two fingerprints corrects for bins that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.llm.texts import slices, text_or_empty
from feedframe.operators.ordered import sample_split_points, with_range_bucket
from feedframe.session import read_table, shuffle_partitions

BINS, BITS, WORDS = 512, 4, 5

_LENDERS = np.array([np.random.default_rng(b).permutation(BINS) for b in range(BINS)], np.int16)
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 | 1 for i in range(WORDS)], np.uint64)


class WordHashes(dict):
    """The hash of each word met so far, up to ``limit`` words."""

    def __init__(self, limit: int = 800_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return value


def fingerprint(text: str, hashes: WordHashes | None = None) -> bytes:
    """The packed fingerprint of a text's word shingles; a text without words has the empty fingerprint.

    A text of fewer than ``WORDS`` words is one shingle.
    """
    words = text.split()
    if not words:
        return b""
    known = hashes if hashes is not None else WordHashes()
    each = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        shingles += each[i : i + n] * _FACTORS[i]
    shingles ^= shingles >> np.uint64(31)
    shingles *= np.uint64(0xBF58476D1CE4E5B9)
    shingles ^= shingles >> np.uint64(29)
    least = np.full(BINS, 2**64 - 1, np.uint64)
    np.minimum.at(least, (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64), shingles)
    filled = least != np.uint64(2**64 - 1)
    if not filled.all():
        empty = np.flatnonzero(~filled)
        lenders = _LENDERS[empty]
        least[empty] = least[lenders[np.arange(len(empty)), filled[lenders].argmax(axis=1)]]
    low = (least & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """The estimated share of common shingles (Jaccard), 0 to 1; two empty fingerprints are alike."""
    if not one or not other:
        return float(one == other)
    different = np.frombuffer(one, np.uint8) ^ np.frombuffer(other, np.uint8)
    agree = (int((different >> BITS == 0).sum()) + int((different & (2**BITS - 1) == 0).sum())) / BINS
    chance = 2.0**-BITS
    return min(1.0, max(0.0, (agree - chance) / (1 - chance)))


def with_next(docs: DataFrame, buckets: int) -> DataFrame:
    """Documents dealt out so that each bucket holds a range of doc_ids and, marked ``after``, the document that
    follows its last one in descending order; the highest document follows the lowest.

    Only one document per bucket is sent twice.
    """
    points = sample_split_points(docs.select("doc_id"), [F.col("doc_id")], buckets)
    dealt = with_range_bucket(docs, [F.col("doc_id")], points, "bucket")
    highest = dealt.select("bucket", "doc_id").groupBy("bucket").agg(F.max("doc_id").alias("doc_id"))  # one row per bucket
    above, top = Window.orderBy("bucket"), Window.partitionBy()
    wanted_by = F.coalesce(F.lead("bucket").over(above), F.min("bucket").over(top))
    edges = highest.select("doc_id", wanted_by.alias("bucket"))
    after = docs.join(F.broadcast(edges), F.equal_null(docs["doc_id"], edges["doc_id"])).select(edges["bucket"], docs["doc_id"], "text", F.lit(True).alias("after"))
    return dealt.select("bucket", "doc_id", "text", F.lit(False).alias("after")).union(after)


def edited_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last third comes from the next document.

    The next document is the one with the next smaller doc_id (rows that repeat an id follow by text); after the last
    comes the first. Takes doc_id and text; a null text is empty. Returns doc_id, n_chars, edited (the text),
    fingerprint and edited_fingerprint (bytes), near_edited and near_next.
    """
    parts = shuffle_partitions(spark)
    # Several buckets for each task even out how the buckets fall.
    dealt = with_next(docs.select("doc_id", text_or_empty("text").alias("text")), 8 * parts)
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, before = WordHashes(), None
        for batch in slices(batches):
            rows = []
            for bucket, doc_id, text, after in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if before and before[0] != bucket:
                    before = None
                if after and not before:
                    continue
                own = fingerprint(text, hashes)
                if before:
                    _, last_id, last_text, last = before
                    cut = len(last_text) // 3
                    edited = last_text[: len(last_text) - cut] + text[:cut]
                    new = fingerprint(edited, hashes)
                    rows.append((last_id, len(last_text), edited, last, new, likeness(last, new), likeness(last, own)))
                before = None if after else (bucket, doc_id, text, own)
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    order = [F.col("bucket"), F.col("after"), F.desc("doc_id"), F.col("text")]
    schema = "doc_id long, n_chars long, edited string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"
    return dealt.repartition(parts, "bucket").sortWithinPartitions(*order).mapInArrow(compare, schema)


def corpus_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints (hex) of all documents and their edited versions, with their likeness."""
    found = edited_fingerprints(spark, read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )
