"""Removal of passages that repeat anywhere in a corpus, found with suffix arrays.

A window is a string of ``length`` bytes. In each window the ``GRAM`` bytes with the smallest hash are its anchor, so
equal windows have equal anchors and meet in the shard of that anchor. Neighbouring windows with equal anchors form a
context. Three kinds of anchor are told apart by counting:

- anchors that occur once: none of their windows repeats;
- anchors whose contexts are all equal: all of their windows repeat, and one suffix array entry stands for them;
- all others: their distinct contexts go to shards of bounded size. Each shard sorts them in a suffix array, and a
  window repeats if it shares ``length`` bytes with its neighbour. An anchor with more contexts than fit in one shard
  is split, and the arrays of its parts are compared pair by pair, by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.suffixes import common_prefixes, found_in, suffix_array
from feedframe.llm.texts import slices, text_or_empty
from feedframe.session import read_table, work_dir

#: Bytes of an anchor.
GRAM = 64
#: Bytes of contexts in one shard's suffix array.
SHARD_BYTES = 1 << 20
#: Window starts handled at once, so that very long texts need little memory; places in a piece fit in 20 bits.
PIECE = 1 << 19


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes at every position, by doubling the hashed length."""
    hashes = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    factor, width = 0xD6E8FEB86659FD93, 1
    while width < GRAM:
        mixed = hashes[:-width] * np.uint64(factor)
        mixed += hashes[width:]
        mixed ^= mixed >> np.uint64(29)
        hashes, width, factor = mixed, 2 * width, factor * 0xD6E8FEB86659FD93 % 2**64 | 1
    return hashes * np.uint64(0xBF58476D1CE4E5B9)


def contexts(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First window, number of windows, anchor hash of each context of a text, and whether its anchor occurs in it more
    than once, so that its own windows may repeat; piece by piece."""
    for first in range(0, len(text) - length + 1, PIECE):
        hashes = gram_hashes(np.frombuffer(text, np.uint8)[first : first + PIECE + length - 1])
        places = np.arange(len(hashes), dtype=np.uint64)  # of equal hashes the first counts as smallest
        least = hashes & ~np.uint64(0xFFFFF) | places
        width, grams = 1, length - GRAM + 1
        while 2 * width <= grams:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < grams:
            least = np.minimum(least[: len(least) - (grams - width)], least[grams - width :])
        anchors = hashes[(least & np.uint64(0xFFFFF)).astype(np.int32)]
        same = anchors[1:] == anchors[:-1]
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        moved = np.concatenate([[False], same & (least[1:] != least[:-1])])
        yield first + starts, np.diff(np.append(starts, len(least))), anchors[starts].view(np.int64), np.logical_or.reduceat(moved, starts)


def corpus_contexts(texts: DataFrame, length: int) -> DataFrame:
    """All contexts of the corpus: doc, first, windows, anchor, the hash of the context's bytes, and whether it holds its
    anchor again."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in slices(batches, 4 << 20):
            rows: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 5 + [np.zeros(0, bool)]]
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
                data = text.as_buffer().to_pybytes()
                for first, windows, anchor, again in contexts(data, length):
                    ends = (first + windows + length - 1).tolist()
                    content = [digest(data[a:b]) for a, b in zip(first.tolist(), ends, strict=True)]
                    rows.append([np.full(len(first), doc), first, windows, anchor, np.array(content, np.uint64).view(np.int64), again])
            columns = [pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "first", "windows", "anchor", "content", "again"])

    return texts.mapInArrow(find, "doc long, first long, windows long, anchor long, content long, again boolean")


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which positions of the joined texts start a window that occurs twice; also the texts' bytes, begins and windows
    in sorted order."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(x) for x in texts], np.int32)
    stops = np.cumsum(sizes, dtype=np.int32)
    ends = np.repeat(stops, sizes)
    order = suffix_array(data, ends, int(sizes.max(initial=0)))
    shared = common_prefixes(data, stops - sizes, ends, order, length) >= length
    twice = np.zeros(len(data), bool)
    twice[order[shared]] = True
    twice[order[np.flatnonzero(shared) - 1]] = True
    return twice, data, stops - sizes, order[ends[order] - order >= length]


def shard_repeats(shard: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated windows in each context of a shard, or between the two parts of a split anchor."""
    one = shard[shard["own"] == shard["left"]]
    other = shard[shard["own"] != shard["left"]]
    if (shard["left"] == shard["right"]).all():
        twice, _, begins, _ = repeated_windows(one["bytes"].tolist(), length)
        found = [(one, begins, twice)]
    elif len(one) and len(other):
        (twice_a, a, begins_a, order_a), (twice_b, b, begins_b, order_b) = (repeated_windows(x["bytes"].tolist(), length) for x in (one, other))
        twice_a[:], twice_b[:] = False, False
        twice_a[order_a[found_in(a, order_a, b, order_b, length) >= 0]] = True
        twice_b[order_b[found_in(b, order_b, a, order_a, length) >= 0]] = True
        found = [(one, begins_a, twice_a), (other, begins_b, twice_b)]
    else:
        found = []
    parts = [pd.DataFrame({"anchor": [], "content": [], "skip": [], "run": []}, dtype="int64")]
    for rows, begins, twice in found:
        edge = np.diff(np.concatenate([[0], twice.astype(np.int8), [0]]))
        begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.searchsorted(begins, begin, side="right") - 1
        parts.append(pd.DataFrame({"anchor": rows["anchor"].to_numpy()[row], "content": rows["content"].to_numpy()[row], "skip": begin - begins[row], "run": end - begin}))
    return pd.concat(parts)


def repeated_spans(spark: SparkSession, texts: DataFrame, length: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Spans (doc, begin, end) of ``texts`` (doc, text as bytes) that windows occurring elsewhere cover; they may overlap."""
    folder = work_dir(spark, "suffixes")
    corpus_contexts(texts, length).write.parquet(f"{folder}/contexts")
    found = spark.read.parquet(f"{folder}/contexts")
    kinds = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"), F.max("again").alias("again"))
    kinds = kinds.where("n > 1 OR again").select("anchor", (F.col("again") | (F.col("a") != F.col("b"))).alias("mixed"))
    # Read back from a table, the join does not share the aggregate's partitions, so Spark can split a very common anchor.
    kinds.write.parquet(f"{folder}/kinds")
    found.join(spark.read.parquet(f"{folder}/kinds"), "anchor").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")

    example = F.min(F.struct("doc", "first", "windows")).alias("example")
    distinct = repeated.where("mixed").groupBy("anchor", "content").agg(F.count("*").alias("n"), example)
    distinct.select("anchor", "content", "n", "example.*").write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    size = F.sum(F.col("windows") + length - 1)
    shards = max(1, -(-(distinct.agg(size).first()[0] or 0) // shard_bytes))
    parts = distinct.groupBy("anchor").agg(F.ceil(size / shard_bytes).cast("int").alias("parts"))
    wanted = distinct.groupBy("doc").agg(F.collect_list(F.struct("first", "windows", "anchor", "content")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, some in zip(batch["text"], batch["wanted"].to_pylist(), strict=True):
                data = text.as_buffer()
                rows += [(x["anchor"], x["content"], data[x["first"] : x["first"] + x["windows"] + length - 1].to_pybytes()) for x in some]
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            kinds = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["anchor", "content", "bytes"])

    # Rows that repeat a document have one key, so an example may be cut twice.
    pieces = texts.join(wanted, "doc").select("text", "wanted").mapInArrow(cut, "anchor long, content long, bytes binary")
    own = F.pmod(F.xxhash64("content"), F.col("parts")).cast("int").alias("own")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("own", other).alias("left"), F.greatest("own", other).alias("right")),
    )
    shard = F.when(F.col("parts") > 1, F.col("anchor")).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    dealt = (
        pieces.join(parts, "anchor").select("anchor", "content", "bytes", "parts", own)
        .withColumn("pair", F.explode(pairs)).select("anchor", "content", "bytes", "own", "pair.*", (F.col("parts") > 1).alias("split"), shard.alias("shard"))
    )
    runs = dealt.groupBy("split", "shard", "left", "right").applyInPandas(
        lambda rows: shard_repeats(rows.drop_duplicates(["anchor", "content"]), length), "anchor long, content long, skip long, run long"
    )
    several = distinct.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("skip"), F.col("windows").alias("run"))
    begin = F.col("first") + F.col("skip")
    mixed = repeated.where("mixed").join(runs.union(several), ["anchor", "content"])
    whole = repeated.where("NOT mixed").select("doc", F.col("first").alias("begin"), (F.col("first") + F.col("windows") + length - 1).alias("end"))
    return whole.union(mixed.select("doc", begin.alias("begin"), (begin + F.col("run") + length - 1).alias("end")))


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut every byte that lies in a ``length``-byte string which also starts anywhere else in the corpus.

    Texts are compared as UTF-8 bytes; matches never cross documents, and all of them are judged on the input.
    Returns the columns of ``docs`` and ``_kept`` (the remaining bytes), ``_bytes``, ``_removed`` and ``_spans`` (the
    maximal removed runs). A null text is empty. Repeated rows are copies of each other.
    """
    text = F.encode(text_or_empty("text"), "UTF-8").alias("text")
    doc = F.xxhash64(F.col("doc_id"), F.col("text")).alias("doc")
    spans = repeated_spans(spark, docs.select(doc, text), length, shard_bytes)
    by_doc = spans.groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("_found"))

    @F.pandas_udf("kept binary, removed long, spans long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for data, some in zip(texts, found, strict=True):
            kept, at, removed, runs = [], 0, 0, 0
            for begin, end in sorted((x["begin"], x["end"]) for x in (some if some is not None else ())):
                if begin > at or not runs:
                    kept.append(data[at:begin])
                    runs += 1
                    at = begin
                removed += max(0, end - at)
                at = max(at, end)
            rows.append((b"".join([*kept, data[at:]]), removed, runs))
        return pd.DataFrame(rows, columns=["kept", "removed", "spans"])

    # The columns of the documents travel in a struct, so that none of them clashes with those used here.
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), doc).join(by_doc, "doc", "left")
    data = F.encode(F.coalesce(F.col("row.text").cast("string"), F.lit("")), "UTF-8")
    return joined.withColumn("_cut", cut(data, F.col("_found"))).select(
        *(F.col(f"row.`{c}`") for c in docs.columns), F.col("_cut.kept").alias("_kept"), F.octet_length(data).cast("long").alias("_bytes"),
        F.col("_cut.removed").alias("_removed"), F.col("_cut.spans").alias("_spans"),
    )


def without_repeats(spark: SparkSession, docs: DataFrame, length: int = 200) -> DataFrame:
    """The documents with repeated passages cut from their texts; a character cut in half goes as a whole."""

    @F.pandas_udf("string")
    def decoded(many: pd.Series) -> pd.Series:
        return pd.Series([x.decode("utf-8", "ignore") for x in many], dtype=object)

    cut = remove_repeats(spark, docs, length)
    text = F.when(F.col("_removed") > 0, decoded("_kept")).otherwise(F.col("text"))
    cut = cut.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(*(F.col(f"`{c}`") for c in docs.columns))


def corpus_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages make up of each document, and the hash of what remains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = remove_repeats(spark, docs)
    return cut.select(
        "doc_id", F.col("_bytes").alias("n_bytes"), F.col("_removed").alias("n_removed"), F.col("_spans").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256")
    )
