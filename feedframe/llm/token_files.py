"""Token files: ids of a corpus in document order, Huffman-coded in independent blocks.

A token file set is a folder with two tables. ``blocks`` has one row per block: the part it belongs to (parts follow
the document order), its number and first token there, its documents and their lengths, the packed bits and the bit
offsets of its checkpoints. ``codes`` has the code length of every id. A block holds whole documents and closes once
it has ``BLOCK`` ids, so any block can be read alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.huffman import Coder, code_lengths
from feedframe.llm.texts import slices, text_or_empty
from feedframe.llm.tokenizing import id_encoder, tokenizer_file
from feedframe.session import read_table, shuffle_partitions, work_dir

#: Ids after which a block closes at the next end of a document.
BLOCK = 1 << 17

_BLOCK_COLUMNS = "part int, block int, start long, doc_ids array<long>, lengths array<long>"


def id_blocks(docs: DataFrame, tokenizer: str, end_id: int, parts: int) -> DataFrame:
    """The ids of all documents in ascending doc_id order, in blocks of whole documents."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, part = id_encoder(tokenizer, True).encode, end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        doc_ids, texts, size, block, start = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            small = np.frombuffer(b"".join(texts), "<u4").astype("<u4")
            row = {"part": part, "block": block, "start": start, "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in texts]}
            return pa.RecordBatch.from_pylist([row | {"ids": small.tobytes()}], schema)

        for batch in slices(batches):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                texts.append(encode(text) + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK:
                    yield close()
                    doc_ids, texts, size, block, start = [], [], 0, block + 1, start + size
        if texts:
            yield close()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("start", pa.int64()), ("doc_ids", longs), ("lengths", longs), ("ids", pa.binary())])
    ordered = docs.select("doc_id", text_or_empty("text").alias("text")).repartitionByRange(parts, "doc_id")
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(gather, f"{_BLOCK_COLUMNS}, ids binary")


def id_counts(blocks: DataFrame, ids: int) -> np.ndarray:
    """How often each of the ``ids`` possible token ids occurs, over all blocks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ids, np.int64)
        for batch in batches:
            for block in batch["ids"]:
                total += np.bincount(np.frombuffer(block.as_buffer(), "<u4"), minlength=ids)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counts = np.zeros(ids, np.int64)
    found = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    for row in found.toLocalIterator():  # at most one row per id of the vocabulary
        counts[row["id"]] = row["n"]
    return counts


def write_token_files(
    spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end_id: int, limit: int = 16
) -> None:
    """Encode all documents and write them to ``folder`` as a token file set.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text is empty: its document is the end id alone.
    Repeated rows are written as often as they occur. An empty table gives a set without blocks.
    """
    from tokenizers import Tokenizer

    staged = f"{folder}/ids"
    id_blocks(docs, tokenizer, end_id, shuffle_partitions(spark)).write.option("compression", "zstd").parquet(staged)
    blocks = spark.read.parquet(staged)
    vocabulary = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    lengths = code_lengths(id_counts(blocks, vocabulary), limit)

    @F.pandas_udf("bits binary, checkpoints binary")
    def pack(many: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = Coder(lengths)
        for ids in many:
            packed = [coder.encode(np.frombuffer(x, "<u4")) for x in ids]
            yield pd.DataFrame({"bits": [b for b, _ in packed], "checkpoints": [c.tobytes() for _, c in packed]})

    packed = blocks.withColumn("packed", pack("ids")).select("part", "block", "start", "doc_ids", "lengths", "packed.*")
    packed.write.option("compression", "uncompressed").parquet(f"{folder}/blocks")
    codes = pd.DataFrame({"id": np.arange(len(lengths)), "bits": lengths.astype(int)})
    spark.createDataFrame(codes, "id long, bits int").coalesce(1).write.parquet(f"{folder}/codes")


def read_token_files(
    spark: SparkSession, folder: str, digest: Callable[[np.ndarray], object] | None = None, kind: str = "binary"
) -> DataFrame:
    """Documents of a token file set: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` holds little-endian unsigned 32-bit ids, or what ``digest`` makes of them, of the SQL type ``kind``.
    """
    found = spark.read.parquet(f"{folder}/codes").toPandas().sort_values("id")  # one row per id of the vocabulary
    lengths = found["bits"].to_numpy(np.uint8)
    blocks = spark.read.parquet(f"{folder}/blocks")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = blocks.groupBy("part").agg(F.sum(size).alias("n")).toPandas().sort_values("part")  # one row per part
    begins = dict(zip(parts["part"], parts["n"].cumsum() - parts["n"], strict=True))
    make = digest or (lambda ids: ids.astype("<u4").tobytes())

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(lengths)
        for batch in batches:
            for at in range(0, len(batch), 16):
                some = batch.iloc[at : at + 16]
                counts = [int(x.sum()) for x in some["lengths"]]
                points = [np.frombuffer(x, "<u4") for x in some["checkpoints"]]
                for row, ids in zip(some.itertuples(), coder.decode(list(zip(some["bits"], points, counts, strict=True))), strict=True):
                    ends = np.cumsum(row.lengths)
                    texts = [make(x) for x in np.split(ids, ends[:-1])]
                    yield pd.DataFrame({"doc_id": row.doc_ids, "start": begins[row.part] + row.start + ends - row.lengths, "n_tokens": row.lengths, "ids": texts})

    return blocks.mapInPandas(unpack, f"doc_id long, start long, n_tokens long, ids {kind}")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents table as token files and read it back: doc_id, start, n_tokens and the ids' checksum."""
    import zlib

    folder = work_dir(spark, "token-files")
    write_token_files(spark, read_table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    read = read_token_files(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
    return read.withColumnRenamed("ids", "ids_crc32")
