"""Byte-level BPE by the sentencepiece library, from a plain rank file.

A rank file lists byte strings by merge rank. The model is serialised directly from it: each byte becomes one
printable letter, each byte string a piece whose score is its negative rank, and the text is not normalised. Pieces
then merge in rank order, as byte-level BPE does. Decoding maps ids back to their byte strings.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import ChunkEncoder, slices, text_or_empty
from feedframe.llm.tokenizing import byte_letters, in_byte_letters, tokenizer_file
from feedframe.session import read_table

#: The split pattern that belongs to the public rank files: contractions, words, numbers, marks and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file with their ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, filter(bytes.strip, lines))}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protobuf field: bytes, a whole number or a 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(value: int) -> bytes:
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def bpe_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model; the piece of rank r has id r + 1, after the unknown piece."""
    letters = byte_letters()
    pieces = [_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))]
    for piece, rank in sorted(ranks.items(), key=lambda x: x[1]):
        name = "".join(letters[b] for b in piece).encode()
        pieces.append(_field(1, _field(1, name) + _field(2, float(-rank)) + _field(3, 1)))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, 0) + b"".join(_field(n, 2**64 - 1) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes texts to ranks and decodes ranks to bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        import sentencepiece

        by_rank = sorted(ranks.items(), key=lambda x: x[1])
        self.table = {rank: piece for piece, rank in by_rank}
        real = [0, *(rank for _, rank in by_rank)]
        model = sentencepiece.SentencePieceProcessor(model_proto=bpe_model(ranks))
        find = regex.compile(pattern).findall

        def encode(chunk: str) -> bytes:
            tokens = find(chunk)
            found: list[int] = []
            for token in tokens:
                whole = ranks.get(token.encode())  # a word that is itself a piece needs no merging
                found += [whole] if whole is not None else [real[i] for i in model.encode(in_byte_letters(token))]
            return np.array(found, "<u4").tobytes()

        self.encode = ChunkEncoder(encode, keep_spaces=True, limit=600_000).encode

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """The coder of the rank file at ``path``, kept by each Python worker."""
    return ByteBpe(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit) of every document; a null text is empty and has no ids."""

    @F.pandas_udf("binary")
    def ids(many: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = byte_bpe(ranks_file)
        for texts in many:
            yield pd.Series([coder.encode(x) for x in texts], dtype=object)

    return docs.select("doc_id", ids(text_or_empty("text")).alias("ids"))


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows with ``decoded``: the UTF-8 bytes that the ids stand for."""

    @F.pandas_udf("binary")
    def text(many: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = byte_bpe(ranks_file)
        for ids in many:
            yield pd.Series([coder.decode(x) for x in ids], dtype=object)

    return encoded.withColumn("decoded", text("ids"))


def coded_and_decoded(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, ids and decoded of every document, as by :func:`encode_texts` and :func:`decode_ids`, in one pass.

    One Python worker does both for a task, so that the coder is held in memory once.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_bpe(ranks_file)
        for batch in slices(batches):
            ids = [coder.encode(x) for x in batch["text"].to_pylist()]
            columns = [batch["doc_id"], pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text"))
    return texts.mapInArrow(code, "doc_id long, ids binary, decoded binary")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents: doc_id, n_tokens and the hashes of the ids and of the decoded bytes."""
    coded = coded_and_decoded(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    n_tokens = F.octet_length("ids").cast("long") / 4
    return coded.select(
        "doc_id",
        n_tokens.cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
