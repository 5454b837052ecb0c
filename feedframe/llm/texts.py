"""Shared helpers for jobs that read whole texts in Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words and chunks that a Python worker remembers in jobs where several text stages share it.
FEW_KNOWN = 150_000
#: Bytes of Arrow data handled at once in a task, so that a batch of long texts does not multiply in memory.
SLICE_BYTES = 8 << 20

_SPACE_AFTER_WORD = re.compile(r"(?<=\S)(?= )")


def text_or_empty(column: str) -> Column:
    """The text column as a string, a null as the empty text."""
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes; a single larger row stays whole."""
    for batch in batches:
        step = max(1, int(batch.num_rows * most / max(batch.nbytes, 1)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


class KnownChunks(dict):
    """Ids by chunk, found when a chunk is first met; it starts anew once it holds ``limit`` chunks."""

    def __init__(self, encode: Callable[[str], bytes | None], limit: int):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, chunk: str) -> bytes | None:
        if len(self) >= self.limit:
            self.clear()
        self[chunk] = ids = self.encode(chunk)
        return ids


class ChunkEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, encoding each distinct chunk only once.

    A text is cut before each single space that follows a non-space character. No token of a tokenizer that splits
    words at white space crosses such a cut, so the ids of the chunks joined are the ids of the text.
    ``keep_spaces`` says whether the space belongs to the chunk after it (byte-level tokenizers) or is dropped.
    """

    def __init__(self, encode: Callable[[str], bytes], keep_spaces: bool, limit: int = 1_100_000):
        self.keep_spaces = keep_spaces
        self.whole = KnownChunks(encode, limit // 7)

        def after_space(chunk: str) -> bytes | None:
            # A chunk that ends in white space may form a token with the next space: its text is cut with care.
            return None if not chunk or chunk[-1].isspace() else encode(" " + chunk)

        self.chunks = KnownChunks(after_space if keep_spaces else encode, limit)

    def encode(self, text: str) -> bytes:
        rest = text.split(" ")
        if not self.keep_spaces:
            return b"".join(map(self.chunks.__getitem__, rest))
        first = rest.pop(0)
        if not (first and first[-1].isspace()):
            try:
                return self.whole[first] + b"".join(map(self.chunks.__getitem__, rest))
            except TypeError:  # a None among the chunks
                pass
        return b"".join(map(self.whole.__getitem__, _SPACE_AFTER_WORD.split(text)))
