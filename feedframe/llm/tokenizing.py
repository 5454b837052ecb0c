"""Token ids of texts by the tokenizers library, encoded once per distinct word in each Python worker."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from functools import lru_cache

from feedframe.llm.texts import ChunkEncoder, KnownChunks

#: Marks that always form tokens apart from the letters before them.
_MARKS = ".,;:!?%*&$#|)"
#: Between two words a line end is a token of its own.
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies use for each byte, in the order of the bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


_LETTERS = "".join(x for _, x in sorted(byte_letters().items()))


def in_byte_letters(text: str) -> str:
    """The text's UTF-8 bytes as byte letters."""
    return text if text.isascii() and text.isalpha() else charmap_decode(text.encode(), "strict", _LETTERS)[0]


@lru_cache(maxsize=2)
def id_encoder(path: str, keep_spaces: bool, known: int = 1_100_000) -> ChunkEncoder:
    """An encoder for the byte-level tokenizer file at ``path``, which every worker must be able to open.

    It remembers the ids of up to ``known`` chunks. Plain words, maybe followed by marks, go straight to the tokenizer's merge model; all else takes the whole
    tokenizer. Both give the ids that the tokenizer gives for the whole text.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    merge, normal = tokenizer.model.tokenize, tokenizer.normalizer
    lower = normal is not None and normal.normalize_str("A") == "a"
    space = in_byte_letters(" ")
    one = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]

    def whole(text: str) -> bytes:
        return b"".join([one[i] for i in tokenizer.encode(text, add_special_tokens=False).ids])

    marks, line_end = KnownChunks(whole, 10_000), whole("\n") if keep_spaces else b""

    def encode_line(chunk: str) -> bytes:
        core = chunk.rstrip(_MARKS)
        word = core[1:] if keep_spaces and core[:1] == " " else core
        if word.isascii() and word.isalpha():  # of plain letters only the case can change
            plain = word.lower() if lower else word
        else:
            plain = normal.normalize_str(word) if normal else word
        if not plain.isalpha():
            return whole(chunk)
        letters = in_byte_letters(plain)
        ids = b"".join([one[t.id] for t in merge(letters if len(word) == len(core) else space + letters)])
        return ids if len(core) == len(chunk) else ids + marks[chunk[len(core) :]]

    def encode(chunk: str) -> bytes:
        return line_end.join(map(encode_line, _LINE_END.split(chunk))) if "\n" in chunk else encode_line(chunk)

    return ChunkEncoder(encode, keep_spaces, known)
