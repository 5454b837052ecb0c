"""Canonical length-limited Huffman codes over token ids, with vectorized packing and table-driven reading.

A block of ids is one run of bits. Every ``STEP`` ids a checkpoint keeps the bit offset, so one block, or many, can
be decoded from all its checkpoints side by side.
"""

from __future__ import annotations

import numpy as np

#: Ids between two checkpoints.
STEP = 256


def code_lengths(counts: np.ndarray, limit: int = 16) -> np.ndarray:
    """Bits per id that minimise the total size with no code longer than ``limit`` (package-merge); 0: never used."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    limit = max(limit, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    level, leaves = weights, [np.ones(len(weights), bool)]
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        level = both[rank]
        leaves.append(rank < len(weights))
    taken, bits = 2 * len(order) - 2, np.zeros(len(order), np.int64)
    for leaf in reversed(leaves):
        own = int(leaf[:taken].sum())
        bits[:own] += 1
        taken = 2 * (taken - own)
    lengths[order] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of every id: codes rise with (length, id)."""
    codes = np.zeros(len(lengths), np.uint64)
    code = 0
    for bits in range(1, int(lengths.max(initial=0)) + 1):
        same = np.flatnonzero(lengths == bits)
        codes[same] = code + np.arange(len(same), dtype=np.uint64)
        code = (code + len(same)) << 1
    return codes


class Coder:
    """Encodes and decodes blocks by one set of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths, self.codes = lengths.astype(np.int64), canonical_codes(lengths)
        self.width = max(1, int(lengths.max(initial=0)))
        self.ids = np.zeros(1 << self.width, np.uint32)
        self.bits = np.ones(1 << self.width, np.int64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        span = 1 << (self.width - self.lengths[order])
        self.ids[: span.sum()] = np.repeat(order, span)
        self.bits[: span.sum()] = np.repeat(self.lengths[order], span)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits and the bit offset of every ``STEP``-th id."""
        bits = self.lengths[ids]
        ends = np.cumsum(bits)
        at = ends - bits
        words = np.zeros((int(ends[-1]) + 31) // 32 + 1 if len(ids) else 1, np.uint64)
        if len(ids):
            value = self.codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
            word = at >> 5
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        size = (int(ends[-1]) + 7) // 8 if len(ids) else 0
        return words.astype(">u4").tobytes()[:size], at[::STEP].astype("<u4")

    def decode(self, blocks: list[tuple[bytes, np.ndarray, int]]) -> list[np.ndarray]:
        """The ids of several blocks, each given by its bits, checkpoints and number of ids."""
        slack = bytes(STEP * self.width // 8 + 8)
        data = np.frombuffer(b"".join(b + slack for b, _, _ in blocks), np.uint8).astype(np.uint32)
        window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        begins = np.cumsum([0] + [len(b) + len(slack) for b, _, _ in blocks])
        at = np.concatenate([c.astype(np.int64) + 8 * x for (_, c, _), x in zip(blocks, begins, strict=False)])
        out = np.empty((STEP, len(at)), np.uint32)
        mask = (1 << self.width) - 1
        for i in range(STEP):
            key = window[at >> 3] >> (32 - self.width - (at & 7)).astype(np.uint32) & np.uint32(mask)
            out[i] = self.ids[key]
            at += self.bits[key]
        lanes = np.cumsum([0] + [len(c) for _, c, _ in blocks])
        return [out[:, a:b].T.reshape(-1)[:n] for a, b, (_, _, n) in zip(lanes, lanes[1:], blocks, strict=False)]
