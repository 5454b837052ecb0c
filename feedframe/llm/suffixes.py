"""Suffix arrays in numpy: Larsson-Sadakane refinement, Kasai common prefixes and merging by binary search.

A text here is many strings laid end to end in one byte array; ``ends`` gives for every position the end of its
string, and no comparison looks past it. Positions fit in 32 bits.
"""

from __future__ import annotations

import numpy as np

#: Positions of a string that are compared one after the other.
STRETCH = 2000


def suffix_array(data: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of their suffixes, compared up to ``depth`` bytes at least.

    The first order is by eight bytes. Each further pass doubles the compared length and sorts only within groups
    that are still equal, by the rank of the suffix that starts where the compared part ends. Suffixes that are equal
    so far keep the order of their positions. Common prefixes need the depth of the longest string.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int32)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint16) + np.uint16(1)  # 0: past the end
    key = np.zeros(n, np.uint64)
    at = np.arange(n, dtype=np.int32)
    for i in range(7):  # seven symbols of nine bits
        key <<= np.uint64(9)
        key |= np.where(at + i < ends, padded[i : n + i], np.uint16(0))
    order = np.argsort(key, kind="stable").astype(np.int32)
    sorted_key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])).astype(np.int32)
    del key, sorted_key, padded, at
    rank = np.empty(n + 1, np.int32)  # the last entry stands for the empty suffix
    rank[n] = -1
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    width = 7
    # Open groups as slots of the order; a group of one is in its final place.
    sizes = np.diff(np.append(starts, n))
    slots = np.flatnonzero(np.repeat(sizes > 1, sizes)).astype(np.int32)
    while len(slots) and width < depth:
        suffixes = order[slots]
        after = suffixes + width
        second = rank[np.where(after < ends[suffixes], after, n)]
        group = rank[suffixes]
        by = np.lexsort((second, group))
        suffixes, second, group = suffixes[by], second[by], group[by]
        order[slots] = suffixes
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (second[1:] != second[:-1])])
        starts = np.flatnonzero(new)
        sizes = np.diff(np.append(starts, len(slots)))
        rank[suffixes] = np.repeat(slots[starts], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        width *= 2
    return order


def common_prefixes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Common prefix of each suffix in ``order`` with the one before it, at most ``most`` bytes.

    Kasai's rule: the next suffix of the same string shares at least one byte less with its own neighbour. All
    strings, given by the sorted positions ``begins``, advance side by side; a long string does so in several stretches.
    """
    n = len(order)
    previous = np.full(n, -1, np.int32)
    previous[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int32)
    stretches = -(-(ends[begins] - begins) // STRETCH) if n else begins
    at = np.repeat(begins, stretches) + STRETCH * (np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches))
    last = np.minimum(at + STRETCH, ends[at]) if n else at
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = previous[at]
        room = np.where(other < 0, 0, np.minimum(np.minimum(ends[at], n) - at, ends[other] - other))
        room = np.minimum(room, most)
        length = np.minimum(length, room)
        todo = np.flatnonzero(length < room)
        while len(todo):
            same = data[at[todo] + length[todo]] == data[other[todo] + length[todo]]
            todo = todo[same]
            length[todo] += 1
            todo = todo[length[todo] < room[todo]]
        shared[at] = length
        length = np.maximum(length - 1, 0)
        at = at + 1
        going = at < last
        at, length, last = at[going], length[going], last[going]
    return shared[order]


def found_in(data: np.ndarray, windows: np.ndarray, other: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each window of ``length`` bytes of ``data``, where it starts in ``other``, or -1, by binary search.

    ``order`` lists windows of ``other`` in their sorted order.
    """
    found = np.full(len(windows), -1, np.int64)
    reach = np.arange(length)
    for first in range(0, len(windows) if len(order) else 0, 20_000):
        mine = data[windows[first : first + 20_000, None] + reach]
        low, high = np.zeros(len(mine), np.int64), np.full(len(mine), len(order))
        while (open_ := low < high).any():
            middle = np.minimum((low + high) // 2, len(order) - 1)
            theirs = other[order[middle][:, None] + reach]
            at = (theirs != mine).argmax(axis=1)[:, None]
            less = np.take_along_axis(theirs, at, 1)[:, 0] < np.take_along_axis(mine, at, 1)[:, 0]
            low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
        place = order[np.minimum(low, len(order) - 1)]
        same = (other[place[:, None] + reach] == mine).all(axis=1)
        found[first : first + 20_000] = np.where(same, place, -1)
    return found
