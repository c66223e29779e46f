"""Sorting suffixes by hash comparisons: mergesort in which two suffixes meet in O(log n) steps.

Prefix polynomial hashes give the hash of any span at once, so binary search finds the common
extension of two suffixes and the byte after it orders them.  Every common extension between
neighbours of the result is then compared byte by byte; a collision repeats the sort with
another hash base.
"""

from __future__ import annotations

import numpy as np

from reelkit.llm.rolling import BASES, prefix_hashes, span_hashes


def common_extension(prefix: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, base: int) -> np.ndarray:
    """Length of the longest common span from ``a`` and ``b``, at most ``limit``."""
    low = np.zeros(len(a), np.int64)
    step = 1 << int(limit.max(initial=0)).bit_length()
    while step:
        reach = low + step
        test = np.flatnonzero(reach <= limit)
        to = reach[test]
        same = span_hashes(prefix, a[test], a[test] + to, base) == span_hashes(prefix, b[test], b[test] + to, base)
        low[test[same]] = to[same]
        step >>= 1
    return low


def _merge_sorted(data: np.ndarray, prefix: np.ndarray, start: np.ndarray, length: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> np.ndarray:
    """Order of the suffixes within each group ``[first, last)``; all groups merge side by side."""
    n = len(start)
    slot = np.arange(n)
    order = slot.copy()
    width, widest = 1, int((last - first).max(initial=0))
    while width < widest:
        run = (slot - first) // width
        low = first + (run ^ 1) * width
        move = np.flatnonzero(low < last)
        mine, right = order[move], (run[move] & 1).astype(bool)
        begin = low[move]
        low, high = begin.copy(), np.minimum(begin + width, last[move])
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            a, b = order[middle], mine[open_]
            limit = np.minimum(length[a], length[b])
            same = common_extension(prefix, start[a], start[b], limit, base)
            inside = same < limit
            x = np.where(inside, data[np.minimum(start[a] + same, len(data) - 1)].astype(np.int64), length[a])
            y = np.where(inside, data[np.minimum(start[b] + same, len(data) - 1)].astype(np.int64), length[b])
            before = (x < y) | ((x == y) & right[open_])  # a run's equals from the left come first
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
            open_ = open_[low[open_] < high[open_]]
        to = first[move] + run[move] // 2 * 2 * width + (slot - first)[move] % width + low - begin
        merged = order.copy()
        merged[to] = mine
        order, width = merged, width * 2
    return order


def _equal_spans(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> bool:
    """Whether every pair of spans holds the same bytes."""
    for k in range(0, len(a), 1 << 14):
        size = length[k : k + (1 << 14)]
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        if not np.array_equal(data[np.repeat(a[k : k + (1 << 14)], size) + within], data[np.repeat(b[k : k + (1 << 14)], size) + within]):
            return False
    return True


def sort_suffixes(data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the spans ``data[start : start + length]`` within runs of equal ``group``.

    Returns the order and, for each place, the common extension with the place before it
    (0 where a group begins).  Equal spans keep their given order.
    """
    n = len(start)
    cut = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(cut, n))
    first = np.repeat(cut, sizes)
    for base in BASES:
        prefix = prefix_hashes(data, base)
        order = _merge_sorted(data, prefix, start, length, first, first + np.repeat(sizes, sizes), base)
        a, b = order[:-1], order[1:]
        limit = np.where(group[a] == group[b], np.minimum(length[a], length[b]), 0)
        common = common_extension(prefix, start[a], start[b], limit, base)
        if _equal_spans(data, start[a], start[b], common):
            return order, np.append(0, common)
    raise ArithmeticError("hash collisions under every base")
