"""Vectorised polynomial hashes over bytes, words and word shingles, for use inside tasks.

``prefix_hashes`` sums ``(byte + 1) * BASE**position`` modulo 2**64; the hash of any span is
then one subtraction and one multiplication, wherever the span lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
#: The ASCII white space that separates words.
SPACES = b" \t\n\v\f\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int, base: int = BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i below at least ``n``."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        made = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        known = _POWERS[base] = (made[0], made[1])
    return known


def prefix_hashes(data: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Entry i covers the first i bytes."""
    up, _ = powers(len(data) + 1, base)
    out = np.zeros(len(data) + 1, np.uint64)
    terms = out[1:]
    terms[:] = data
    terms += np.uint64(1)
    terms *= up[: len(data)]
    return np.cumsum(out, out=out)


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """Hashes of the spans ``[start, end)``; equal bytes give equal hashes at any position."""
    _, down = powers(len(prefix), base)
    return (prefix[end] - prefix[start]) * down[start]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def batches_of_texts(texts: list[bytes], size: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``size`` bytes together."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield start, i
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts in order: 64-bit hash, index of the text, start and end in the text.

    A word is a run of bytes other than ASCII white space; A-Z count as lower case.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    start, end = edge[::2], edge[1::2]
    offsets = np.zeros(len(texts), np.int64)
    np.cumsum([len(t) + 1 for t in texts[:-1]], out=offsets[1:])
    owner = np.searchsorted(offsets, start, side="right") - 1
    hashes = mix(span_hashes(prefix_hashes(_LOWER[data]), start, end))
    return hashes, owner, start - offsets[owner], end - offsets[owner]


def shingles(word_hashes: np.ndarray, owner: np.ndarray, size: int, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words: hash, index of the text, index of the first word.

    A text with fewer words, but at least one, gives its whole sequence as one shingle.
    """
    up, _ = powers(size + 1, BASES[1])
    count = np.bincount(owner, minlength=n_texts)
    first = np.cumsum(count) - count
    whole = np.flatnonzero(owner[size - 1 :] == owner[: len(owner) - size + 1]) if len(owner) >= size else np.zeros(0, np.int64)
    value = np.zeros(len(whole), np.uint64)
    for k in range(size):
        value += word_hashes[whole + k] * up[k]
    short = np.flatnonzero((count > 0) & (count < size))
    rest = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = count[short] > k
        rest[has] += word_hashes[first[short[has]] + k] * up[k]
    at = np.concatenate([whole, first[short]])
    order = np.argsort(at, kind="stable")
    value = mix(np.concatenate([value, rest + count[short].astype(np.uint64)]))
    return value[order], owner[at[order]], at[order]
