"""Removed passages equal those found by looking up every window in turn."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelkit.llm import repeated_passages
from reelkit.llm.repeated_passages import remove_repeated_passages
from reelkit.llm.suffix_sort import sort_suffixes


def brute_force(rows, width):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - width + 1):
            window = data[s : s + width]
            if window in seen:
                gone[s : s + width] = b"\1" * width
            seen.add(window)
        spans, kept = [], bytes(b for b, g in zip(data, gone) if not g)
        for at, g in enumerate(gone):
            if g and at and gone[at - 1]:
                spans[-1][1] = at + 1
            elif g:
                spans.append([at, at + 1])
        out[i] = (len(data), len(data) - len(kept), [tuple(s) for s in spans], kept)
    return out


def made_up_texts(seed):
    """Texts made up for the test: shared passages, edited and exact copies, periodic and odd texts."""
    rng = random.Random(seed)
    letters = "abcdeé fgh\n"
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [text(n) for n in (99, 100, 130, 400, 900)]
    rows = [None, "", "short", text(99), "ab" * 300, "a" * 500, "a" * 130, "ab" * 80]
    for _ in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else text(rng.randrange(1, 300)) for _ in range(rng.randrange(1, 6))]
        rows.append("".join(parts))
    for _ in range(30):
        copy = list(rng.choice(rows[8:]))
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = "#"
        rows.append("".join(copy))
    rng.shuffle(rows)
    return [(5 * i, t) for i, t in enumerate(rows)]


def test_long_texts_in_pieces_have_the_same_anchors(monkeypatch):
    texts = [(t or "").encode() for _, t in made_up_texts(4)]

    def anchors():
        found = {}
        for _, _, owner, offset, lo, hi, _, gram in repeated_passages._runs(texts, 100):
            for i, a, b, g in zip(owner, lo - offset, hi - offset, gram):
                found |= {(int(i), s): int(g) for s in range(a, b + 1)}
        return found

    whole = anchors()
    monkeypatch.setattr(repeated_passages, "PIECE", 150)
    assert anchors() == whole
    assert len(whole) == sum(max(0, len(t) - 99) for t in texts)


@pytest.mark.parametrize(("seed", "frequent"), [(1, 4000), (2, 8)])
def test_removed_bytes_equal_window_lookup(spark, monkeypatch, seed, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, b"x", 3) for i, t in rows], "doc_id long, text string, kept binary, id int")
    got = remove_repeated_passages(docs).collect()
    expected = brute_force(rows, 100)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_bytes, r.n_removed, [tuple(s) for s in r.removed], bytes(r.kept)) == expected[r.doc_id], r.doc_id


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_suffix_order():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 3, 4000, dtype=np.uint8)
    start = rng.integers(0, 3900, 700)
    length = rng.integers(0, 100, 700)
    group = np.sort(rng.integers(0, 9, 700))
    order, common = sort_suffixes(data, start, length, group)
    text = [bytes(data[s : s + n]) for s, n in zip(start, length)]
    assert order.tolist() == sorted(range(700), key=lambda i: (group[i], text[i], i))
    for place in range(1, 700):
        a, b = order[place - 1], order[place]
        same = next((k for k, (x, y) in enumerate(zip(text[a], text[b])) if x != y), min(len(text[a]), len(text[b])))
        assert common[place] == (same if group[a] == group[b] else 0)
