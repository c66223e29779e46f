"""Hard negatives against plain products of whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reelkit.llm import hard_negatives as hn


def brute_force(rows, anchors, positives=5, negatives=3) -> list[tuple]:
    """``rows``: id to (label, whole numbers)."""
    out = []
    for a in anchors:
        label, own = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fitting = [(-n, j) for n, j, other in scores if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, i, rank, j, -p, n) for rank, (n, j) in enumerate(fitting[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_embeddings_equal_brute_force(spark, folder, request, monkeypatch):
    # Small blocks, so that results of several are merged.
    monkeypatch.setattr(hn, "ROWS", 150)
    monkeypatch.setattr(hn, "ANCHORS", 4)
    folder = request.getfixturevalue(folder)
    rows = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            label = (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label
            rows[r.vec_id] = (label, [math.floor(256 * x) for x in r.embedding])
    got = sorted(map(tuple, hn.embedding_negatives(spark, folder).collect()))
    assert got == brute_force(rows, [i for i in rows if i % 50 == 0]) and len(got) > 50


def test_odd_rows(spark):
    # Made up for the test: ties, copies, repeated ids, negative scores, a large component, unusable and short vectors.
    nan = float("nan")
    given = [(i, [1.0, 0.5 - i % 3 / 10], i % 2) for i in range(30)] + [(40, [-1.0, 0.0], 0), (41, [90000.0, -3.0], 1), (42, [0.7], 1)]
    unusable = [(50, None, 0), (51, [nan, 1.0], 0), (52, [None, 1.0], 1), (53, [1.0, 1.0], None), (None, [1.0, 1.0], 0), (54, [1e300, 0.0], 0)]
    table = spark.createDataFrame(given + given[:4] + unusable, "vec_id long, embedding array<double>, label int")
    rows = {i: (label, [math.floor(256 * x) for x in v] + [0] * (2 - len(v))) for i, v, label in given}
    anchors = table["vec_id"].isin(0, 3, 40, 41, 42, 50, 53)
    assert sorted(map(tuple, hn.hard_negatives(table, anchors).collect())) == brute_force(rows, [0, 3, 40, 41, 42])
    assert hn.hard_negatives(table.limit(0), anchors).collect() == []


@pytest.mark.parametrize("size", [1, 200, 10**6, 10**8])
def test_lookups_give_exact_products(size):
    random = np.random.default_rng(5)
    anchors, rows = (random.integers(-size, size + 1, (n, 24)) for n in (9, 300))
    assert (hn.inner_products(anchors, rows) == anchors @ rows.T).all()
