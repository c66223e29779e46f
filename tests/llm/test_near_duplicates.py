"""Near-duplicate groups equal a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from reelkit.llm.components import connected_components
from reelkit.llm.near_duplicates import near_duplicates


def shingle_set(text, size):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {(i, len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up_texts(seed=3, families=12):
    """Texts made up for the test: families of edited copies, repeats, odd and empty texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "é x", "É x", "a b c", "a  b\nC"]
    for _ in range(families):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([5, 30, 80, 200]))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 20))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy).title() if rng.random() < 0.2 else " ".join(copy))
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(30_000)))
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_all_pairs(spark, size, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], "doc_id long, text string, component_id string, id int")
    got = near_duplicates(docs, size=size, percent=percent).collect()
    assert {tuple(r) for r in got} == brute_force(rows, size, percent)
    assert len(got) == len(rows)


def test_more_members_than_one_block(spark):
    base = [f"t{i}" for i in range(60)]
    rows = [(i, " ".join([*base[:58], f"x{i}", f"y{i}"])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs, size=3, percent=85).collect()} == {0}


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d")], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 7), (60, 50), (50, 60), (70, 70), (None, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(100, 0), (60, 50)}
