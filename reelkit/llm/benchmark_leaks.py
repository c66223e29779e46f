"""Benchmark decontamination: rare word n-grams find candidate passages, alignment scores them.

1. Every part of a test item offers its rarest run of ``SEED`` words as a seed.
2. Each document marks the runs that may be seeds in a fixed-size filter, and sends only the
   passages around them.  Passages then meet the items that share a seed in a join.
3. Smith-Waterman alignment of words scores each pair, so edited copies score nearly as high as
   exact ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.groups import binaries, use_text_batches
from reelkit.llm.rolling import batches_of_texts, mix, shingles, words
from reelkit.session import ensure_checkpoint_dir

SEED = 5
#: Share of an item's words that must align, less one for each edit.
LEAST_SCORE = 0.5
#: Runs found in at most so many items are all seeds; of commoner ones each stretch of an item offers its rarest.
RARE = 3
#: Items of fewer words match only documents of the same words; those below ``SEED`` are one seed.
SHORTEST = 3
FILTER_BITS = 22


def _runs(hashes: np.ndarray, owner: np.ndarray, n_texts: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each seed length with the runs of the items that take it: length, hashes, texts and first words."""
    n_words = np.bincount(owner, minlength=n_texts)
    length = np.where((n_words >= SHORTEST) & (n_words < SEED), n_words, SEED)
    for size in np.unique(length):
        own = np.flatnonzero(length[owner] == size)
        seed, text, at = shingles(hashes[own], owner[own], int(size), n_texts)
        first = np.cumsum(np.bincount(owner[own], minlength=n_texts)) - np.bincount(owner[own], minlength=n_texts)
        yield int(size), seed, text, at - first[text]


def _seeds(items: DataFrame) -> DataFrame:
    """``item, seed, size``: all runs found in few items, and the rarest of every stretch of an item."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = binaries(batch.column(1)), batch.column(0).to_numpy()
            for a, b in batches_of_texts(texts):
                hashes, owner, _, _ = words(texts[a:b])
                for size, seed, text, at in _runs(hashes, owner, b - a):
                    columns = [ids[a:b][text], seed.view(np.int64), np.full(len(seed), size), at // SEED]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "seed", "size", "stretch"])

    held = items.mapInArrow(run, "item long, seed long, size long, stretch long").distinct().checkpoint()
    held = held.join(held.groupBy("seed").agg(F.count_distinct("item").alias("items")), "seed")
    rarest = held.groupBy("item", "stretch").agg(F.min(F.struct("items", "seed", "size")).alias("least")).select("item", "least.seed", "least.size")
    return held.where(F.col("items") <= RARE).select("item", "seed", "size").unionByName(rarest).distinct().checkpoint()


def _slots(seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two places of a seed in the filter."""
    again = mix(seed + np.uint64(1))
    return tuple((x >> np.uint64(64 - FILTER_BITS)).astype(np.int64) for x in (seed, again))


def _places(seeds: DataFrame) -> DataFrame:
    """The distinct places that seeds take in the filter."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = np.concatenate(_slots(batch.column(0).to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(both))], ["place"])

    return seeds.select("seed").mapInArrow(run, "place long").distinct()


def _filter(seeds: DataFrame) -> np.ndarray:
    """The filter's bits, packed by Spark into a few rows."""
    place = F.col("place") + 1  # positive numbers fill the bitmaps in order
    parts = _places(seeds).groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(row["bits"], np.uint8)
        marks[(row["part"] - 1) * len(bits) : row["part"] * len(bits)] = bits
    return marks


def _passages(docs: DataFrame, marks: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """Passages around possible seeds: their bytes ``start`` to ``end``, the seeds and all word hashes."""
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("seeds", pa.list_(pa.int64())), ("words", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(marks, bitorder="little").astype(bool)
        for batch in batches:
            texts, ids = binaries(batch.column(1)), batch.column(0).to_numpy()
            out: list[tuple] = []
            for a, b in batches_of_texts(texts):
                hashes, owner, start, end = words(texts[a:b])
                hits = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
                for size in sizes:
                    seed, _, at = shingles(hashes, owner, size, b - a)
                    one, two = _slots(seed)
                    hit = np.flatnonzero(known[one] & known[two])
                    hits.append((at[hit], seed[hit]))
                place, seed = (np.concatenate(x) for x in zip(*hits))
                if not len(place):
                    continue
                order = np.argsort(place, kind="stable")
                place, seed = place[order], seed[order]
                limits, text = np.searchsorted(owner, np.arange(b - a + 1)), owner[place]
                cut = np.flatnonzero(np.append(True, (place[1:] - place[:-1] > reach) | (text[1:] != text[:-1])))
                for x, y in zip(cut, np.append(cut[1:], len(place))):
                    low = max(place[x] - reach, limits[text[x]])
                    high = min(place[y - 1] + SEED + reach, limits[text[x] + 1])
                    out.append((ids[a + text[x]], start[low], end[high - 1], np.unique(seed[x:y]).view(np.int64), hashes[low:high].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 5, schema)], schema=schema)

    return docs.mapInArrow(run, "id long, start long, end long, seeds array<long>, words binary")


def alignment_scores(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment per pair: 1 for each equal word, -1 for each changed, added or missing one."""
    best = np.zeros(len(items), np.int32)
    order = np.lexsort(([len(p) for p in passages], [len(i) for i in items]))
    for part in np.array_split(order, max(1, len(order) // 64)):
        if not len(part):
            continue
        across = np.full((len(part), max(len(passages[k]) for k in part)), 1, np.uint64)
        down = np.zeros((len(part), max(len(items[k]) for k in part)), np.uint64)
        for row, k in enumerate(part):
            across[row, : len(passages[k])], down[row, : len(items[k])] = passages[k], items[k]
        steps = np.arange(across.shape[1], dtype=np.int32)
        above = np.zeros((len(part), across.shape[1] + 1), np.int32)
        top = np.zeros(len(part), np.int32)
        for word in down.T:
            now = above[:, :-1] + np.where(across == word[:, None], np.int32(1), np.int32(-1))
            np.maximum(now, above[:, 1:] - 1, out=now)
            np.maximum(now, 0, out=now)
            now = np.maximum.accumulate(now + steps, axis=1) - steps  # words added in the passage
            above[:, 1:] = now
            np.maximum(top, now.max(axis=1), out=top)
        best[part] = top
    return best


def _scored(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                items, passages = ([np.frombuffer(x, np.uint64) for x in binaries(part.column(k))] for k in ("item_words", "words"))
                score = alignment_scores(items, passages) / np.maximum([len(i) for i in items], 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(score)], ["doc_id", "item_id", "start", "end", "score"])

    columns = pairs.select("id", "item", "start", "end", "words", "item_words")
    return columns.mapInArrow(run, "doc_id long, item_id long, start long, end long, score double")


def _word_hashes(items: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [words([t])[0] for t in binaries(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h.tobytes() for h in hashes], pa.binary()), pa.array([len(h) for h in hashes], pa.int64())], ["item", "item_words", "n_words"]
            )

    return items.mapInArrow(run, "item long, item_words binary, n_words long").where("n_words > 0").checkpoint()


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", least_score: float = LEAST_SCORE
) -> DataFrame:
    """Documents holding a benchmark item, exact or edited: ``doc_id, item_id, score, start, end``.

    ``score`` is the alignment score by the item's number of words (1: an exact copy); ``start`` and
    ``end`` bound the passage looked at, in bytes of the text.  Each pair has one row, for its best
    passage.  Items of fewer than three words match only documents of the same words.  Null or
    wordless texts and rows without an id match nothing.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    use_text_batches(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("binary").alias("text")).where("item is not null")
    seeds, items = _seeds(items), _word_hashes(items)
    reach = items.agg(F.max("n_words")).first()[0] or 0
    sizes = sorted(r["size"] for r in seeds.select("size").distinct().collect())  # SHORTEST to SEED
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    found = _passages(rows, _filter(seeds), sizes, reach + reach // 4).checkpoint()
    shared = found.select("id", "start", "end", F.explode("seeds").alias("seed")).join(seeds.drop("size"), "seed").select("id", "start", "end", "item").distinct()
    pairs = shared.join(found.drop("seeds"), ["id", "start", "end"]).join(items, "item")
    best = F.max(F.struct("score", "start", "end")).alias("best")
    return _scored(pairs).where(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, with their alignment scores."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
