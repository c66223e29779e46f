"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are exact integer inner products, found by the method of the Four Russians.  For every
eight dimensions an anchor has a table of its 256 subset sums.  A candidate's integers are cut into
bit planes; one plane of eight dimensions is a byte, and the byte looks up the sum of the anchor's
components where the bit is set.  Adding those sums, with a shift per plane, gives the whole product.

Anchors and candidates are cut into blocks by a hash of their ids, and each pair of blocks is one
group of a cogrouped job.  It returns the few best per anchor only, so neither a very common label
nor a very common vector gathers anywhere.  A first pass finds the positives, whose scores then
bound the negatives of the second.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.session import work_dir

#: Rows and anchors of a block, and anchors scored together (their tables fit a processor's cache).
ROWS, ANCHORS, TOGETHER = 4096, 2048, 128


def whole_numbers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of all components, one row per vector; shorter ones end in zeros, to a multiple of eight."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), -(-max(int(sizes.max(initial=0)), 1) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * scale).astype(np.int64)
    return out


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes by plane, group of eight dimensions and row; the last plane holds the signs."""
    planes = int(max(numbers.max(initial=0), -1 - numbers.min(initial=0))).bit_length() + 1
    return np.stack([np.packbits((numbers >> k & 1).astype(np.uint8), axis=1, bitorder="little").T for k in range(planes)])


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """Table by group of eight dimensions, byte and anchor: the sum of the components whose bits are set."""
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    table = np.zeros((len(groups), 256, len(anchors)), kind)
    for bit in range(8):
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] + groups[:, bit, None]
    return table


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact products, one row per anchor, by table lookups; both sides have the same width."""
    planes = bit_planes(rows)
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(planes)
    kind = np.int32 if largest < 1 << 31 else np.int64
    table, total = subset_sums(anchors, kind), np.zeros((rows.shape[0], len(anchors)), kind)
    for k in reversed(range(len(planes))):
        total <<= 1
        for sums, byte in zip(table, planes[k]):
            if k == len(planes) - 1:
                total -= sums[byte]  # the sign plane counts negative
            else:
                total += sums[byte]
    return np.ascontiguousarray(total.T)


def _unpacked(anchors: pa.Table, rows: pa.Table, scale: int) -> tuple[np.ndarray, ...]:
    """Ids, labels and whole numbers of both sides, as wide as each other; rows in order of their ids."""
    order = np.argsort(rows["id"].to_numpy())
    both = [whole_numbers(anchors["vector"], scale), whole_numbers(rows["vector"], scale)[order]]
    width = max(x.shape[1] for x in both)
    left, right = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in both)
    return anchors["id"].to_numpy(), anchors["label"].to_numpy(), left, rows["id"].to_numpy()[order], rows["label"].to_numpy()[order], right


def _first_best(scores: np.ndarray, k: int):
    """The ``k`` best places of each row, ties by place, as (row, place, score); spends ``scores``."""
    never, every = np.iinfo(scores.dtype).min, np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(axis=1)
        best = scores[every, at]
        found = np.flatnonzero(best > never)
        if not len(found):
            return
        yield found, at[found], best[found].astype(np.int64)
        scores[every, at] = never


def _best_of_label(k: int, scale: int):
    """Per pair of blocks: the ``k`` best other rows of each anchor's label."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((3, 0), np.int64)]
        if len(anchors) and len(rows):
            asked, labels, left, ids, own, right = _unpacked(anchors, rows, scale)
            for label in np.unique(labels):
                mine, same = np.flatnonzero(labels == label), np.flatnonzero(own == label)
                for part in np.array_split(mine, -(-len(mine) // TOGETHER)):
                    scores = inner_products(left[part], right[same])
                    scores[asked[part][:, None] == ids[same]] = np.iinfo(scores.dtype).min
                    found += [np.stack([asked[part[who]], ids[same[at]], score]) for who, at, score in _first_best(scores, k)]
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score"])

    return run


def _best_below(k: int, least: int, most: int, scale: int):
    """Per pair of blocks: the ``k`` best rows of another label within the bounds of each positive."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if len(anchors) and len(rows):
            asked, labels, left, ids, own, right = _unpacked(anchors, rows, scale)
            positives = anchors["positives"].to_pylist()
            for part in np.array_split(np.arange(len(asked)), -(-len(asked) // TOGETHER)):
                scores = inner_products(left[part], right)
                never = np.iinfo(scores.dtype).min
                scores[labels[part][:, None] == own] = never
                for nth in range(max(len(positives[i]) for i in part)):
                    having = np.array([j for j, i in enumerate(part) if len(positives[i]) > nth])
                    pairs = [positives[part[j]][nth] for j in having]
                    positive, reached = np.array([(p["positive_id"], p["positive_score"]) for p in pairs], np.int64).T
                    # Whole bounds: least * score / 100 rounded up, most * score / 100 rounded down.
                    low = np.array([-(-least * int(s) // 100) for s in reached])[:, None]
                    high = np.array([most * int(s) // 100 for s in reached])[:, None]
                    fitting = scores[having]
                    fitting[(fitting < low) | (fitting > high)] = never
                    found += [np.stack([asked[part[having[who]]], positive[who], reached[who], ids[at], score]) for who, at, score in _first_best(fitting, k)]
        return pa.table(list(np.concatenate(found, axis=1)), ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _met(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], run, schema: str) -> DataFrame:
    """Cogroup every block of anchors with every block of rows."""
    across, down = (max(1, -(-n // block)) for n, block in zip(sizes, (ANCHORS, ROWS)))
    tasks = min(2 * across * down, 20_000)

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        placed = table.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), copies.alias(other))
        return placed.repartition(tasks, "across", "down")

    left = dealt(anchors, "across", across, "down", down).groupBy("across", "down")
    return left.cogroup(dealt(rows, "down", down, "across", across).groupBy("across", "down")).applyInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` for which ``anchors`` holds.

    A component x counts as ``floor(scale * x)``, and scores are inner products of these.  An
    anchor's ``positives`` best other rows of its label are its positives.  For each of them, the
    ``negatives`` best rows of other labels follow whose score lies between ``least`` and ``most``
    percent of the positive's.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, ranks from 1, ties by the smaller id.

    Rows without an id or a label, null vectors and those with a null or non-finite component (or
    one too large for 64 bits) take no part.  Of rows that repeat an id the smallest counts.
    Shorter vectors count as if they ended in zeros.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "hard_negatives")
    row = F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), row.alias("row"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    usable = usable.where("id is not null and row.label is not null")
    usable = usable.where(F.forall("row.vector", lambda x: F.coalesce(F.abs(x * scale) < 2.0**62, F.lit(False))))
    usable.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "anchor", "row.*").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    asked, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    sizes = (asked.count(), rows.count())

    score = "anchor_id long, positive_id long, positive_score long"
    near = _met(asked, rows, sizes, _best_of_label(positives, scale), score)
    nth = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("nth", nth).where(F.col("nth") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked.join(near, "id").write.parquet(f"{folder}/anchors")

    bounded = spark.read.parquet(f"{folder}/anchors")
    far = _met(bounded, rows, sizes, _best_below(negatives, least, most, scale), f"{score}, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    far = far.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; every seventh one is given a wrong label, as noise."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select("vec_id", "embedding", noisy.alias("label")), F.col("vec_id") % 50 == 0)
