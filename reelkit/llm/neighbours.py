"""Approximate nearest neighbours through robust-pruned graphs, one per shard of the vectors.

Greedy searches on the growing graph propose neighbours for each vector.  Pruning takes the nearest
and drops those that it covers, with the distance relaxed by ``ALPHA``, so that diverse and long
edges stay.  A query runs a beam search on every shard, and the shards' best are merged.  A shard holds
vectors of like length: a far longer one would blur the distances between the others, and no edge
would lead to it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.groups import borders, whole_groups
from reelkit.session import ensure_checkpoint_dir

#: Vectors per shard, edges per vector, relaxation of pruning, beams for building and for queries.
SHARD, DEGREE, ALPHA, BUILD_BEAM, QUERY_BEAM = 8_000, 24, 1.2, 40, 200
#: Queries that one task looks up together.
QUERIES = 4_096


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int, spread: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Nearest points by Euclidean distance along the graph: places and squared distances, nearest first.

    All queries advance together; each step opens the ``spread`` nearest unopened points of each beam.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    norms = np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)[:, None]
    place = np.full((n, beam), -1)
    away = np.full((n, beam), np.inf, np.float32)
    opened = np.ones((n, beam), bool)
    place[:, 0], opened[:, 0] = start, False
    away[:, 0] = norms[start] - 2 * queries @ points[start] + own[:, 0]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column takes absent edges
    seen[:, start] = seen[:, -1] = True
    active = np.arange(n)
    while len(active):
        waiting = np.where(opened[active], np.inf, away[active])
        pick = np.argpartition(waiting, spread - 1, axis=1)[:, :spread] if spread < beam else np.argsort(waiting, axis=1)
        usable = np.isfinite(np.take_along_axis(waiting, pick, 1))
        opened[active[:, None], pick] = True
        near = np.where(usable[:, :, None], edges[place[active[:, None], pick]], -1).reshape(len(active), -1)
        near.sort(axis=1)
        fresh = ~seen[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[active[:, None], near] = True
        row, column = np.nonzero(fresh)
        far = np.full(near.shape, np.inf, np.float32)
        to = near[row, column]
        far[row, column] = norms[to] + own[active[row], 0] - 2 * np.einsum("ij,ij->i", points[to], queries[active[row]])
        both = np.concatenate([away[active], far], axis=1)
        keep = np.argpartition(both, beam - 1, axis=1)[:, :beam]
        away[active] = np.take_along_axis(both, keep, 1)
        place[active] = np.take_along_axis(np.concatenate([place[active], near], axis=1), keep, 1)
        opened[active] = np.take_along_axis(np.concatenate([opened[active], ~fresh], axis=1), keep, 1)
        active = active[(~opened[active] & np.isfinite(away[active])).any(axis=1)]
    order = np.argsort(away, axis=1, kind="stable")
    return place[rows, order], away[rows, order]


def prune(points: np.ndarray, owner: np.ndarray, near: np.ndarray, alpha: float, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each owner among ``near`` (-1: none)."""
    vectors = points[near]
    squares = np.square(points).sum(axis=1)[near]
    to_owner = np.matmul(vectors, points[owner][:, :, None])[:, :, 0]
    away = np.maximum(squares + np.square(points[owner]).sum(axis=1)[:, None] - 2 * to_owner, 0)
    away[(near < 0) | (near == owner[:, None])] = np.inf
    order = np.argsort(near, axis=1, kind="stable")
    again = np.zeros(near.shape, bool)
    ordered = np.take_along_axis(near, order, 1)
    np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    away[again] = np.inf
    out = np.full((len(owner), degree), -1)
    left, rows = away.copy(), np.arange(len(owner))
    for k in range(degree):
        best = left.argmin(axis=1)
        live = np.isfinite(left[rows, best])
        if not live.any():
            break
        out[live, k] = near[rows, best][live]
        between = squares + squares[rows, best][:, None] - 2 * np.matmul(vectors, vectors[rows, best][:, :, None])[:, :, 0]
        left[alpha * alpha * between <= away] = np.inf
        left[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """Edges (absent ones are -1) and the place where searches start."""
    n, random = len(points), np.random.default_rng(seed)
    start = int(np.square(points - points.mean(axis=0)).sum(axis=1).argmin())
    edges = np.where(np.arange(DEGREE) < min(DEGREE, n - 1), random.integers(0, n, (n, DEGREE)), -1)
    for alpha in (1.0, ALPHA):
        for batch in np.array_split(random.permutation(n), -(-n // 512)):
            found, _ = beam_search(points, edges, start, points[batch], min(BUILD_BEAM, n))
            edges[batch] = prune(points, batch, np.concatenate([found, edges[batch]], axis=1), alpha, DEGREE)
            # The chosen neighbours link back; those with too many edges are pruned again.
            source, target = np.repeat(batch, DEGREE), edges[batch].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order = np.argsort(target, kind="stable")
            source, target = source[order], target[order]
            cut = borders(target)
            width = int(np.diff(cut).max(initial=0))
            named = target[cut[:-1]]
            back = np.full((len(named), width), -1)
            back[np.repeat(np.arange(len(named)), np.diff(cut)), np.arange(len(target)) - np.repeat(cut[:-1], np.diff(cut))] = source
            # Those with a like number of new links go together, so that a hub widens only its own part.
            size = np.diff(cut)
            for part in np.array_split(np.argsort(size, kind="stable"), max(1, -(-len(named) // 512))):
                links = back[part, : size[part].max(initial=0)]
                edges[named[part]] = prune(points, named[part], np.concatenate([edges[named[part]], links], axis=1), alpha, DEGREE)
    return edges, start


def _points(exact: np.ndarray) -> np.ndarray:
    """Vectors with one more dimension, which makes the nearest point that of the largest inner product."""
    exact = exact / np.abs(exact).max()
    squares = np.square(exact).sum(axis=1)
    return (np.column_stack([exact, np.sqrt(squares.max() - squares)]) / np.sqrt(squares.max())).astype(np.float32)


def _indexed(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per shard: packed ids, vectors and edges."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["shard"], 1):
            cuts, shards = borders(table.column("shard").to_numpy()), table.column("shard").to_numpy()
            for a, b in zip(cuts[:-1], cuts[1:]):
                ids = table.column("id").to_numpy()[a:b]
                exact = np.array(table.column("vector")[a:b].to_pylist(), np.float64)
                edges, start = build_graph(_points(exact))
                packed = [ids.astype(np.int64).tobytes(), exact.tobytes(), edges.astype(np.int32).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([shards[a]]), pa.array([start]), *[pa.array([x], pa.binary()) for x in packed]], ["shard", "start", "ids", "vectors", "edges"])

    # One task a shard: hashed or merged by their few bytes, several would queue in one.
    rows = vectors.select("shard", "id", "vector").repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "id")
    return rows.mapInArrow(run, "shard long, start long, ids binary, vectors binary, edges binary")


def _packed(queries: DataFrame) -> DataFrame:
    """One row per block of queries: packed ids and vectors."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block"], 1):
            cuts = borders(table.column("block").to_numpy())
            for a, b in zip(cuts[:-1], cuts[1:]):
                packed = [table.column("id").to_numpy()[a:b].astype(np.int64).tobytes(), np.array(table.column("vector")[a:b].to_pylist(), np.float64).tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in packed], ["query_ids", "queries"])

    return queries.select("block", "id", "vector").repartition("block").sortWithinPartitions("block", "id").mapInArrow(run, "query_ids binary, queries binary")


def _searched(met: DataFrame, k: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                exact = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(row["queries"]).reshape(len(asked), -1)
                edges = np.frombuffer(row["edges"], np.int32).reshape(len(ids), -1)
                points = _points(exact)
                for part in np.array_split(np.arange(len(asked)), -(-len(asked) // 512)):
                    own = queries[part] / np.abs(queries[part]).max(axis=1, keepdims=True)
                    own /= np.sqrt(np.square(own).sum(axis=1, keepdims=True))
                    flat = np.column_stack([own, np.zeros(len(part))]).astype(np.float32)
                    place, away = beam_search(points, edges, row["start"], flat, min(QUERY_BEAM, len(ids)))
                    place, away = place[:, : k + 1], away[:, : k + 1]
                    who, column = np.nonzero(np.isfinite(away))
                    to = place[who, column]
                    score = np.einsum("ij,ij->i", exact[to], queries[part][who])
                    yield pa.RecordBatch.from_arrays([pa.array(asked[part][who]), pa.array(ids[to]), pa.array(score)], ["query_id", "id", "score"])

    return met.mapInArrow(run, "query_id long, id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, its own id aside.

    Both tables have the same columns.  Returns ``query_id, rank, vec_id, score``: ranks from 1,
    ties by the smaller id, exact scores in double precision.  Null and zero vectors, those with
    null or non-finite components and rows without an id take no part; neither do vectors of
    another length than most.  Equal vectors are indexed once and returned each.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where("id is not null")
        good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return rows.where(good)

    candidates = usable(vectors)
    sizes = candidates.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    candidates = candidates.where(F.size("vector") == sizes["size"]).withColumn("same", F.xxhash64("vector", F.hash("vector")))
    # Lengths of one band differ by up to four times.
    largest = F.array_max(F.transform("vector", F.abs))
    squares = F.aggregate(F.transform("vector", lambda x: x / largest), F.lit(0.0), lambda total, x: total + x * x)
    candidates = candidates.withColumn("band", F.round((F.log2(largest) + F.log2(squares) / 2) / 2).cast("int"))
    by_id = Window.partitionBy("same").orderBy("id")
    # A result holds at most k equal vectors, the query aside.
    members = candidates.select("same", "id", "band").distinct().withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    members = members.select("same", "band", F.col("id").alias("vec_id"), F.min("id").over(Window.partitionBy("same")).alias("id")).checkpoint()
    single = candidates.join(members.where("id = vec_id").select("id", "same"), ["id", "same"], "left_semi").dropDuplicates(["id"])
    shards, dealt = 0, []
    for band, n in members.where("id = vec_id").groupBy("band").agg(F.count_distinct("id")).orderBy("band").collect():
        own = -(-n // SHARD)
        dealt += [F.lit(band), F.struct(F.lit(shards).cast("long").alias("first"), F.lit(own).cast("long").alias("n"))]
        shards += own
    place = F.element_at(F.create_map(*dealt), F.col("band"))
    index = _indexed(single.withColumn("shard", place["first"] + F.pmod(F.xxhash64("id"), place["n"])), shards).checkpoint()

    asked = usable(queries).where(F.size("vector") == sizes["size"]).dropDuplicates(["id"])
    blocks = -(-max(asked.count(), 1) // QUERIES)
    packed = _packed(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))
    met = packed.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))).join(index, "shard")
    found = _searched(met, k).join(members.select("id", "vec_id"), "id").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)
