"""Shards of equal size by Karmarkar-Karp differencing, with equal texts kept together.

Differencing repeatedly takes the two partial partitions of largest spread and joins them in
opposite order, so their differences cancel.  Groups of texts are differenced within cells of
bounded size; the cells' partitions, one row each, are then differenced in turn.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.groups import borders, whole_groups
from reelkit.session import ensure_checkpoint_dir, work_dir

#: Groups differenced in one step, and rows numbered in one.
CELL = 20_000


def difference(items: list[list[int]], shards: int) -> list[list[tuple[int, int]]]:
    """Combine partial partitions into one.

    Each item lists the sizes of its parts (padded with zeros to ``shards``).  Returns per shard the
    ``(item, part)`` pairs put there, largest shard first.
    """
    heap: list[tuple] = []
    for n, sizes in enumerate(items):
        parts = sorted(((s, (n, k)) for k, s in enumerate(sizes)), key=lambda x: -x[0])
        parts += [(0, None)] * (shards - len(parts))
        heap.append((parts[-1][0] - parts[0][0], n, parts))
    heapq.heapify(heap)
    serial = len(items)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, two = heap[0]
        joined = [(a + b, (x, y) if x and y else x or y) for (a, x), (b, y) in zip(one, reversed(two))]
        joined.sort(key=lambda x: -x[0])
        heapq.heapreplace(heap, (joined[-1][0] - joined[0][0], serial, joined))
        serial += 1
    out: list[list[tuple[int, int]]] = []
    for _, tree in heap[0][2] if heap else []:
        found, open_ = [], [tree] if tree else []
        while open_:
            node = open_.pop()
            if isinstance(node[0], tuple):
                open_ += node
            else:
                found.append(node)
        out.append(found)
    return out


def _within_cells(groups: DataFrame, shards: int) -> DataFrame:
    """Parts of each cell: ``cell, group, part, size`` for every group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell"], 1 << 20):
            cells, sizes = table.column("cell").to_numpy(), table.column("size").to_pylist()
            part = [0] * len(sizes)
            cuts = borders(cells)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                for shard, members in enumerate(difference([[s] for s in sizes[a:b]], shards)):
                    for n, _ in members:
                        part[a + n] = shard
            whole = table.combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([*whole.columns, pa.array(part, pa.int32())], ["cell", "digest", "size", "part"])

    rows = groups.select("cell", "digest", "size").repartition("cell").sortWithinPartitions("cell", "digest")
    return rows.mapInArrow(run, "cell long, digest string, size long, part int")


def balanced_shards(docs: DataFrame, shards: int = 24, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give each row a shard so that the shards' bytes are nearly equal.

    A row's size is the text's UTF-8 bytes plus 8.  Equal texts share a shard (null counts as
    empty).  Returns ``doc_id, size, text_crc32, shard, slot``, where ``slot`` numbers a shard's rows
    from 0 without gaps, and one row for every row given.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    path = work_dir(spark, "balanced_shards")
    docs.select(F.col(id_col).alias("doc_id"), (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    cells = -(-max(groups.count(), 1) // CELL)
    parts = _within_cells(groups.withColumn("cell", F.pmod(F.xxhash64("digest"), F.lit(cells))), shards).checkpoint()

    sums = parts.groupBy("cell", "part").agg(F.sum("size").alias("size")).collect()  # ``shards`` numbers per CELL groups
    by_cell: dict[int, list[int]] = {}
    for r in sums:
        by_cell.setdefault(r["cell"], [0] * shards)[r["part"]] = r["size"]
    names = list(by_cell)
    placed = [(names[n], part, shard) for shard, members in enumerate(difference(list(by_cell.values()), shards)) for n, part in members]
    placed = spark.createDataFrame(placed, "cell long, part int, shard int")
    chosen = parts.join(placed, ["cell", "part"]).select("digest", "shard").checkpoint()

    # Number rows within (shard, block), then shift each block by the rows before it.
    blocks = -(-max(rows.count(), 1) // CELL)
    dealt = rows.join(chosen, "digest").withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), F.lit(blocks))).drop("digest").checkpoint()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    number = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id")) - 1
    return dealt.withColumn("number", number).join(shift, ["shard", "block"]).select("doc_id", "size", "text_crc32", "shard", (F.col("number") + F.col("shift")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    placed = balanced_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
