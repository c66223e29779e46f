"""Exact global row numbers without funnelling rows through one task.

``row_number() OVER (ORDER BY ...)`` with no partition sends every row to a single
task.  Here rows are first split into ordered blocks: a block holds a contiguous
stretch of the ordering.  Each block's row count gives its starting offset (a
prefix sum over one row per block), and a row's number is that offset plus its
number inside the block.  The result is exact as long as the ordering is total
(the last order column is a unique key).

Blocks come from one of two places:

* ``buckets``: columns that are monotone in the ordering, such as a hex prefix of a
  digest that leads the ordering.  Nothing is sampled, so the blocks are a pure
  function of each row and every recomputation agrees.
* otherwise range partitioning on the ordering.  Its bounds are drawn from a sample,
  so the range-partitioned rows are checkpointed once and both the block counts and
  the numbering read that same copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.session import ensure_checkpoint_dir, shuffle_partitions

_PID = "__range_part"
_OFFSET = "__range_offset"


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    partition_by: Sequence[str] = (),
    buckets: Sequence[Column] | None = None,
    output: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``output``: the 0-based place of each row in ``order_by``.

    With ``partition_by`` the numbering restarts for each group, like
    ``row_number() OVER (PARTITION BY ... ORDER BY ...) - 1``, but a large group is
    spread over many tasks rather than held by one.  The offsets table has one row
    per (group, block).  Without groups that is one row per block, a fixed bound, and
    it is broadcast; with groups its size grows with their number, so the join is
    left to adaptive execution, which broadcasts it only when its measured size is
    under the broadcast threshold.
    """
    spark = df.sparkSession
    order = _as_cols(order_by)
    groups = list(partition_by)
    if buckets is not None:
        keys = [f"__block{i}" for i in range(len(buckets))]
        blocked = df.select("*", *[b.alias(k) for b, k in zip(buckets, keys)])
    else:
        ensure_checkpoint_dir(spark)
        n = num_partitions or shuffle_partitions(spark)
        keys = [_PID]
        blocked = (
            df.repartitionByRange(n, *[F.col(g) for g in groups], *order)
            .withColumn(_PID, F.spark_partition_id())
            .checkpoint(eager=True)
        )
    counts = blocked.groupBy(*groups, *keys).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*groups).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, *keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    inner = Window.partitionBy(*groups, *keys).orderBy(*order)
    offsets = offsets.hint("shuffle_hash") if groups else F.broadcast(offsets)
    return (
        blocked.join(offsets, [*groups, *keys])
        .withColumn(output, (F.col(_OFFSET) + F.row_number().over(inner) - 1).cast("bigint"))
        .drop(*keys, _OFFSET)
    )


def hex_prefix_block(digest: Column, digits: int = 3) -> Column:
    """Block number from the first ``digits`` hex digits of a digest (16^digits blocks)."""
    return F.conv(F.substring(digest, 1, digits), 16, 10).cast("int")


def dense_index(values: DataFrame, column: str, output: str = "feature_index") -> DataFrame:
    """Distinct values of ``column`` with their 0-based position in sorted order."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return global_row_number(distinct, [column], output=output).withColumn(output, F.col(output).cast("int"))
