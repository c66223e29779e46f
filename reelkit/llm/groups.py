"""Streams of Arrow batches cut at group borders, for tasks over sorted partitions."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


#: Texts handed to a Python task at once, in rows and in bytes.
ROWS_PER_BATCH, BYTES_PER_BATCH = 1000, 2 << 20


def use_text_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches from rows by the ten thousand, made for numbers, to a size fit for texts."""
    for key, most in (("maxRecordsPerBatch", ROWS_PER_BATCH), ("maxBytesPerBatch", BYTES_PER_BATCH)):
        key = f"spark.sql.execution.arrow.{key}"
        now = spark.conf.get(key)
        if not (now.isdigit() and 0 < int(now) <= most):
            spark.conf.set(key, most)


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let go of the shuffle files of earlier jobs, which Spark deletes once the driver has collected garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


@contextmanager
def shuffles_deleted_at_once(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each checkpoint made inside as soon as it is written.

    For frames that are built inside and run once; otherwise the files stay until garbage is collected.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def release_memory() -> None:
    """Give back what Arrow keeps of freed batches; Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()


def releasing(run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """A task function that releases its memory when it ends."""

    @wraps(run)
    def wrapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return wrapped


def binaries(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The values of a binary column; null counts as empty."""
    return [x or b"" for x in column.to_pylist()]


def borders(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the total length at the end."""
    n = len(keys[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), n)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str], least_bytes: int = 4 << 20) -> Iterator[pa.Table]:
    """Tables of complete groups from batches sorted by ``keys`` (numbers without nulls).

    Each table holds about ``least_bytes``, or one group if that is larger.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if size >= least_bytes or size + batch.nbytes > 4 * least_bytes:
            last = [held[-1].column(k)[-1].as_py() for k in keys] if held else None
            same = np.ones(batch.num_rows, bool)
            for k, v in zip(keys, last or []):
                same &= batch.column(k).to_numpy(zero_copy_only=False) == v
            cut = int(np.argmin(same)) if not same.all() else batch.num_rows
            if held and cut < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)
