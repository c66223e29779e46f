"""Removal of repeated passages: every byte in a long enough string seen earlier goes.

Sorting the suffixes of a whole corpus would move every position, so the work is narrowed
first, without losing a repeat:

1. Each window of ``width`` bytes has an anchor, the ``GRAM``-byte string of least hash in it.
   Equal windows have equal anchors, so only windows whose anchor occurs twice can repeat.
2. Runs of such windows around an anchor travel as one short context.  Equal contexts collapse
   to their earliest place by a partial aggregate.  Around very frequent anchors each window
   travels by its digest instead, so that no task gathers them.
3. Per anchor, the contexts are suffix-sorted to the right and to the left.  Common extensions
   in both orders tell which windows are equal, and the earliest of those stays.
4. In each document, the bytes of windows that repeat and are not the earliest are cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.llm.groups import binaries, borders, free_finished_shuffles, releasing, shuffles_deleted_at_once, use_text_batches, whole_groups
from reelkit.llm.rolling import BASES, batches_of_texts, mix, powers, prefix_hashes, span_hashes
from reelkit.llm.suffix_sort import sort_suffixes
from reelkit.session import ensure_checkpoint_dir, work_dir

GRAM = 24
#: Anchors with more places than this have their windows compared by digest, spread over tasks.
FREQUENT = 4000
#: Bytes of text looked at together; longer texts are cut with an overlap of one window.
PIECE = 1 << 17


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` consecutive ones."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _pieces(texts: list[bytes], width: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to about ``PIECE`` bytes: the bytes, the texts' indices, where each begins and ends.

    A longer text comes in parts that overlap by one window less a byte, with a negative begin.
    """
    for a, b in batches_of_texts(texts, PIECE):
        if b - a == 1 and len(texts[a]) > 2 * PIECE:
            for at in range(0, len(texts[a]) - width + 1, PIECE):
                part = texts[a][at : at + PIECE + width - 1]
                yield part, np.array([a]), np.array([-at]), np.array([len(part)])
        else:
            ends = np.cumsum([len(t) for t in texts[a:b]])
            yield b"".join(texts[a:b]), np.arange(a, b), np.append(0, ends[:-1]), ends


def _runs(texts: list[bytes], width: int) -> Iterator[tuple]:
    """Runs of windows with the same anchor.

    Per piece: its bytes and prefix hashes, then per run the text's index, where the text begins
    in the piece, first and last window start, the anchor's place and its hash.
    """
    low = np.uint64((1 << 22) - 1)
    for raw, index, begins, ends in _pieces(texts, width):
        if len(raw) < width:
            continue
        data = np.frombuffer(raw, np.uint8)
        prefix = prefix_hashes(data)
        grams = prefix[GRAM:] - prefix[:-GRAM]
        grams *= powers(len(prefix))[1][: len(grams)]
        least = _sliding_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), width - GRAM + 1)
        change = np.zeros(len(least), bool)
        np.not_equal(least[1:], least[:-1], out=change[1:])
        change[np.maximum(begins[begins < len(least)], 0)] = True
        first = np.flatnonzero(change)
        last = np.append(first[1:], len(least)) - 1
        own = np.searchsorted(begins, first, side="right") - 1
        last = np.minimum(last, ends[own] - width)  # a window lies within one text
        use = last >= first
        first, last, own = first[use], last[use], own[use]
        anchor = (least[first] & low).astype(np.int64)
        yield raw, prefix, index[own], begins[own], first, last, anchor, mix(grams[anchor]).view(np.int64)


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    schema = pa.schema([("gram", pa.int64()), ("id", pa.int64())])

    @releasing
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for _, _, owner, _, _, _, _, gram in _runs(binaries(batch.column(1)), width):
                yield _batch(schema, gram, ids[owner])

    return docs.mapInArrow(run, "gram long, id long")


def _contexts(docs: DataFrame, width: int) -> DataFrame:
    """From ``id, text, grams, frequent``: contexts of repeated anchors, and digests of frequent ones' windows.

    ``key`` is the anchor's hash or the window's; ``context`` is null for single windows, and
    ``side`` is then a second hash, else the anchor's place in the context.
    """
    schema = pa.schema([("key", pa.int64()), ("side", pa.int64()), ("context", pa.binary()), ("id", pa.int64()), ("start", pa.int64())])

    @releasing
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), binaries(batch.column(1))
            rare, frequent = Listed(batch.column(2)), Listed(batch.column(3))
            for raw, prefix, owner, offset, lo, hi, anchor, gram in _runs(texts, width):
                use = np.flatnonzero(rare.has(owner, gram))
                text = [raw[a:b] for a, b in zip(lo[use].tolist(), (hi[use] + width).tolist())]
                yield _batch(schema, gram[use], anchor[use] - lo[use], text, ids[owner[use]], lo[use] - offset[use])
                use = np.flatnonzero(frequent.has(owner, gram))
                if len(use):
                    count = hi[use] - lo[use] + 1
                    at = np.repeat(lo[use] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                    second = prefix_hashes(np.frombuffer(raw, np.uint8), BASES[1])
                    keys = [mix(span_hashes(p, at, at + width, b)).view(np.int64) for p, b in ((prefix, BASES[0]), (second, BASES[1]))]
                    yield _batch(schema, *keys, pa.nulls(len(at), pa.binary()), np.repeat(ids[owner[use]], count), at - np.repeat(offset[use], count))

    return docs.mapInArrow(run, "key long, side long, context binary, id long, start long")


class Listed:
    """Membership of values in the lists of a column, row by row."""

    def __init__(self, column: pa.ListArray) -> None:
        self.rows = np.asarray(pc.list_parent_indices(column), dtype=np.int64)
        self.values = np.asarray(column.flatten(), dtype=np.int64)

    @staticmethod
    def _keys(row: np.ndarray, value: np.ndarray) -> np.ndarray:
        return value.view(np.uint64) + row.astype(np.uint64) * np.uint64(BASES[2])

    def has(self, row: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Whether each value is in the list of its row; rows ascend."""
        a, b = np.searchsorted(self.rows, [row[0], row[-1] + 1]) if len(row) else (0, 0)
        return np.isin(self._keys(row, value), self._keys(self.rows[a:b], self.values[a:b]))


def earliest_windows(contexts: list[bytes], anchor: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Flags, context after context, whether each window is the earliest of its equals in the group.

    ``anchor`` is the shared string's place in each context.  Each group's contexts come together,
    the earliest first.
    """
    size = np.array([len(c) for c in contexts])
    begin = np.cumsum(size) - size
    data = np.frombuffer(b"".join(contexts), np.uint8)
    right_order, right = sort_suffixes(data, begin + anchor, size - anchor, group)
    left_order, left = sort_suffixes(data[::-1].copy(), len(data) - begin - anchor, anchor, group)
    count = size - width + 1
    flags = np.zeros(int(count.sum()), bool)
    flag_at = np.cumsum(count) - count
    n = np.int64(len(contexts) + 1)
    for back in range(int(anchor.max()) + 1):
        use = (back <= anchor) & (anchor - back < count)
        if not use.any():
            continue
        classes = []
        for order, common, depth in ((right_order, right, width - back), (left_order, left, back)):
            own = np.empty(len(order), np.int64)
            new = common < depth
            new[1:] |= group[order[1:]] != group[order[:-1]]
            own[order] = np.cumsum(new)
            classes.append(own)
        chosen = np.flatnonzero(use)
        _, first = np.unique((classes[0] * n + classes[1])[chosen], return_index=True)
        chosen = chosen[first]
        flags[flag_at[chosen] + anchor[chosen] - back] = True
    return flags


def _kept(contexts: DataFrame, width: int) -> DataFrame:
    """Runs of windows that are the earliest of their equals: ``id, start, count``."""
    schema = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("count", pa.int64())])

    @releasing
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["key"], 1 << 20):
            key, side, ids, start = (table.column(k).to_numpy() for k in ("key", "side", "id", "start"))
            # Single windows, and contexts without another one around their anchor, have no earlier equal.
            length = pc.fill_null(pc.binary_length(table.column("context")), width).to_numpy().astype(np.int64)
            cut = borders(key)
            single = np.asarray(table.column("context").is_null()) | np.repeat(np.diff(cut) == 1, np.diff(cut))
            yield _batch(schema, ids[single], start[single], length[single] - width + 1)
            rows = np.lexsort((start, ids, key))
            rows = rows[~single[rows]]
            if not len(rows):
                continue
            texts = table.column("context").take(pa.array(rows)).to_pylist()
            key, side, ids, start = key[rows], side[rows], ids[rows], start[rows]
            flags = earliest_windows(texts, side, key, width)
            count = np.array([len(t) for t in texts]) - width + 1
            owner = np.repeat(np.arange(len(rows)), count)
            cut = borders(owner, flags)
            cut, size = cut[:-1][flags[cut[:-1]]], np.diff(cut)[flags[cut[:-1]]]
            own = owner[cut]
            yield _batch(schema, ids[own], start[own] + cut - (np.cumsum(count) - count)[own], size)

    return contexts.repartition("key").sortWithinPartitions("key").mapInArrow(run, "id long, start long, count long")


def _cut(docs: DataFrame, width: int) -> DataFrame:
    """Apply the decisions to each text: see ``remove_repeated_passages``."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())])

    @releasing
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kept = binaries(batch.column(1)), batch.column(3)
            sizes = np.array([len(t) for t in texts])
            begin = np.append(0, np.cumsum(sizes))
            grams, copy = Listed(batch.column(2)), np.asarray(batch.column(4).to_pylist(), bool)
            decided = np.diff(np.searchsorted(grams.rows, np.arange(len(texts) + 1))) > 0
            # Steps at the borders of windows that go: +1 where a run begins, -1 where it ends.
            steps = np.zeros(begin[-1] + 1, np.int8)
            whole = np.flatnonzero(copy & (sizes >= width))
            steps[begin[whole]] += 1
            steps[begin[whole] + sizes[whole] - width + 1] -= 1
            for _, _, owner, offset, lo, hi, _, gram in _runs([t if d else b"" for t, d in zip(texts, decided)], width):
                use = grams.has(owner, gram)
                shift = (begin[owner] - offset)[use]
                steps[lo[use] + shift] += 1
                steps[hi[use] + 1 + shift] -= 1
            rows, runs = np.asarray(pc.list_parent_indices(kept), dtype=np.int64), kept.flatten()
            start = np.asarray(pc.struct_field(runs, "start")) + begin[rows]
            steps[start] -= 1
            steps[start + np.asarray(pc.struct_field(runs, "count"))] += 1
            edge = np.flatnonzero(np.diff(np.cumsum(steps, dtype=np.int8), prepend=0))
            start, end = edge[::2], edge[1::2] + width - 1
            owner = np.searchsorted(begin, start, side="right") - 1
            new = np.append(True, (start[1:] > end[:-1]) | (owner[1:] != owner[:-1]))[: len(start)]
            start, end, owner = start[new], end[np.append(new[1:], True)[: len(end)]], owner[new]
            start, end = start - begin[owner], end - begin[owner]
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            left = list(texts)
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                a, b = cuts[i], cuts[i + 1]
                left[i] = b"".join(texts[i][x:y] for x, y in zip([0, *end[a:b].tolist()], [*start[a:b].tolist(), len(texts[i])]))
            spans = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays([pa.array(start), pa.array(end)], fields=list(span)))
            done = _batch(schema, batch.column(0), sizes, sizes - np.array([len(t) for t in left]), spans, left)
            yield done.append_column("also", batch.column(5))

    result = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary")
    return docs.mapInArrow(run, result.add(docs.schema["also"]))


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 100, also: Column | None = None
) -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that also starts earlier.

    Earlier means in a document of smaller id, or further up in the same one.  Texts count as
    UTF-8, strings never cross documents and are judged on the input.  Returns ``doc_id,
    n_bytes, n_removed, removed, kept``: sizes, the maximal removed spans in bytes of the
    original text, and the bytes left.  A null text counts as empty.  Rows without an id
    are left out; rows that repeat an id hold the same text and are treated alike.  ``also``
    is a value of each row to return too, which spares a join with ``docs``.
    """
    if width < 2 * GRAM:
        raise ValueError(f"width must be at least {2 * GRAM}")
    ensure_checkpoint_dir(docs.sparkSession)
    use_text_batches(docs.sparkSession)
    free_finished_shuffles(docs.sparkSession)  # this job needs several times its input on disk
    own = F.lit(True) if also is None else also
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"), own.alias("also")).where("id is not null")
    with shuffles_deleted_at_once(docs.sparkSession):
        named = rows.where(F.length("text") >= width).select("id", F.md5("text").alias("digest")).checkpoint()
        first = named.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
        copies = named.join(first, "digest").where("id > first").select("id").distinct().checkpoint()

        # Written once: both the counts and the join below read the places, and hashing costs more.
        path = work_dir(rows.sparkSession, "repeated_passages")
        _anchors(rows, width).write.parquet(path)
        # A copy goes whole, so its strings need not count as repeats of the first text's.
        places = rows.sparkSession.read.parquet(path).join(copies, "id", "left_anti")
        repeated = places.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
        is_frequent = F.col("n") > FREQUENT
        grams = places.join(repeated, "gram").groupBy("id").agg(
            F.collect_set(F.when(~is_frequent, F.col("gram"))).alias("rare"), F.collect_set(F.when(is_frequent, F.col("gram"))).alias("frequent")
        ).checkpoint()
    # Both joins with the texts take the same columns, so that Spark shuffles these once.
    found = _contexts(rows.join(grams, "id").select("id", "text", "rare", "frequent", "also"), width)
    least = F.min(F.struct("id", "start")).alias("least")
    distinct = found.groupBy("key", "side", "context").agg(least).select("key", "side", "context", "least.*")
    kept = _kept(distinct, width).groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("kept"))

    decisions = grams.select("id", F.concat("rare", "frequent").alias("grams")).join(kept, "id", "left").withColumn("copy", F.lit(False))
    decisions = decisions.unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    joined = rows.join(decisions, "id", "left")
    result = _cut(joined.select("id", "text", "grams", "kept", F.coalesce("copy", F.lit(False)).alias("copy"), "also"), width)
    return result.drop("also") if also is None else result


def whole_characters(raw: Column) -> Column:
    """UTF-8 bytes as text, without the characters that a cut has split."""

    @F.pandas_udf("string")
    def run(values: pd.Series) -> pd.Series:
        return values.map(lambda x: None if x is None else x.decode("utf-8", "ignore"))

    return run(raw)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the 100-byte strings of earlier ones, as sizes and a digest of what is left."""
    result = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return result.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")
