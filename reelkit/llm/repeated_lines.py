"""Line deduplication: of each line or sentence that repeats anywhere, only the earliest ranked one stays.

Sentences are compared wherever they stand, so a repeated passage is found inside a longer line and
across other line breaks too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.groups import binaries, use_text_batches
from reelkit.session import ensure_checkpoint_dir

#: Where sentences end: at marks before white space, or at full-width marks.
_ENDS = re.compile("|".join([re.escape(x) + r"""(?:["')\]]|”|’|»)*(?:\s+|\Z)""" for x in ".!?…؟।"] + [x + r"(?:”|」|』)*\s*" for x in "。！？"]).encode())


def _units(text: bytes, separator: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of each line, each sentence, and the rest of a sentence from each line start.

    Digests cover the lower-cased words, read backwards: all units with the same end then share one
    pass, however many lines a sentence has.
    """
    starts, ends, words, closed, at = [], [], [], [], 0
    for line in text.split(separator):
        first, cut = len(starts), 0
        for end in [m.end() for m in _ENDS.finditer(line)] + [None]:
            if end is None and cut == len(line) and line:
                break
            stop = len(line) if end is None else end
            starts.append(at + cut)
            ends.append(at + stop)
            words.append(" ".join(line[cut:stop].decode().lower().split()).encode())
            closed.append(end is not None)
            cut = stop
        whole = b" ".join(filter(None, words[first:]))
        if whole:
            yield at, at + len(line), blake2b(whole[::-1], digest_size=16).digest()
        elif first:
            closed[first - 1] = True  # a blank line ends the sentence before it
        at += len(line) + len(separator)
    closed[-1] = True

    start = 0
    for end, is_end in enumerate(closed):
        if not is_end:
            continue
        state, between = blake2b(digest_size=16), b""
        for k in range(end, start - 1, -1):
            if words[k]:
                state.update(between + words[k][::-1])
                between = b" "
                yield starts[k], ends[end], state.digest()
        start = end + 1


def _digests(docs: DataFrame, separator: bytes) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ranks, starts, ends, digests = [], [], [], [], []
            for id_, rank, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), binaries(batch.column(2))):
                # A line of one sentence is one unit.
                for (start, digest), end in {(start, digest): end for start, end, digest in _units(text, separator)}.items():
                    ids.append(id_)
                    ranks.append(rank)
                    starts.append(start)
                    ends.append(end)
                    digests.append(digest)
            yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (ids, ranks, starts, ends)), pa.array(digests, pa.binary())], ["id", "rank", "start", "end", "digest"])

    return docs.select("id", "rank", "text").mapInArrow(run, "id long, rank long, start long, end long, digest binary")


def _without(docs: DataFrame, separator: bytes) -> DataFrame:
    """Drop the listed spans from each text, noting where they were in each line."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found in zip(binaries(batch.column(1)), batch.column(2).to_pylist()):
                joined: list[list[int]] = []
                for start, end in sorted((s["start"], s["end"]) for s in found or ()):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(joined[-1][1], end)
                    else:
                        joined.append([start, end])
                lines, spans, rest, at, k = text.split(separator), [], [], 0, 0
                for line in lines:
                    stop, left, begin = at + len(line), [], at
                    while k < len(joined) and joined[k][0] < stop:
                        start, end = max(joined[k][0], at), min(joined[k][1], stop)
                        if start < end:
                            spans.append({"start": start, "end": end})
                            left.append(text[begin:start])
                            begin = end
                        if joined[k][1] > stop:
                            break
                        k += 1
                    left.append(text[begin:stop])
                    if not line or any(left):
                        rest.append(b"".join(left))
                    at = stop + len(separator)
                counts.append(len(lines))
                removed.append(spans)
                kept.append(separator.join(rest).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array([len(s) for s in removed], pa.int64()), pa.array(removed, span), pa.array(kept, pa.string())],
                ["doc_id", "n_units", "n_removed", "removed", "text"],
            )

    return docs.mapInArrow(run, "doc_id long, n_units long, n_removed long, removed array<struct<start:long,end:long>>, text string")


def remove_repeated_lines(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", rank_col: str | None = None, separator: str = "\n"
) -> DataFrame:
    """Remove repeated lines, or paragraphs with ``separator="\\n\\n"``, and repeated sentences in them.

    Units are equal if their lower-cased words are; blank ones stay.  The occurrence of lowest
    ``rank_col`` (a whole number; default: the id; null ranks last), then lowest id, then highest up
    in its text stays.  Returns ``doc_id, n_units, n_removed, removed, text``: the number of lines,
    and the spans removed from them in bytes of the original.  A line with nothing left goes with its
    break.  A null text counts as empty.  Rows without an id are left out; rows that repeat an id hold
    the same text and are treated alike.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    use_text_batches(docs.sparkSession)
    rank = F.coalesce(F.col(rank_col or id_col).cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), rank.alias("rank"), F.col(text_col).cast("binary").alias("text")).where("id is not null")
    units = _digests(rows, separator.encode())
    place = F.struct("rank", "id", "start")
    first = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last").checkpoint()
    gone = units.join(first, "digest").where(place != F.col("first")).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return _without(rows.select("id", "text").join(gone, "id", "left"), separator.encode())


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that stand earlier, in it or in another."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
