"""Alignment of two tokenizers over a corpus: which tokens of one cover which tokens of the other.

Each text is tokenised whole by a byte-level BPE vocabulary (A) and by a sentencepiece model (B).
The bytes at which tokens end give the links and the groups of a text, all at once as arrays.

How often an A and a B token are linked is counted over all documents.  Those counts are looked up
inside tasks for the ``KNOWN`` most frequent pairs, whose table has that size at most, and by a join
for the rest, which are rare.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkit.llm.byte_pairs import SPLIT
from reelkit.llm.groups import binaries, use_text_batches
from reelkit.session import work_dir

#: Pairs whose counts every task holds.
KNOWN = 1 << 20
#: Bytes of results handed back at once, and pair codes gathered before they are counted.
HANDED_BACK, GATHERED = 8 << 20, 4 << 20

ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


def byte_level_pieces(tokenizer_json: bytes) -> dict[bytes, int]:
    """Bytes and id of every entry of a byte-level BPE tokenizer file, special tokens aside.

    Such files write printable Latin-1 bytes as themselves and the others, in order, as the
    characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    described = json.loads(tokenizer_json)
    special = {t["id"] for t in described.get("added_tokens", [])}
    return {bytes(byte[c] for c in piece): i for piece, i in described["model"]["vocab"].items() if i not in special}


class Aligner:
    """Aligns the tokens of single texts under a byte-level BPE vocabulary (A) and a sentencepiece model (B)."""

    def __init__(self, tokenizer_json: bytes, model: bytes) -> None:
        ranks = byte_level_pieces(tokenizer_json)
        # Ids follow the order of merges, so they serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        a_pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            a_pieces[i] = piece
        self.b_pieces = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.sizes = [np.array([len(p) for p in pieces]) for pieces in (a_pieces, self.b_pieces)]
        self.code = code_type(len(a_pieces), len(self.b_pieces))
        # ",<id>" as one number of eight bytes, which holds ids of up to seven digits.
        self.written = np.array([f",{i}".encode() for i in range(max(map(len, self.sizes)))], "S8").view("<u8")

    def align(self, text: str) -> tuple[int, int, int, str, bytes]:
        """Numbers of A tokens, B tokens and groups, the groups, and the sorted codes of all links."""
        nothing = 0, 0, 0, "", b""
        if not text:
            return nothing
        a, b, whole = self.a.encode_ordinary(f" {text}"), self.b.encode(text), f" {text}".encode()
        if self.a.decode_bytes(a) != whole or b"".join(map(self.b_pieces.__getitem__, b)) != whole:
            return nothing
        a, b = np.array(a), np.array(b)
        # Bit 1 where a token of A ends, bit 2 where one of B does: a link lasts until the next end of either.
        ends = np.zeros(len(whole) + 1, np.uint8)
        ends[np.cumsum(self.sizes[0][a])] = 1
        ends[np.cumsum(self.sizes[1][b])] += 2
        ends = ends[ends > 0]
        a_ends, b_ends = ends & 1, ends >> 1
        a_at, b_at = np.cumsum(a_ends, dtype=np.int64) - a_ends, np.cumsum(b_ends, dtype=np.int64) - b_ends
        links = (a[a_at] * len(self.b_pieces) + b[b_at]).astype(self.code)
        both = ends == 3
        a_cuts, b_cuts = np.append(0, a_at[both] + 1), np.append(0, b_at[both] + 1)
        groups = self._groups(a, b, a_cuts, b_cuts)
        return len(a), len(b), len(a_cuts) - 1, groups, np.sort(links).tobytes()

    def _groups(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        """The groups between the cuts as text: in each, the ids of A before those of B."""
        written = np.empty(len(a) + len(b), "<u8")
        written[np.arange(len(a)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = self.written[a]
        written[np.arange(len(b)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = self.written[b]
        # The first byte of each is its comma.
        written[a_cuts[:-1] + b_cuts[:-1]] += np.uint64(ord(";") - ord(","))
        written[a_cuts[1:] + b_cuts[:-1]] += np.uint64(ord("|") - ord(","))
        return written.tobytes().translate(None, b"\0")[1:].decode()


def code_type(a_size: int, b_size: int) -> str:
    """The number type, 32 or 64 bits, that holds the code ``a * b_size + b`` of any pair."""
    return "I" if a_size * b_size <= 1 << 32 else "Q"


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: bytes, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, model)


def aligned_tokens(docs: DataFrame, tokenizer_json: bytes, model: bytes, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of each text under two tokenizers, given as the contents of their files.

    The byte-level vocabulary (A) encodes the text after a space, which the sentencepiece model (B)
    adds by itself.  Columns: ``row`` (unique), ``doc_id``, ``n_a``, ``n_b``, ``n_groups``;
    ``groups``: the smallest runs of tokens that end together, such as ``a1,a2|b1;a3|b2,b3``; and
    ``links``: the sorted codes of all pairs of tokens that share a byte.  Texts that are null, empty
    or not given back exactly by both tokenizers have no tokens, no groups and no links.
    """
    use_text_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, model))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        for batch in batches:
            done, size, start = [], 0, 0
            for end, text in enumerate(batch.column(2), 1):
                done.append(aligner.align(text.as_py() or ""))
                size += len(done[-1][3]) + len(done[-1][4])
                if size > HANDED_BACK or end == len(batch):
                    kinds = [pa.int64()] * 3 + [pa.string(), pa.binary()]
                    made = [pa.array(column, kind) for column, kind in zip(zip(*done), kinds)]
                    yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns[:2], *made], [c.split()[0] for c in ALIGNED.split(", ")])
                    done, size, start = [], 0, end

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, ALIGNED)


def _firsts(links: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all rows in one array, and where each row's run of one code starts."""
    packed = binaries(links)
    codes = np.frombuffer(b"".join(packed), kind)
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    ends = np.cumsum([len(p) // codes.itemsize for p in packed])
    new[ends[ends < len(codes)]] = True
    return codes, np.flatnonzero(new)


def pair_counts(aligned: DataFrame, b_size: int, kind: str) -> DataFrame:
    """``code, n, best``: how many documents link a pair, and whether no pair of its A token has more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held) if held else np.zeros(0, kind), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))], ["code", "n"])

        for batch in batches:
            codes, first = _firsts(batch.column(0), kind)
            held.append(codes[first])
            size += len(first)
            if size > GATHERED:
                yield counted()
                held, size = [], 0
        yield counted()

    counts = aligned.select("links").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    # One A token has at most as many pairs as B has tokens.
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("code") / b_size)))
    return counts.select("code", "n", (F.col("n") == most).alias("best"))


def with_pair_counts(aligned: DataFrame, pairs: DataFrame, kind: str, known: int = KNOWN) -> DataFrame:
    """Add ``n_links``, ``n_best`` (links whose pair is ``best``) and ``count_sum`` to written alignments."""
    spark = aligned.sparkSession
    frequent = pairs.orderBy(F.desc("n"), "code").limit(known).orderBy("code").toArrow()
    shared = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("code", "n", "best")])
    kept = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n, best = shared.value
        n, best, code = np.append(n, 0), np.append(best, False), np.append(code, -1)  # the last entry: not found
        for batch in batches:
            links = batch.column(batch.schema.get_field_index("links"))
            codes, first = _firsts(links, kind)
            times, asked = np.diff(np.append(first, len(codes))), codes[first].astype(np.int64)
            at = np.searchsorted(code[:-1], asked)
            at[code[at] != asked] = len(code) - 1
            ends = np.cumsum([len(p) for p in binaries(links)]) // codes.itemsize
            cuts = np.searchsorted(first, np.append(0, ends))

            def total(values: np.ndarray) -> pa.Array:
                return pa.array(np.diff(np.append(0, np.cumsum(values))[cuts]).astype(np.int64))

            rare = at == len(code) - 1
            offsets = np.append(0, np.cumsum(rare))[cuts].astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(asked[rare]), pa.array(times[rare].astype(np.int64))], ["code", "times"])
            made = [total(times), total(times * best[at]), total(times * n[at]), pa.ListArray.from_arrays(pa.array(offsets), rest)]
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, *made], [*kept, "n_links", "n_best", "count_sum", "rest"])

    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    path = work_dir(spark, "token_alignment")
    aligned.mapInArrow(run, f"{own}, n_links long, n_best long, count_sum long, rest array<struct<code: long, times: long>>").write.parquet(path)
    looked = spark.read.parquet(path)
    rare = looked.select("row", F.inline("rest")).join(pairs, "code").groupBy("row")
    rare = rare.agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
    both = looked.join(rare, "row", "left")
    for column, more in (("n_best", "more_best"), ("count_sum", "more")):
        both = both.withColumn(column, F.col(column) + F.coalesce(F.col(more), F.lit(0)))
    return both.select(*kept, "n_links", "n_best", "count_sum")


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, known: int = KNOWN) -> DataFrame:
    """Per document: tokens, groups and links under both tokenizers, and how usual its links are in the corpus.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``.
    """
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    aligner, folder = _aligner(*files), work_dir(spark, "document_alignments")
    b_size, kind = len(aligner.b_pieces), aligner.code
    found = aligned_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found.select("row", "doc_id", "n_a", "n_b", "n_groups", digest, "links").write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    pair_counts(aligned, b_size, kind).write.parquet(f"{folder}/pairs")
    counted = with_pair_counts(aligned, spark.read.parquet(f"{folder}/pairs"), kind, known)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
