"""Byte-level BPE through a sentencepiece model made directly from a rank file.

Every byte maps to a character of its own, so pieces are plain strings.  Pieces score by negative
rank: the best-scoring merge is then the one of lowest rank, as in the original vocabulary.
Normalisation is the identity.  Texts are split into pre-tokens first and each is encoded alone.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.groups import release_memory, use_text_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the character 256 + b: no white space, nothing that sentencepiece treats specially.
AS_CHARACTER = {b: 256 + b for b in range(256)}
#: Pre-tokens remembered per task before the memory starts anew, and the longest of them in characters.
REMEMBERED, LONGEST = 200_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def as_characters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(AS_CHARACTER)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised BPE model whose piece ids follow the order of ranks; the unknown piece comes last."""
    pieces = [_field(1, as_characters(p).encode()) + _field(2, -float(r)) for p, r in sorted(ranks.items(), key=lambda x: x[1])]
    unknown = _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)
    trainer = _field(3, 2) + _field(40, len(pieces))  # model type BPE, id of the unknown piece
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, white space as it is
    return b"".join(_field(1, p) for p in [*pieces, unknown]) + _field(2, trainer) + _field(3, plain)


class Encoder(dict):
    """Pre-token to packed ids; a missing one is encoded on demand."""

    def __init__(self, model: bytes, ranks: dict[bytes, int]) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids = np.array(sorted(ranks.values()), "<u4")
        self.pieces = {r: p for p, r in ranks.items()}
        # A pre-token that is itself a piece keeps its id, even where merging would end elsewhere.
        merged = self.processor.encode([as_characters(p) for p in ranks], num_threads=1)
        self.whole = {p: r for (p, r), ids in zip(ranks.items(), merged) if len(ids) != 1}

    def __missing__(self, token: str) -> bytes:
        raw = token.encode()
        ids = [self.whole[raw]] if raw in self.whole else self.ids[self.processor.encode(as_characters(raw))]
        packed = np.asarray(ids, "<u4").tobytes()
        if len(token) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[token] = packed
        return packed


@lru_cache(maxsize=1)
def _encoder(model: bytes, ranks: tuple) -> Encoder:
    return Encoder(model, dict(ranks))


class ByteBpe:
    """Column functions that encode texts by a rank file and decode ids."""

    def __init__(self, spark: SparkSession, path: str, split: str = SPLIT) -> None:
        use_text_batches(spark)
        ranks = read_ranks(path)
        self.shared = spark.sparkContext.broadcast((sentencepiece_model(ranks), tuple(ranks.items())))
        self.split = split

    def encode(self, text: Column) -> Column:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers; null encodes as empty."""
        shared, split = self.shared, self.split

        @F.pandas_udf("binary")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder, tokens = _encoder(*shared.value), regex.compile(split).findall
            for texts in batches:
                yield pd.Series([b"".join(map(encoder.__getitem__, tokens(t))) if t else b"" for t in texts], dtype=object)
            encoder.clear()
            release_memory()

        return run(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for; null decodes as empty."""
        shared = self.shared

        @F.pandas_udf("binary")
        def run(packed: pd.Series) -> pd.Series:
            piece = _encoder(*shared.value).pieces.__getitem__
            return pd.Series([b"".join(map(piece, np.frombuffer(x or b"", "<u4").tolist())) for x in packed], dtype=object)

        return run(ids)


def encode_documents(docs: DataFrame, path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, token_ids, decoded``: packed ids of each text and the bytes they decode to."""
    codec = ByteBpe(docs.sparkSession, path)
    coded = docs.select(F.col(id_col).alias("doc_id"), codec.encode(F.col(text_col)).alias("token_ids"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", codec.decode(F.col("token_ids")).alias("decoded"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of its decoded bytes.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) holds ``byte_bpe_multi_50k.tiktoken``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
