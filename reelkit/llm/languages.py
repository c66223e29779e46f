"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to ``ORDER`` bytes long.  A context codes the bytes
seen after it by their counts and reserves an escape share for all others, which the next
shorter context then codes, without those already excluded.  After training the statistics are
frozen, so the code length of a byte depends only on the bytes just before it and one table
holds them all.  A text belongs to the language that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.groups import binaries, release_memory, use_text_batches
from reelkit.llm.rolling import batches_of_texts

ORDER = 3
#: Contexts seen less often are left to their shorter ones.
LEAST_SEEN = 3
#: Training sample per language: about so many whole documents.
SAMPLE_DOCS = 200
UNKNOWN = "und"


@dataclass
class ByteContexts:
    """Frozen context trees of all languages.

    ``symbols`` maps bytes to symbols; 0 stands for every byte never seen.  ``longer[d]`` leads
    from a context and the symbol before it to the longer context, or keeps it if there is none.
    ``bits`` has the code length of each symbol after each context, per language.
    """

    languages: list[str]
    symbols: np.ndarray
    longer: list[np.ndarray]
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits per text (rows) and language (columns)."""
        out = np.zeros((len(texts), len(self.languages)))
        size = int(self.symbols.max()) + 1
        gap = b"\xff" * ORDER  # never part of UTF-8 text
        for a, b in batches_of_texts(texts):
            symbols = self.symbols[np.frombuffer(gap + gap.join(texts[a:b]) + gap, np.uint8)]
            context = np.zeros(len(symbols) - ORDER, np.int64)
            for depth, table in enumerate(self.longer, 1):
                context *= size
                context += symbols[ORDER - depth : len(symbols) - depth]
                context = table[context]
            context *= size
            context += symbols[ORDER:]
            ends = np.cumsum([len(t) + ORDER for t in texts[a:b]])
            starts = np.append(0, ends[:-1])
            edges = np.stack([starts, ends - ORDER], axis=1).ravel()
            out[a:b] = np.add.reduceat(self.bits[context], edges, axis=0, dtype=np.float64)[::2]
        out[[not t for t in texts]] = 0
        return out


def gram_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ``ORDER`` bytes before it, as one number each, and how often they come.

    Before a text come bytes of 255, which are never part of one.
    """
    gap = b"\xff" * ORDER
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for a, b in batches_of_texts(texts):
        raw = np.frombuffer(gap + gap.join(texts[a:b]), np.uint8).astype(np.int64)
        grams = sum(raw[k : len(raw) - ORDER + k] << 8 * (ORDER - k) for k in range(ORDER + 1))
        grams, where = np.unique(np.concatenate([found, grams[grams & 255 != 255]]), return_inverse=True)
        found, counts = grams, np.bincount(where, np.append(counts, np.ones(len(where) - len(counts)))).astype(np.int64)
    return found, counts


def learn(samples: dict[str, list[bytes]]) -> ByteContexts:
    """Build the context trees from sample texts per language."""
    return learn_counts({lang: gram_counts(texts) for lang, texts in samples.items()})


def learn_counts(samples: dict[str, tuple[np.ndarray, np.ndarray]]) -> ByteContexts:
    """Build the context trees from the :func:`gram_counts` of each language."""
    languages = sorted(lang for lang, (grams, _) in samples.items() if len(grams))
    if not languages:
        return ByteContexts([], np.zeros(256, np.int64), [], np.zeros((0, 0), np.float32))
    n = len(languages)
    grams = np.concatenate([samples[x][0] for x in languages])
    weight = np.concatenate([samples[x][1] for x in languages])
    lang = np.repeat(np.arange(n), [len(samples[x][0]) for x in languages])
    seen = np.unique(grams & 255)
    symbols = np.zeros(256, np.int64)
    symbols[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    before = [symbols[grams >> 8 * depth & 255] for depth in range(ORDER + 1)]  # the byte itself first

    uniform = np.full(size, 1 / 256)
    uniform[0] = 1 - len(seen) / 256
    chance = np.tile(uniform.astype(np.float32), (1, n, 1))  # context, language, symbol

    def coded(context: np.ndarray, own: np.ndarray, parents: np.ndarray) -> np.ndarray:
        """Chances after each new context, from the grams ``own`` that it precedes and its shorter context."""
        keys = (context * n + lang[own]) * size + before[0][own]
        order = np.argsort(keys)
        keys, times = keys[order], weight[own][order]
        out = np.empty((len(parents), n, size), np.float32)
        for a in range(0, len(parents), 512):
            shorter = chance[parents[a : a + 512]].astype(np.float64)
            low, high = np.searchsorted(keys, [a * n * size, (a + len(shorter)) * n * size])
            counts = np.bincount(keys[low:high] - a * n * size, times[low:high], minlength=shorter.size).reshape(shorter.shape)
            total, kinds = counts.sum(axis=2, keepdims=True), (counts > 0).sum(axis=2, keepdims=True)
            rest = np.where(counts > 0, 0, shorter)
            escape = kinds / np.maximum(total + kinds, 1) / np.maximum(rest.sum(axis=2, keepdims=True), 1e-12)
            out[a : a + 512] = np.where(total == 0, shorter, np.where(counts > 0, counts / np.maximum(total + kinds, 1), escape * rest))
        return out

    growing = np.arange(len(grams))
    chance = coded(np.zeros(len(grams), np.int64), growing, np.zeros(1, np.int64))
    context, longer = np.zeros(len(grams), np.int64), []
    for depth in range(1, ORDER + 1):
        key = context * size + before[depth]
        known, where = np.unique(key[growing], return_inverse=True)
        keep = np.bincount(where, weight[growing], minlength=len(known)) >= LEAST_SEEN
        table = np.repeat(np.arange(len(chance)), size)
        new = np.cumsum(keep) - 1
        table[known[keep]] = len(chance) + new[keep]
        lasting = keep[where]
        growing = growing[lasting]
        chance = np.concatenate([chance, coded(new[where[lasting]], growing, known[keep] // size)])
        context = table[key]
        longer.append(table)
    bits = -np.log2(np.maximum(chance, np.float32(1e-30)))
    bits[:, :, 0] += np.float32(np.log2(max(256 - len(seen), 1)))  # which of the unseen bytes it is
    return ByteContexts(languages, symbols, longer, bits.transpose(0, 2, 1).reshape(-1, n))


def train(docs: DataFrame, *, sample: int = SAMPLE_DOCS, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> ByteContexts:
    """Learn every non-null language of ``docs`` from about ``sample`` of its documents, drawn by a hash of the id.

    Tasks count the contexts of the whole texts; only the counts reach the driver.
    """
    use_text_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = rows.where("lang is not null and text is not null")
    draw = F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1_000_000)) / 1_000_000
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return learn({})
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, sample / n)])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                grams, n = gram_counts(binaries(batch.column(1).filter(pc.equal(batch.column(0), lang))))
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    drawn = rows.where(draw < F.element_at(shares, F.col("lang"))).select(F.col("lang").cast("string"), F.col("text").cast("binary"))
    found = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    each = {lang: found.filter(pc.equal(found["lang"], lang)) for lang in found["lang"].unique().to_pylist()}
    return learn_counts({lang: (rows["gram"].to_numpy(), rows["n"].to_numpy()) for lang, rows in each.items()})


def identify(spark: SparkSession, model: ByteContexts, text: Column) -> Column:
    """A struct per text: ``lang_pred``, ``score`` (its share against the others) and ``bits_per_byte``.

    Null texts and those without a letter give ``und`` and score 0.
    """
    use_text_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        contexts = shared.value
        for texts in batches:
            raw = [t or b"" for t in texts]
            bits = contexts.code_lengths(raw)
            best = bits.argmin(axis=1)
            least = bits[np.arange(len(raw)), best]
            share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            sizes = np.maximum([len(t) for t in raw], 1)
            yield pd.DataFrame({"lang_pred": np.array(contexts.languages, object)[best], "score": share, "bits_per_byte": least / sizes})
        release_memory()

    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_byte"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), run(text.cast("binary"))).otherwise(nothing)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by checksum of the id, is held out of training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(spark, model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")
