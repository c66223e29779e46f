"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes ratios.

A text's features are the distinct byte n-grams it holds, hashed to ``BUCKETS``.  Each counts as its
log ratio of frequency among toxic and other texts, and a logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.groups import binaries, use_text_batches
from reelkit.llm.rolling import batches_of_texts, powers, prefix_hashes
from reelkit.session import ensure_checkpoint_dir

GRAMS = (4, 6)
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: Labelled documents to learn from, at most about so many; features that the regression weighs.
SAMPLE_DOCS, FEATURES = 12_000, 1500
REGULARISED = 1e-3
#: Features whose frequencies differ by fewer standard errors say nothing about toxicity.
LEAST_SPREAD = 4
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _features(texts: list[bytes], wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct feature buckets of each text, only those flagged in ``wanted`` if given."""
    for a, b in batches_of_texts(texts):
        part = [b" " + t.translate(_LOWER) + b" " for t in texts[a:b]]
        ends = np.cumsum([len(t) for t in part])
        prefix = prefix_hashes(np.frombuffer(b"".join(part), np.uint8))
        places, buckets = [], []
        for n in GRAMS:
            hashes = prefix[n:] - prefix[:-n]
            hashes *= powers(len(prefix))[1][: len(hashes)]
            hashes >>= np.uint64(64 - BUCKET_BITS)
            bucket = hashes.astype(np.int64)
            at = np.arange(len(bucket)) if wanted is None else np.flatnonzero(wanted[bucket])
            inside = at + n <= ends[np.searchsorted(ends, at, side="right")]
            places.append(at[inside])
            buckets.append(bucket[at[inside]])
        place, bucket = np.concatenate(places), np.concatenate(buckets)
        keys = np.unique(np.searchsorted(ends, place, side="right") * BUCKETS + bucket)
        cuts = np.searchsorted(keys, np.arange(b - a + 1) * BUCKETS)
        for x, y in zip(cuts[:-1], cuts[1:]):
            yield keys[x:y] & (BUCKETS - 1)


def _frequencies(rows: DataFrame) -> np.ndarray:
    """How many texts of label 0 and 1 hold each feature."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for label, found in zip(batch.column(0).to_pylist(), _features(binaries(batch.column(1)))):
                counts[label, found] += 1
        held = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (held, counts[0, held], counts[1, held])], ["feature", "clean", "toxic"])

    sums = rows.select("label", "text").mapInArrow(run, "feature long, clean long, toxic long")
    sums = sums.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 4")
    found = sums.toPandas()
    out = np.zeros((2, BUCKETS))
    out[:, found["feature"].to_numpy(np.int64)] = found[["clean", "toxic"]].to_numpy().T
    return out


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[np.ndarray, float]:
    """Weights per feature and the intercept, from a bounded sample of the labelled documents.

    Labels other than 0 and 1 and null texts are ignored.  With one class only, or none, all
    weights are zero and the intercept states the share of label 1.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    use_text_batches(spark)
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    share = SAMPLE_DOCS / max(labels.count(), 1)
    drawn = labels.where(F.pmod(F.xxhash64("id", F.lit("toxicity sample")), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(drawn), "id").checkpoint()  # about SAMPLE_DOCS ids at most
    sizes = dict(sample.groupBy("label").agg(F.count("*")).collect())
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return np.zeros(BUCKETS, np.float32), float(np.log((toxic + 0.5) / (clean + 0.5)))
    counts = _frequencies(sample)
    p, q = (counts[1] + 1) / (toxic + 2), (counts[0] + 1) / (clean + 2)
    ratio = np.log(p / q)
    spread = (p - q) / np.sqrt(p * (1 - p) / toxic + q * (1 - q) / clean)
    chosen = np.argsort(-np.abs(spread), kind="stable")[:FEATURES]
    chosen = chosen[counts[:, chosen].any(axis=0) & (np.abs(spread[chosen]) >= LEAST_SPREAD)]
    if not len(chosen):
        return np.zeros(BUCKETS, np.float32), float(np.log((toxic + 0.5) / (clean + 0.5)))
    wanted = np.zeros(BUCKETS, bool)
    wanted[chosen] = True
    column = np.zeros(BUCKETS, np.int64)
    column[chosen] = np.arange(len(chosen))

    @F.pandas_udf("array<double>")
    def scaled(raw: pd.Series) -> pd.Series:
        rows = np.zeros((len(raw), len(chosen)))
        for row, found in zip(rows, _features(list(raw), wanted)):
            row[column[found]] = ratio[found]
        return pd.Series(list(rows))

    balance = F.when(F.col("label") == 1, (clean + toxic) / (2 * toxic)).otherwise((clean + toxic) / (2 * clean))
    vectors = sample.select("label", balance.alias("weight"), array_to_vector(scaled("text")).alias("features"))
    fitted = LogisticRegression(labelCol="label", weightCol="weight", regParam=REGULARISED, maxIter=60, standardization=False).fit(vectors.checkpoint())
    weights = np.zeros(BUCKETS, np.float32)
    weights[chosen] = fitted.coefficients.toArray() * ratio[chosen]
    return weights, float(fitted.intercept)


def toxicity_score(spark: SparkSession, weights: np.ndarray, intercept: float, text: Column) -> Column:
    """Probability of label 1 for each whole text; null scores like an empty text."""
    use_text_batches(spark)
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        own = shared.value
        sums = np.array([own[found].sum(dtype=np.float64) for found in _features([t or b"" for t in texts], own != 0)])
        return pd.Series(1 / (1 + np.exp(-np.clip(sums + intercept, -500, 500))))

    return run(text.cast("binary"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth, by checksum of the id, is held out of training."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    weights, intercept = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, weights, intercept, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
