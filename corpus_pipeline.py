"""From raw documents to token ids: identify, deduplicate, decontaminate and encode a corpus.

``run(spark, data_dir)`` reads ``documents.parquet`` and ``benchmark.parquet`` and applies
``STAGES`` in order.  Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` whose result
is written to the shared folder and read again by the next, so a lost executor never repeats more
than one stage.  All stages but the last return documents with their original columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.benchmark_leaks import benchmark_leaks
from reelkit.llm.byte_pairs import encode_documents
from reelkit.llm.languages import UNKNOWN, identify, train
from reelkit.llm.near_duplicates import near_duplicates
from reelkit.llm.repeated_passages import remove_repeated_passages, whole_characters
from reelkit.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that some learned language explains.

    Those without a letter go, and so do those that take more bits in their best language's model
    than in plain bytes.
    """
    found = docs.select(F.struct("*").alias("doc"), identify(spark, train(docs), F.col("text")).alias("language"))
    explained = (F.col("language.lang_pred") != UNKNOWN) & (F.col("language.bits_per_byte") < 8)
    return found.where(explained).select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates (five-word shingles, 80 %)."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that an earlier document has; ``n_chars`` follows the text."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("doc")
    found = remove_repeated_passages(docs, also=F.struct(others, F.col("text").isNull().alias("no_text")))
    is_cut = F.col("n_removed") > 0
    text = F.coalesce(whole_characters(F.when(is_cut, F.col("kept"))), F.when(~F.col("also.no_text"), F.col("kept").cast("string")))
    found = found.select("also.doc", is_cut.alias("is_cut"), text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("is_cut"), F.length("text")).otherwise(F.col("doc.n_chars"))}
    found = found.select(*[changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns])
    return found.unionByName(docs.where("doc_id is null"))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, exact or edited."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text, with the bytes that the ids decode to; the ranks lie in TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", one_of_each_group),
    ("passage_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_items),
    ("encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded ones."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
