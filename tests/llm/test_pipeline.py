"""The corpus pipeline: each stage's decisions take effect on what the one before kept."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_planted_cases(spark, tmp_path):
    # Made-up texts: unique prose, an edited copy, a shared passage, a benchmark item, junk and odd rows.
    rng = random.Random(8)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))

    item, passage = prose(30), prose(60)
    texts = {i: prose(rng.randrange(30, 200)) for i in range(60)}
    texts |= {100: texts[0] + " end", 101: f"{prose(80)}\n{passage}", 102: f"{passage}é\n{prose(70)}", 103: f"{prose(40)} {item} {prose(40)}"}
    texts |= {104: "1234 !!", 105: None, 106: "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(90))}
    rows = [(i, t, None if i > 90 else "xx", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after = after.checkpoint()
        before = {r.doc_id: r.text for r in docs.collect()}
        now = {r.doc_id: r.text for r in after.collect()}
        gone.append((set(before) - set(now), {i for i in now if now[i] != before[i]}))
        docs = after
    assert gone == [({104, 105, 106}, set()), ({100}, set()), (set(), {102}), ({103}, set())]
    encoded = {r.doc_id: bytes(r.decoded).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert encoded == {r.doc_id: r.text for r in docs.collect()}
    assert passage not in encoded[102] and "é" in encoded[102]


def test_stages_take_empty_tables_and_clashing_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for column in ("left", "doc", "language", "kept", "id"):
        docs = docs.withColumn(column, F.lit(1))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns and after.count() == 0
