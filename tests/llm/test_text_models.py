"""Languages and toxicity: held-out accuracy, exact code lengths, odd texts."""

from __future__ import annotations

import os

import numpy as np

from reelkit.llm import languages, toxicity
from tests.conftest import data_root


def test_code_lengths_are_those_of_a_distribution():
    model = languages.learn({"a": [b"abracadabra " * 9, b"xyz"], "b": [b"banana bandana " * 7]})
    for before in (b"", b"a", b"ab", b"bra", b"zzzz", b"ana"):
        after = model.code_lengths([before + bytes([b]) for b in range(255)]) - model.code_lengths([before])
        assert np.allclose(np.exp2(-after).sum(axis=0), 1, atol=0.01)


def plain_bits(samples: dict[str, list[bytes]], lang: str, text: bytes) -> float:
    """Code length by the definition, one byte at a time."""
    counts = {x: {} for x in samples}
    for x, texts in samples.items():
        for t in texts:
            padded = b"\xff" * languages.ORDER + t
            for i in range(languages.ORDER, len(padded)):
                for d in range(languages.ORDER + 1):
                    after = counts[x].setdefault(padded[i - d : i], {})
                    after[padded[i]] = after.get(padded[i], 0) + 1

    def chances(context: bytes) -> dict[int, float]:
        shorter = chances(context[1:]) if context else dict.fromkeys(range(256), 1 / 256)
        lasting = all(sum(sum(c.get(context[k:], {}).values()) for c in counts.values()) >= languages.LEAST_SEEN for k in range(len(context)))
        after = counts[lang].get(context, {})
        if not after or not lasting:
            return shorter
        total = sum(after.values()) + len(after)
        rest = sum(p for b, p in shorter.items() if b not in after)
        return {b: after[b] / total if b in after else len(after) / total * p / rest for b, p in shorter.items()}

    # As context, a byte never seen counts like the start of a text.
    seen = set(b"".join(b"".join(texts) for texts in samples.values()))
    before = b"\xff" * languages.ORDER + bytes(b if b in seen else 255 for b in text)
    return -sum(np.log2(chances(before[i : i + languages.ORDER])[b]) for i, b in enumerate(text))


def test_code_lengths_equal_a_plain_calculation():
    samples = {"a": [b"abracadabra " * 3, b"xyz"], "b": [b"banana bandana", b"", b"nab"]}
    model = languages.learn(samples)
    for text in (b"abra", b"banana x", b"q?z", b"dab nan bra"):
        assert np.allclose(model.code_lengths([text])[0], [plain_bits(samples, x, text) for x in ("a", "b")], rtol=1e-4)


def test_texts_that_open_in_another_language(spark):
    # Made up for the test: every Spanish text starts with two thousand bytes of English.
    english, spanish = "the cat sat on the mat with another hat and thought of this ", "el perro corre por la calle mientras llueve mucho en la ciudad "
    rows = [(i, english * 40, "en") for i in range(20)] + [(100 + i, english * 34 + spanish * 40, "es") for i in range(20)]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(spanish,), (english,)], "text string")
    assert [r[0] for r in asked.select(languages.identify(spark, model, asked["text"])["lang_pred"]).collect()] == ["es", "en"]


def test_held_out_languages(spark):
    folder = os.path.join(data_root(), "sf0.1")
    found = languages.document_languages(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_no_training_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 !?", "x"), (4, "é", "x"), (5, "ab " * 50_000, "x")], "doc_id long, text string, lang string")
    for model in (languages.train(docs), languages.train(docs.limit(0))):
        found = docs.select("doc_id", languages.identify(spark, model, docs["text"]).alias("f")).select("doc_id", "f.*").collect()
        named = {r.doc_id: r.lang_pred for r in found}
        letters = "x" if model.languages else "und"
        assert named == {1: "und", 2: "und", 3: "und", 4: letters, 5: letters}


def test_held_out_toxicity(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.95
    toxic = [r.predicted for r in rows if r.toxic]
    assert np.mean(toxic) > 0.85


def test_toxicity_of_odd_texts_and_one_class(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "é"), (3, "é"), (4, "ab " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None), (4, 0)], "doc_id long, toxic int")
    weights, intercept = toxicity.train(docs, labels)
    scores = [r[0] for r in docs.select(toxicity.toxicity_score(spark, weights, intercept, docs["text"])).collect()]
    assert len(scores) == 5 and all(0 <= s < 0.5 for s in scores)
