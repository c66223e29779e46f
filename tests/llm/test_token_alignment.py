"""Alignments against byte offsets compared pair by pair, with the original tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import sentencepiece
import tokenizers

from reelkit.llm.token_alignment import Aligner, document_alignments

#: Made up for the test: nothing, white space, other scripts, a character that the model reads as a space, special tokens.
ODD = [None, "", " ", "a  b", "\n\n x", "naïve 日本語です 🙂🙂", "a▁b", "<|endoftext|> <s> <0x41>", "it's " * 3000, "ab" * 400, "\x00 é"]


def expected(texts: list) -> list[tuple]:
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum and the digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    rows, documents = [], Counter()
    for text in texts:
        source = " " + (text or "")
        encoded = first.encode(source, add_special_tokens=False)
        a = encoded.ids
        a_bytes = [bytes(BYTE[c] for c in token) for token in encoded.tokens]
        b = second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != source.encode() or b"".join(b_bytes) != source.encode():
            rows.append((0, 0, 0, [], ""))
            continue
        ends = [list(accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
        shared = sorted(set(ends[0]) & set(ends[1]))
        groups, links, i, j = [], [], 0, 0
        for end in shared:
            x, y = i, j
            while i < len(a) and ends[0][i] <= end:
                i += 1
            while j < len(b) and ends[1][j] <= end:
                j += 1
            groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:j])))
            for p in range(x, i):
                for q in range(y, j):
                    if ends[0][p] - len(a_bytes[p]) < ends[1][q] and ends[1][q] - len(b_bytes[q]) < ends[0][p]:
                        links.append((a[p], b[q]))
        documents.update(set(links))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return [(na, nb, g, len(l), sum(documents[x] == most[x[0]] for x in l), sum(documents[x] for x in l), d) for na, nb, g, l, d in rows]


_LATIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE = {chr(b): b for b in _LATIN} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_LATIN)))}


def test_documents_equal_plain_alignment(spark, sf0001, tmp_path):
    odd = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(ODD)] + [(10**6, "again"), (None, "no id")], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").unionByName(odd)
    docs.withColumn("links", docs["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = docs.collect()
    plain = sorted(((r.doc_id, *e) for r, e in zip(rows, expected([r.text for r in rows]))), key=str)
    for known in (1 << 20, 50):
        assert sorted(map(tuple, document_alignments(spark, str(tmp_path), known=known).collect()), key=str) == plain


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignments(spark, str(tmp_path)).collect() == []


def test_aligning_costs_little_beside_encoding():
    folder, rng = Path(os.environ["TOKENIZER_DIR"]), random.Random(3)
    files = [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligner = Aligner(*files)
    # Made up for the test: words that hardly ever come twice.
    texts = [" ".join("".join(rng.choices("aeionrstl", k=8)) for _ in range(2000)) for _ in range(40)]
    began = time.process_time()
    for text in texts:
        aligner.a.encode_ordinary(text), aligner.b.encode(text)
    encoded = time.process_time()
    for text in texts:
        aligner.align(text)
    assert time.process_time() - encoded < 3 * (encoded - began)
