"""Encoding equals the tokenizer library's and decodes to the same bytes."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from reelkit.llm.byte_pairs import SPLIT, encode_documents, read_ranks

#: Made up for the test: contractions, digits, other scripts, white space, controls, long runs.
ODD = [None, "", " ", "\n\n  a", "it's WE'LL 12345 ½", "naïve 日本語 🙂🙂 ▁x ▁▁", "\x00\x01 　", "a" * 5000, "ab" * 3000, " \t\r\n" * 50, "<unk> <s>", "word " * 20_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_ids_equal_the_library(spark, sf0001, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    odd = spark.createDataFrame(list(enumerate(ODD, 10**6)), "doc_id long, text string")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").unionByName(odd)
    texts = dict(docs.collect())
    for r in encode_documents(docs, path).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text), text[:50]
        assert r.n_tokens * 4 == len(r.token_ids)
        assert hashlib.sha256(r.decoded).digest() == hashlib.sha256(text.encode()).digest()


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
