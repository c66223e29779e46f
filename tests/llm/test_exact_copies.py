"""Groups of equal texts against SQL, and texts that share a digest."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from reelkit.llm.exact_copies import EXACT_COPIES_SQL, document_copies, exact_copies

#: Made up for the test: case of other letters counts, blanks count, copies repeat, ids are missing or repeat.
ODD = [(1, None), (2, ""), (3, "ab C"), (4, "AB c"), (5, "ab c "), (6, "É"), (7, "é"), (8, "é"), (9, "ab c"), (9, "ab c"), (None, "ab c"), (None, "alone"), (10, "Kelvin K"), (11, "kelvin k"), (12, "x" * 200_000 + "é"), (13, "X" * 200_000 + "é"), (-5, "é")]


def expected(table) -> list:
    con = duckdb.connect()
    con.register("documents", table)
    return sorted(con.execute(EXACT_COPIES_SQL).fetchall(), key=str)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_documents_equal_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    assert sorted(map(tuple, document_copies(spark, folder).collect()), key=str) == expected(docs.toArrow())


@pytest.mark.parametrize("digest", [None, F.length, lambda text: F.lit(0)])
def test_bytes_decide_whatever_the_digest(spark, digest):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    extra = docs.withColumn("content", F.lit(1)).withColumn("digest", F.lit("x")).withColumn("keep_id", F.lit(0))
    found = exact_copies(extra, **({"digest": digest} if digest else {}))
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs.toArrow())


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
