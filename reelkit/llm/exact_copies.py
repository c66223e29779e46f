"""Exact duplicates: documents of one 128-bit digest are grouped and their bytes compared.

One shuffle carries each distinct text once, as copies collapse before it; grouping by digest and
text compares the bytes, so texts that merely share a digest stay apart.  Documents then find their
group by digests alone.  Groups with more than a thousandth of all documents, of which there are
fewer than a thousand, are broadcast, so that no task gathers the copies of one text.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.session import work_dir

#: Groups holding more than this share of all documents are joined without a shuffle.
LARGE_GROUP = 0.001

#: The same result in SQL: the largest id of equal texts stays.
EXACT_COPIES_SQL = """
WITH own AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       coalesce(doc_id = max(doc_id) OVER same, false) AS kept,
       sha256(content) AS text_sha256
FROM own
WINDOW same AS (PARTITION BY content)
"""


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def content_digest(text: Column) -> Column:
    """128 bits that name a text."""
    return F.unhex(F.md5(text))


def exact_copies(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = content_digest
) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z; the largest id of a group stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row.  Null texts count as
    empty.  Rows that repeat an id and its text all count and all stay or go together; rows
    without an id count too but never stay.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "exact_copies")
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("content"))
    own = own.select("doc_id", "content", digest(F.col("content")).alias("digest"))
    strong = F.unhex(F.sha2("content", 256)).alias("sha")

    own.select("doc_id", "digest", strong).write.parquet(f"{folder}/documents")
    same = own.groupBy("digest", "content").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    same.select("digest", strong, "keep_id", "group_size").write.parquet(f"{folder}/groups")

    named, groups = spark.read.parquet(f"{folder}/documents"), spark.read.parquet(f"{folder}/groups")
    key = ["digest", "sha"]
    is_large = F.col("group_size") > LARGE_GROUP * named.agg(F.count(F.lit(1))).scalar()
    large = F.broadcast(groups.where(is_large))
    rest = named.join(large.select(*key), key, "left_anti").join(groups.where(~is_large), key)
    return named.join(large, key).unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
