"""Headed comma-separated files: reading with inferred or fixed types.

MovieLens-style files carry a header row, quote text that holds commas or quotes,
and double inner quotes.  Empty fields and the usual "not available" spellings are
read as null.  Spark's ``nullValue`` takes a single string, so the other spellings
are mapped after the scan with a plain expression.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.functions.text import null_if_like

def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )


def map_null_like_text(df: DataFrame) -> DataFrame:
    """Turn null-like text in every string column into null."""
    cols = [
        null_if_like(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: T.StructType | str | None = None,
    text: Iterable[str] = (),
    integers: Iterable[str] = (),
    drop: Iterable[str] = (),
    infer_types: bool = True,
    sampling_ratio: float = 1.0,
    multi_line: bool = True,
) -> DataFrame:
    """Read a headed CSV file or folder.

    With ``schema`` the types are fixed.  Otherwise the columns named in ``text`` are text and
    those in ``integers`` 64-bit integers, whatever they hold, and the types of the others are
    inferred from the values when ``infer_types`` is set (inferred 32-bit integers are widened to
    64 bits); ``sampling_ratio`` below 1 infers from a sample instead of a full extra pass.
    Columns in ``drop`` are removed before anything else, so the scan never reads
    them.  Quoted text may hold line breaks, so a file is read by one task and large
    inputs should come as many files; ``multi_line=False`` splits files that have none.
    """
    reader, text, integers, drop = _reader(spark, multi_line), set(text), set(integers), set(drop)
    if schema is None:
        found = reader.option("inferSchema", False).csv(path).schema
        if infer_types and set(found.names) - text - integers - drop:
            found = reader.option("inferSchema", True).option("samplingRatio", sampling_ratio).csv(path).schema
        small = (T.IntegerType, T.ShortType, T.ByteType)

        def kind(f: T.StructField) -> T.DataType:
            if f.name in text:
                return T.StringType()
            return T.LongType() if f.name in integers or isinstance(f.dataType, small) else f.dataType

        schema = T.StructType([T.StructField(f.name, kind(f)) for f in found])
    return map_null_like_text(reader.option("inferSchema", False).schema(schema).csv(path).drop(*drop))


def read_csv_text_columns(spark: SparkSession, path: str, *, multi_line: bool = True) -> DataFrame:
    """Read every column as text, named by the header, for typing by name afterwards."""
    return _reader(spark, multi_line).option("inferSchema", False).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder with doubled inner quotes and nulls as empty fields.

    By default an existing folder is an error, never replaced.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
