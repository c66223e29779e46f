"""Typed ingest of the catalogue, rating and tag files with a quarantine.

Each file is read with every column as text and matched by its header names, not
by position.  Values are then typed by name with ``try_cast``: a row whose movie id
(or, for events, user id) is missing or not an integer cannot be placed and goes to
a quarantine folder together with its file name; every other row is written, repeats
included, to a typed Parquet table.  Null-like text and NaN scores become null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.text import is_null_like, null_if_like
from reelkit.sources.csv import read_csv_text_columns
from reelkit.sources.tables import table_path


@dataclass(frozen=True)
class FileSpec:
    file: str
    table: str
    # (header name, output name, Spark type) in output order
    columns: tuple[tuple[str, str, str], ...]
    # output names that must hold an integer for the row to be usable
    required: tuple[str, ...]


MOVIELENS_FILES = (
    FileSpec(
        "movies.csv",
        "movies",
        (("movieId", "movie_id", "bigint"), ("title", "title", "string"), ("genres", "genres", "string")),
        ("movie_id",),
    ),
    FileSpec(
        "ratings.csv",
        "ratings",
        (
            ("userId", "user_id", "bigint"),
            ("movieId", "movie_id", "bigint"),
            ("rating", "rating", "double"),
            ("timestamp", "ts", "bigint"),
        ),
        ("user_id", "movie_id"),
    ),
    FileSpec(
        "tags.csv",
        "tags",
        (
            ("userId", "user_id", "bigint"),
            ("movieId", "movie_id", "bigint"),
            ("tag", "tag", "string"),
            ("timestamp", "ts", "bigint"),
        ),
        ("user_id", "movie_id"),
    ),
)


def _integer_text(c):
    """True when the trimmed text is an optionally signed run of digits."""
    return F.trim(c).rlike(r"^[+-]?[0-9]+$")


def type_by_header(raw: DataFrame, spec: FileSpec) -> DataFrame:
    """Typed columns by header name, plus ``_usable`` marking rows with valid ids."""
    missing = [header for header, _, _ in spec.columns if header not in raw.columns]
    if missing:
        raise ValueError(f"{spec.file} has no column {', '.join(missing)}")
    cols, checks = [], []
    for header, name, dtype in spec.columns:
        text = F.col(f"`{header}`")
        if dtype == "string":
            cols.append(null_if_like(text).alias(name))
            continue
        clean = F.when(~is_null_like(text), F.trim(text))
        typed = clean.try_cast(dtype)
        if dtype == "double":
            typed = F.when(~F.isnan(typed), typed)
        cols.append(typed.alias(name))
        if name in spec.required:
            checks.append(clean.isNotNull() & _integer_text(clean) & typed.isNotNull())
    usable = checks[0]
    for check in checks[1:]:
        usable = usable & check
    return raw.select(*cols, usable.alias("_usable"))


def ingest_file(spark: SparkSession, source_dir: str, out_dir: str, spec: FileSpec) -> dict:
    """Type one file, write its usable rows and its quarantine, and count all three."""
    source = f"{source_dir.rstrip('/')}/{spec.file}"
    raw = read_csv_text_columns(spark, source)
    if set(raw.columns) <= {header for header, _, dtype in spec.columns if dtype != "string"}:
        # Only text holds line breaks; a file of numbers alone is split over many tasks.
        raw = read_csv_text_columns(spark, source, multi_line=False)
    # Both writes read the rows of one parse.
    typed = type_by_header(raw, spec).persist(StorageLevel.MEMORY_AND_DISK)
    path = table_path(f"{out_dir}/tables", spec.table)
    quarantine_path = f"{out_dir}/quarantine/{spec.table}"
    parsed = Observation()
    try:
        typed.observe(parsed, F.count(F.lit(1)).alias("rows")).filter("_usable").drop("_usable").write.parquet(path)
        typed.filter("not _usable").drop("_usable").withColumn("file", F.lit(spec.file)).write.parquet(quarantine_path)
    finally:
        typed.unpersist()
    return {
        "file": spec.file,
        "rows_read": parsed.get["rows"],
        "rows_written": spark.read.parquet(path).count(),
        "rows_quarantined": spark.read.parquet(quarantine_path).count(),
    }


INGEST_REPORT_SCHEMA = "file string, rows_read bigint, rows_written bigint, rows_quarantined bigint"


def ingest_catalogue(spark: SparkSession, source_dir: str, out_dir: str, files=MOVIELENS_FILES) -> DataFrame:
    """Ingest every file; one row per file with rows read, written and quarantined.

    ``rows_read`` counts the rows as they are parsed, which happens once; the written and
    quarantined counts are read back from what was committed, so the report checks
    the law ``rows_read = rows_written + rows_quarantined`` against the output.
    Typed tables land in ``<out_dir>/tables``, a data folder for every job; rejects in
    ``<out_dir>/quarantine/<name>``.
    """
    report = []
    for spec in files:
        info = ingest_file(spark, source_dir, out_dir, spec)
        report.append((info["file"], info["rows_read"], info["rows_written"], info["rows_quarantined"]))
    return spark.createDataFrame(report, INGEST_REPORT_SCHEMA)
