"""Readers for the catalogue, event and run-log tables stored as Parquet.

A data folder holds one Parquet table per name (``movies.parquet``, ``ratings.parquet``,
``tags.parquet``, ``run_summaries.parquet``).  Each reader selects the named columns
only, so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

MOVIES_COLUMNS = ("movie_id", "title", "genres")
RATINGS_COLUMNS = ("user_id", "movie_id", "rating", "ts")
TAGS_COLUMNS = ("user_id", "movie_id", "tag", "ts")
RUN_LOG_COLUMNS = (
    "experiment_id",
    "run",
    "params",
    "best_model_index",
    "validation_acc",
    "validation_recall",
    "validation_precision",
    "train_acc",
    "train_recall",
    "train_precision",
    "test_acc",
    "test_recall",
    "test_precision",
    "feature_importance",
)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies", MOVIES_COLUMNS)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings", RATINGS_COLUMNS)


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tags", TAGS_COLUMNS)


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_summaries", RUN_LOG_COLUMNS)


def load_dataset(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs of the feature build: movies, ratings and tags."""
    return movies(spark, data_dir), ratings(spark, data_dir), tags(spark, data_dir)
