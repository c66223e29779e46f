"""Batch upserts of new ratings into a stored per-movie statistics table.

The table lives in versioned folders ``<root>/version=<n>``; ``<root>/applied`` lists
which batch produced which version.  Merging a batch aggregates its usable ratings
per movie, full-outer-joins them with the current version on ``movie_id`` (new movies
inserted, known ones updated) and writes the next version, then records the batch.
A batch already recorded changes nothing, and a version folder written before a
failure but never recorded is simply rewritten, so a retried run is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reelkit.operators import labels as lb
from reelkit.sources.tables import is_missing_path

APPLIED_SCHEMA = "batch int, version int"
STATS_SCHEMA = "movie_id bigint, ratings bigint, rating_sum double, last_batch int"


def applied_batches(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(APPLIED_SCHEMA).json(f"{root}/applied")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], APPLIED_SCHEMA)


def _current_version(spark: SparkSession, root: str) -> int | None:
    return applied_batches(spark, root).agg(F.max("version")).first()[0]


def current_stats(spark: SparkSession, root: str) -> DataFrame:
    """The latest recorded statistics table (empty before the first batch)."""
    version = _current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], STATS_SCHEMA)
    return spark.read.parquet(f"{root}/version={version}")


def merge_rating_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> bool:
    """Merge one batch of ratings; returns False when the batch was applied before."""
    applied = applied_batches(spark, root)
    if applied.where(F.col("batch") == batch_id).limit(1).count():
        return False
    version = _current_version(spark, root)
    current = current_stats(spark, root)
    new = lb.usable_ratings(batch).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    merged = current.join(new, "movie_id", "full").select(
        "movie_id",
        (F.coalesce("ratings", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("ratings"),
        (F.coalesce("rating_sum", F.lit(0.0)) + F.coalesce("s", F.lit(0.0))).alias("rating_sum"),
        F.when(F.col("n").isNotNull(), F.greatest(F.coalesce("last_batch", F.lit(batch_id)), F.lit(batch_id)))
        .otherwise(F.col("last_batch"))
        .cast("int")
        .alias("last_batch"),
    )
    next_version = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(f"{root}/version={next_version}")
    spark.createDataFrame([(batch_id, next_version)], APPLIED_SCHEMA).write.mode("append").json(f"{root}/applied")
    return True


def rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """``movie_id, ratings, rating_sum, mean_rating, last_batch`` of the latest version."""
    stats = current_stats(spark, root)
    return stats.select(
        "movie_id", "ratings", "rating_sum", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"), "last_batch"
    )
