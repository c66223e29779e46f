"""Jobs over the interaction log: event counts, daily profiles and their bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import activity as act
from reelkit.operators import binning
from reelkit.operators.features import FeatureOptions, feature_table
from reelkit.sources import tables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.interaction_log(tables.ratings(spark, data_dir), tables.tags(spark, data_dir))


def interaction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rating rows and all tag rows as one log of (movie_id, ts, source)."""
    return _log(spark, data_dir)


def total_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeable events per movie id, split by source."""
    return act.total_interactions(tables.ratings(spark, data_dir), tables.tags(spark, data_dir))


def daily_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per movie and UTC day."""
    return act.daily_interactions(_log(spark, data_dir))


def daily_interaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie over its active days: count, maximum, mean and sample variance."""
    return act.daily_stats(act.daily_counts(_log(spark, data_dir))).select(
        "movie_id", "active_days", "max_day_interacts", "mean_day_interacts", "var_day_interacts"
    )


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw activity profile per movie with events."""
    return act.activity_profile(tables.ratings(spark, data_dir), tables.tags(spark, data_dir)).select(
        "movie_id", "max_day_interacts", "mean_day_interacts", "var_day_interacts", "total_interacts"
    )


def activity_features_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events in up to 10 quantile bins and the daily maximum in 3 uniform bins."""
    profile = act.activity_profile(tables.ratings(spark, data_dir), tables.tags(spark, data_dir))
    binned = binning.quantile_bins(profile, "total_interacts", "total_bin", 10)
    binned = binning.uniform_bins(binned, {"max_day_interacts": "max_bin"}, 3)
    return binned.select("movie_id", "max_bin", "total_bin")


def daily_max_uniform_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three equal-width bins of the daily maximum, mean and variance of each movie."""
    profile = act.activity_profile(tables.ratings(spark, data_dir), tables.tags(spark, data_dir))
    binned = binning.uniform_bins(
        profile,
        {"max_day_interacts": "max_bin", "mean_day_interacts": "mean_bin", "var_day_interacts": "var_bin"},
        3,
    )
    return binned.select("movie_id", "max_bin", "mean_bin", "var_bin")


def total_interaction_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantile edges of total events per movie, and each movie's bin."""
    totals = act.total_interactions(tables.ratings(spark, data_dir), tables.tags(spark, data_dir))
    binned = binning.quantile_bins(totals, "total_interacts", "bin", 10, keep_edges=True)
    return binned.select("movie_id", "total_interacts", "bin", "edges")


def approx_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile bins of total events from approximate percentile edges, for very many movies."""
    totals = act.total_interactions(tables.ratings(spark, data_dir), tables.tags(spark, data_dir))
    binned = binning.quantile_bins(totals, "total_interacts", "bin", 10, approximate=True, keep_edges=True)
    return binned.select("movie_id", "total_interacts", "bin", "edges")


def activity_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean activity profile of labelled movies per label."""
    movies, ratings, tags = tables.load_dataset(spark, data_dir)
    ft = feature_table(movies, ratings, tags, FeatureOptions())
    return ft.groupBy("label").agg(
        F.count(F.lit(1)).alias("movies"),
        F.avg("total_interacts").alias("mean_total_interacts"),
        F.avg("max_day_interacts").alias("mean_max_day_interacts"),
        F.avg("mean_day_interacts").alias("mean_mean_day_interacts"),
        F.avg("var_day_interacts").alias("mean_var_day_interacts"),
    )
