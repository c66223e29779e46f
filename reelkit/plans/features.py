"""Jobs that build, write and reshape the feature table in its six option settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.operators import features as ft_ops
from reelkit.operators.features import FeatureOptions
from reelkit.session import work_dir
from reelkit.sources import tables


def build_feature_table(spark: SparkSession, data_dir: str, options: FeatureOptions) -> DataFrame:
    """The feature table for ``options`` as a lazy plan (not written)."""
    movies, ratings, tags = tables.load_dataset(spark, data_dir)
    return ft_ops.feature_table(movies, ratings, tags, options)


def write_feature_table(df: DataFrame, path: str) -> DataFrame:
    """Write a feature table as Parquet to a new ``path`` and return it read back (lineage cut)."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_feature_table(spark: SparkSession, data_dir: str, options: FeatureOptions, out_path: str | None = None):
    """Build the table for ``options``, write it to ``out_path`` (default: a new work folder)."""
    path = out_path or f"{work_dir(spark, 'feature_table')}/table"
    return write_feature_table(build_feature_table(spark, data_dir, options), path)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default options: no tag features, raw activity."""
    return materialize_feature_table(spark, data_dir, FeatureOptions())


def feature_table_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity binned: total events in quantile bins, daily maximum in uniform bins."""
    return materialize_feature_table(spark, data_dir, FeatureOptions(bin_activity=True))


def feature_table_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted tokens of the top ten tags; only their events count as activity."""
    return materialize_feature_table(spark, data_dir, FeatureOptions(with_tags=True))


def feature_table_tag_counts_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted top-ten tag tokens and binned activity."""
    return materialize_feature_table(spark, data_dir, FeatureOptions(with_tags=True, bin_activity=True))


def feature_table_tag_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten tag tokens hashed into 1024 signed, L1-scaled buckets."""
    return materialize_feature_table(spark, data_dir, FeatureOptions(with_tags=True, hash_tags=True))


def feature_table_tag_hashes_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed top-ten tag tokens and binned activity."""
    return materialize_feature_table(
        spark, data_dir, FeatureOptions(with_tags=True, hash_tags=True, bin_activity=True)
    )


def feature_table_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One column per genre token and tag term, as a wide table (counted tags)."""
    ft = build_feature_table(spark, data_dir, FeatureOptions(with_tags=True))
    return ft_ops.wide_feature_table(ft, ft_ops.feature_names(ft))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of the default feature table in long form, non-zero values only."""
    return ft_ops.feature_matrix(materialize_feature_table(spark, data_dir, FeatureOptions()))
