"""Forecasts of later ratings: a tree that sees only what was known at a date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.time import epoch_day
from reelkit.operators import activity as act
from reelkit.operators import features as ft_ops
from reelkit.operators import labels, metrics, trees
from reelkit.session import work_dir
from reelkit.sources import tables


def movie_days(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per movie and UTC day: ``events``, and the sum and number of usable scores."""
    score = F.when(~F.isnan("rating"), F.col("rating")).cast("double")
    log = ratings.select("movie_id", "ts", score.alias("score")).unionByName(tags.select("movie_id", "ts"), allowMissingColumns=True)
    return act.events(log).groupBy("movie_id", epoch_day("ts").alias("day_number")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("score").alias("score_sum"), F.count("score").alias("scores")
    )


def known_at(movies: DataFrame, days: DataFrame, start: date, end: date | None = None) -> DataFrame:
    """Feature table whose labels come from ratings from ``start`` to before ``end``, activity from before ``start``."""
    first = (start - date(1970, 1, 1)).days
    period = days.where(F.col("day_number") >= first)
    if end is not None:
        period = period.where(F.col("day_number") < (end - date(1970, 1, 1)).days)
    means = period.groupBy("movie_id").agg(F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_rating"))
    catalogue = labels.catalogue(movies)
    genres = ft_ops.genre_entries(catalogue).groupBy("movie_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("features")
    )
    earlier = act.daily_stats(days.where(F.col("day_number") < first)).drop("active_days")
    table = labels.label_movies(catalogue, means).join(earlier, "movie_id", "left").join(genres, "movie_id", "left")
    return table.fillna(0, list(ft_ops.RAW_ACTIVITY))


def forecast(spark: SparkSession, data_dir: str, train_from: date, test_from: date) -> DataFrame:
    """Learn from ratings between the two dates, predict labels of ratings from the second on.

    Training features end at ``train_from``, test features at ``test_from``.  Without training
    rows every prediction is 0.  Accuracy, precision and recall are written beside the result.
    """
    folder = work_dir(spark, "forecast")
    movies, ratings, tags = tables.load_dataset(spark, data_dir)
    movie_days(ratings, tags).write.parquet(f"{folder}/movie_days")
    days = spark.read.parquet(f"{folder}/movie_days")
    for name, table in (("train", known_at(movies, days, train_from, test_from)), ("test", known_at(movies, days, test_from))):
        table.write.parquet(f"{folder}/{name}")
    train, test = spark.read.parquet(f"{folder}/train"), spark.read.parquet(f"{folder}/test")
    if train.isEmpty():
        predicted = test.withColumn("prediction", F.lit(0))
    else:
        ft_ops.vocabulary(train).write.parquet(f"{folder}/vocabulary")
        words = spark.read.parquet(f"{folder}/vocabulary")
        model = trees.fit_tree(ft_ops.feature_vectors(train, words, f"{folder}/train_vectors"), trees.TreeParams())
        predicted = model.transform(ft_ops.feature_vectors(test, words, f"{folder}/test_vectors", "mean_rating", "total_interacts"))
    predicted.select(
        "movie_id", "mean_rating", "label", F.col("total_interacts").alias("earlier_events"), F.col("prediction").cast("int")
    ).write.parquet(f"{folder}/predictions")
    result = spark.read.parquet(f"{folder}/predictions")
    metrics.classification_metrics(result).write.parquet(f"{folder}/metrics")
    return result


def future_rating_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the ratings of 2015 to 2019, forecast those from 2020 on."""
    return forecast(spark, data_dir, date(2015, 1, 1), date(2020, 1, 1))
