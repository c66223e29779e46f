"""Activity profiles: how often and how steadily each movie is rated and tagged.

Rating and tag events form one interaction log.  Events are counted per movie and
UTC day, then summarised per movie over its active days (the maximum, mean and
sample variance of daily counts) together with the total.  Two aggregation levels
keep the work balanced: the first groups by ``(movie_id, day)``, so a movie with a
large share of the events is spread over its many days, and the second sees at most
one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.time import day_label, epoch_day


def interaction_log(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """``movie_id, ts, source``: every rating row then every tag row, nothing removed."""
    return ratings.select("movie_id", "ts", F.lit("rating").alias("source")).unionByName(
        tags.select("movie_id", "ts", F.lit("tag").alias("source"))
    )


def events(log: DataFrame) -> DataFrame:
    """Events that can be placed: a movie id and a time."""
    return log.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())


def daily_counts(log: DataFrame) -> DataFrame:
    """``movie_id, day_number, events``: events per movie and UTC day (active days only)."""
    return (
        events(log)
        .groupBy("movie_id", epoch_day("ts").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def daily_interactions(log: DataFrame) -> DataFrame:
    """``movie_id, day, events`` with the day written ``yyyy_MM_dd``."""
    return daily_counts(log).select("movie_id", day_label("day_number", is_day=True).alias("day"), "events")


def daily_stats(daily: DataFrame) -> DataFrame:
    """Per movie over its active days, from :func:`daily_counts`.

    ``active_days, max_day_interacts, mean_day_interacts, var_day_interacts`` (sample
    variance, 0 for a single day) and ``total_interacts``.
    """
    return daily.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.max("events").cast("bigint").alias("max_day_interacts"),
        F.avg("events").alias("mean_day_interacts"),
        F.coalesce(F.var_samp("events"), F.lit(0.0)).alias("var_day_interacts"),
        F.sum("events").cast("bigint").alias("total_interacts"),
    )


def activity_profile(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """``movie_id, active_days, max/mean/var_day_interacts, total_interacts`` per movie with events.

    Pass the pruned tag events when only kept tags should count as activity.
    """
    return daily_stats(daily_counts(interaction_log(ratings, tags)))


def total_interactions(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """``movie_id, total_interacts, ratings, tags``: placeable events per movie and source."""
    return (
        events(interaction_log(ratings, tags))
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("total_interacts"),
            F.count_if(F.col("source") == "rating").alias("ratings"),
            F.count_if(F.col("source") == "tag").alias("tags"),
        )
    )


def tag_day_counts(tag_events: DataFrame) -> DataFrame:
    """``movie_id, day_number, n`` for tag events with a movie id and a time (n = 1 each).

    The fused profile sums ``n``, so pre-aggregated counts can be passed instead.
    """
    placed = tag_events.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
    return placed.select("movie_id", epoch_day("ts").alias("day_number"), F.lit(1).cast("bigint").alias("n"))


def movie_profile(ratings: DataFrame, tag_days: DataFrame) -> DataFrame:
    """Rating summary and activity profile per movie id from one pass over the events.

    ``tag_days`` holds ``movie_id, day_number, n`` tag event counts (see
    :func:`tag_day_counts`).  Returns ``movie_id, rating_sum, ratings, mean_rating,
    active_days, max_day_interacts, mean_day_interacts, var_day_interacts,
    total_interacts``.  ``ratings`` counts usable scores (movie id present, score
    neither null nor NaN); activity counts events with a time.  A rating without a
    time still counts towards the mean.

    Both come from one aggregate keyed by ``(movie_id, day)`` (day null for ratings
    without a time), so the largest table is scanned once for labels and activity.
    """
    usable = F.col("rating").isNotNull() & ~F.isnan("rating")
    r = ratings.where(F.col("movie_id").isNotNull()).select(
        "movie_id",
        epoch_day("ts").alias("day_number"),
        F.lit(1).cast("bigint").alias("n"),
        F.when(usable, F.col("rating")).alias("score"),
    )
    t = tag_days.select("movie_id", "day_number", "n", F.lit(None).cast("double").alias("score"))
    daily = r.unionByName(t).groupBy("movie_id", "day_number").agg(
        F.sum(F.when(F.col("day_number").isNotNull(), F.col("n"))).alias("events"),
        F.sum("score").alias("rating_sum"),
        F.count("score").alias("ratings"),
    )
    active = F.col("day_number").isNotNull()
    events = F.when(active, F.col("events"))
    per_movie = daily.groupBy("movie_id").agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("ratings").cast("bigint").alias("ratings"),
        F.count(events).alias("active_days"),
        F.max(events).cast("bigint").alias("max_day_interacts"),
        F.avg(events).alias("mean_day_interacts"),
        F.var_samp(events).alias("__var"),
        F.coalesce(F.sum(events), F.lit(0)).cast("bigint").alias("total_interacts"),
    )
    return per_movie.select(
        "movie_id",
        "rating_sum",
        "ratings",
        F.when(F.col("ratings") > 0, F.col("rating_sum") / F.col("ratings")).alias("mean_rating"),
        "active_days",
        "max_day_interacts",
        "mean_day_interacts",
        F.when(F.col("active_days") > 0, F.coalesce(F.col("__var"), F.lit(0.0))).alias("var_day_interacts"),
        "total_interacts",
    )
