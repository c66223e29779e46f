"""Above-average labels: which catalogue movies are rated above the average movie.

The threshold is the unweighted mean of per-movie mean ratings over every rated
movie id, catalogued or not, so each movie weighs the same whatever its number of
ratings.  A movie is labelled 1 when its mean is strictly above the threshold; a
tie gives 0.  The threshold is fitted on all movies before any split, so it sees
the test rows too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a movie id and a score that is neither null nor NaN.

    Out-of-range scores, re-ratings and repeated rows are kept as they are.
    """
    return ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating"))


def movie_mean_rating(ratings: DataFrame) -> DataFrame:
    """``movie_id, mean_rating, ratings`` for every movie id with usable ratings.

    The aggregate is split into a partial (map-side) and a final step, so a movie
    holding a large share of all ratings costs one small partial row per task.
    """
    return (
        usable_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("mean_rating"), F.count("rating").alias("ratings"))
    )


def global_mean_of_means(means: DataFrame) -> DataFrame:
    """One row: ``threshold`` (mean of ``mean_rating``) and the number of ``movies``."""
    return means.agg(F.avg("mean_rating").alias("threshold"), F.count(F.lit(1)).alias("movies"))


def catalogue(movies: DataFrame) -> DataFrame:
    """One row per movie id; catalogue rows with the same id are identical copies.

    A plain ``distinct`` (hash aggregate on all columns) removes the copies without
    the sort that keeping the first row per id would need.
    """
    return movies.where(F.col("movie_id").isNotNull()).distinct()


# Means this close count as equal: the order of summation moves them by less.
TIE = 1e-9


def above_threshold(value: str = "mean_rating", threshold: str = "threshold"):
    return F.when(F.col(value) > F.col(threshold) + TIE, F.lit(1)).otherwise(F.lit(0))


def labelled_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movie_id, title, genres, mean_rating, label, threshold`` per rated catalogue movie.

    The threshold is a scalar subquery over the per-movie means, evaluated once;
    the join of the catalogue with those means is keyed by ``movie_id``.
    """
    means = movie_mean_rating(ratings)
    threshold = global_mean_of_means(means).select("threshold").scalar()
    return (
        catalogue(movies)
        .join(means.select("movie_id", "mean_rating"), "movie_id")
        .withColumn("threshold", threshold)
        .select(
            "movie_id",
            "title",
            "genres",
            "mean_rating",
            above_threshold().alias("label"),
            "threshold",
        )
    )


def label_movies(catalogue_rows: DataFrame, means: DataFrame) -> DataFrame:
    """Label catalogue movies from per-movie ``mean_rating`` values (null mean = unrated).

    The threshold is the mean of every non-null ``mean_rating`` in ``means``,
    catalogued or not, evaluated once as a scalar subquery.
    """
    rated = means.where(F.col("mean_rating").isNotNull())
    threshold = rated.agg(F.avg("mean_rating")).scalar()
    return (
        catalogue_rows.hint("merge")  # titles take far more memory as rows than their files suggest
        .join(rated.select("movie_id", "mean_rating"), "movie_id")
        .withColumn("threshold", threshold)
        .select("movie_id", "title", "genres", "mean_rating", above_threshold().alias("label"), "threshold")
    )
