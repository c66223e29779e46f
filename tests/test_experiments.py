"""Resumed experiments, comparisons of feature settings, and forecasts from a date."""

from __future__ import annotations

from datetime import date

from reelkit.plans import forecast

DAY = 86_400


def test_features_end_where_labels_begin(spark):
    # Ratings made up for the test: days after 1970-01-01, one without a time.
    movies = spark.createDataFrame([(1, "a", "Drama"), (2, "b", "War")], "movie_id long, title string, genres string")
    ratings = [(1, 1, 5.0, 0), (1, 1, 1.0, 10 * DAY), (2, 2, 4.0, 10 * DAY), (3, 2, 5.0, 20 * DAY), (3, 1, 5.0, None)]
    ratings = spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, ts long")
    tags = spark.createDataFrame([(1, 1, "x", 10 * DAY - 1)], "user_id long, movie_id long, tag string, ts long")
    days = forecast.movie_days(ratings, tags)
    table = {r["movie_id"]: r for r in forecast.known_at(movies, days, date(1970, 1, 11), date(1970, 1, 21)).collect()}
    assert {m: (r["mean_rating"], r["label"], r["total_interacts"]) for m, r in table.items()} == {1: (1.0, 0, 2), 2: (4.0, 1, 0)}
    later = forecast.known_at(movies, days, date(1970, 1, 21)).collect()
    assert [(r["movie_id"], r["mean_rating"], r["label"], r["total_interacts"]) for r in later] == [(2, 5.0, 0, 1)]
