"""A small hand-made catalogue with known answers (rows invented for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIES = [
    (1, "Alpha, The (1995)", "Action|Sci-Fi"),
    (2, 'Beta "B" (1996)', "Comedy"),
    (3, "Gamma (1997)", "(no genres listed)"),
    (4, "Delta (1998)", "Film-Noir|Action"),
    (5, "Unrated (1999)", "Horror"),
    (6, "Blank (2000)", None),
]

# Item 9 is rated but not in the catalogue.
RATINGS = [
    (1, 1, 5.0, 0),
    (2, 1, 4.0, 86399),
    (3, 1, 4.5, 86400),
    (4, 1, 4.5, 259200),
    (1, 2, 2.0, 10),
    (2, 2, 2.5, 20),
    (1, 3, 3.0, 100),
    (1, 4, 3.5, 100),
    (2, 4, 3.0, 86500),
    (1, 6, 1.0, 5),
    (1, 9, 4.0, 5),
]

TAGS = [
    (1, 1, "sci-fi", 50),
    (2, 1, "Sci Fi", 60),
    (3, 4, "SCI-FI", 100),
    (1, 2, "Oscar (Best Picture)", 86400),
    (2, 5, "Oscar (Best Picture)", 86400),
    (3, 2, None, 30),
    (3, 4, "slow", 172800),
]


def small_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    movies = spark.createDataFrame(MOVIES, "movie_id bigint, title string, genres string")
    ratings = spark.createDataFrame(RATINGS, "user_id bigint, movie_id bigint, rating double, ts bigint")
    tags = spark.createDataFrame(TAGS, "user_id bigint, movie_id bigint, tag string, ts bigint")
    return movies, ratings, tags
