"""Genre encoding: normalised genre text, its tokens, and token counts per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkit.functions.text import normalize_category, tokens

GENRE_PREFIX = "genre_"


def normalized_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genres_normalized`` for each row of ``movies``."""
    return movies.select("movie_id", normalize_category(F.col("genres")).alias("genres_normalized"))


def genre_tokens(movies: DataFrame) -> DataFrame:
    """``movie_id, tokens``: the tokens of the normalised genres, in order, repeats kept."""
    return movies.select("movie_id", tokens(normalize_category(F.col("genres"))).alias("tokens"))


def genre_counts(movies: DataFrame) -> DataFrame:
    """``movie_id, token, n``: genre token occurrences per movie (counts, not flags)."""
    return (
        genre_tokens(movies)
        .select("movie_id", F.explode("tokens").alias("token"))
        .groupBy("movie_id", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def has_token(genres_col, token: str):
    """True when the normalised genres hold ``token``."""
    return F.array_contains(tokens(normalize_category(genres_col)), F.lit(token))
