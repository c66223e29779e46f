"""Jobs over the catalogue and its ratings: means, the threshold, labels, genres, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.functions.text import is_null_like, normalize_category, tokens
from reelkit.operators import genres as gn
from reelkit.operators import labels as lb
from reelkit.operators import tags as tg
from reelkit.session import ensure_checkpoint_dir
from reelkit.sources import tables


def movie_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usable rating and rating count per rated movie id, catalogued or not."""
    return lb.movie_mean_rating(tables.ratings(spark, data_dir))


def global_mean_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelling threshold: the mean over movies of their mean rating."""
    return lb.global_mean_of_means(lb.movie_mean_rating(tables.ratings(spark, data_dir)))


def labelled_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated catalogue movie with its mean rating and above-average label."""
    return lb.labelled_movies(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def uncatalogued_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids rated or tagged but absent from the catalogue, with their event counts.

    They still weigh in the labelling threshold, so they are worth watching.
    """
    movies, ratings, tags = tables.load_dataset(spark, data_dir)
    usable = F.col("rating").isNotNull() & ~F.isnan("rating")
    r = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(F.when(usable, F.col("rating"))).alias("mean_rating")
    )
    t = tags.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("tags"))
    known = movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()
    return (
        r.join(t, "movie_id", "full")
        .join(known, "movie_id", "left_anti")
        .select(
            "movie_id",
            F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
            F.coalesce("tags", F.lit(0)).cast("bigint").alias("tags"),
            "mean_rating",
        )
    )


def normalized_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised genre text per distinct catalogue movie."""
    return gn.normalized_genres(lb.catalogue(tables.movies(spark, data_dir)))


def movie_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre word tokens per distinct catalogue movie, in order, repeats kept."""
    return gn.genre_tokens(lb.catalogue(tables.movies(spark, data_dir)))


def genre_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre token counts per labelled movie with the token's index in the labelled vocabulary."""
    labelled = lb.labelled_movies(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
    ensure_checkpoint_dir(spark)
    counts = gn.genre_counts(labelled).checkpoint()  # read for the vocabulary and for the result
    return tg.with_feature_index(counts).select("movie_id", "token", "n", "feature_index")


def genre_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token: labelled movies holding it and the share labelled above average."""
    labelled = lb.labelled_movies(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
    words = F.array_distinct(tokens(normalize_category(F.col("genres"))))
    held = labelled.select("label", F.explode(words).alias("token"))
    return held.groupBy("token").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count_if(F.col("label") == 1).alias("positives"),
    ).withColumn("positive_share", F.col("positives") / F.col("movies"))


def dataset_counts(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Row counts of each input and stage of the feature build in one row.

    Each table is read once: movies and ratings as counts per movie id, tags as counts per tag.
    """
    movies, ratings, tags = tables.load_dataset(spark, data_dir)
    ensure_checkpoint_dir(spark)
    rows = F.count(F.lit(1))
    listed = movies.groupBy("movie_id").agg(rows.alias("listed"))
    usable = F.col("rating").isNotNull() & ~F.isnan("rating")
    rated = ratings.groupBy("movie_id").agg(rows.alias("rated"), F.count_if(usable).alias("usable"))
    catalogued = F.col("movie_id").isNotNull() & F.col("listed").isNotNull()
    counts = listed.join(rated, "movie_id", "full").agg(
        F.coalesce(F.sum("listed"), F.lit(0)).alias("catalogue_rows"),
        F.count_if(catalogued).alias("catalogue_movies"),
        F.count_if(catalogued & (F.col("usable") > 0)).alias("labelled_movies"),
        F.coalesce(F.sum("rated"), F.lit(0)).alias("rating_rows"),
    )
    per_tag = tg.normalized_tag_events(tags).groupBy("tag").agg(rows.alias("rows"), F.count("movie_id").alias("events")).checkpoint()
    top = tg.top_tags(per_tag, top_n)
    return counts.select(
        "*",
        F.coalesce(per_tag.agg(F.sum("rows")).scalar(), F.lit(0)).alias("tag_rows"),
        F.coalesce(top.agg(F.sum("events")).scalar(), F.lit(0)).alias("kept_tag_rows"),
        top.agg(F.count_if(F.col("events") > 0)).scalar().alias("kept_tags"),
    )


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each input breaking its expectations, one row per (table, check), zeros kept.

    Each event table is read once and reduced to its distinct rows with their number, then
    to counts per ``movie_id``; only those are joined to the catalogue ids to find
    uncatalogued movies.  Both steps aggregate partially, so a movie holding a large share
    of the rows costs one counter per task.  Repeated rows are rows minus distinct rows,
    nulls comparing equal.
    """
    movies, ratings, tags = tables.load_dataset(spark, data_dir)
    known = movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct().withColumn("__known", F.lit(True))
    zero = F.lit(0)

    def events_checks(df: DataFrame, checks: dict) -> DataFrame:
        checks = {"null_ts": F.col("ts").isNull(), **checks}
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_movie = distinct.groupBy("movie_id").agg(
            F.sum("__n").alias("__rows"),
            F.sum(F.col("__n") - 1).alias("repeated_row"),
            *[F.sum(F.when(cond, F.col("__n"))).alias(name) for name, cond in checks.items()],
        )
        no_id, unknown = F.col("movie_id").isNull(), F.col("movie_id").isNotNull() & F.col("__known").isNull()
        return per_movie.join(known, "movie_id", "left").agg(
            F.coalesce(F.sum(F.when(no_id, F.col("__rows"))), zero).alias("null_movie_id"),
            F.coalesce(F.sum(F.when(unknown, F.col("__rows"))), zero).alias("uncatalogued_movie"),
            *[F.coalesce(F.sum(name), zero).alias(name) for name in (*checks, "repeated_row")],
        )

    usable = F.col("rating").isNotNull() & ~F.isnan("rating")
    rating_checks = {
        "missing_rating": ~usable,
        "rating_out_of_range": usable & ((F.col("rating") < 0.5) | (F.col("rating") > 5.0)),
    }
    m = movies.agg(
        (F.count(F.lit(1)) - F.count_distinct("movie_id")).alias("repeated_movie_id"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(is_null_like(F.col("genres"))).alias("null_genres"),
    )

    def long(df: DataFrame, table: str) -> DataFrame:
        pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
        return df.selectExpr(f"stack({len(df.columns)}, {pairs}) as (check, rows)").select(
            F.lit(table).alias("table"), "check", F.col("rows").cast("bigint").alias("rows")
        )

    r = events_checks(ratings, rating_checks)
    t = events_checks(tags, {"null_tag": is_null_like(F.col("tag"))})
    return long(m, "movies").unionByName(long(r, "ratings")).unionByName(long(t, "tags"))


__all__ = [
    "dataset_counts",
    "genre_count_vectors",
    "genre_label_rates",
    "global_mean_of_means",
    "input_quality_report",
    "labelled_movies",
    "movie_genre_tokens",
    "movie_mean_rating",
    "normalized_genres",
    "uncatalogued_rated_movies",
]
