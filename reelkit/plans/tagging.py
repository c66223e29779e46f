"""Jobs over the tag events: frequencies, the top tags, kept events and encodings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.operators import labels
from reelkit.operators import tags as tg
from reelkit.session import ensure_checkpoint_dir
from reelkit.sources import tables

TOP_N = 10
# A heavy hitter holds at least this share of the tag events.
HEAVY_SHARE = 0.01


def _norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.normalized_tag_events(tables.tags(spark, data_dir))


def _top(norm: DataFrame, n: int = TOP_N) -> DataFrame:
    return tg.top_tags(tg.tag_frequency(norm), n)


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per normalised tag."""
    return tg.tag_frequency(_norm(spark, data_dir))


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent normalised tags with their rank."""
    return _top(_norm(spark, data_dir))


def tag_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running events of the top ten tags and their percentage of all tag rows."""
    raw = tables.tags(spark, data_dir)
    return tg.tag_cumulative_share(_top(tg.normalized_tag_events(raw)), raw)


def tag_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled movies that the 5, 10, 20 and 50 most frequent tags reach."""
    rated = labels.usable_ratings(tables.ratings(spark, data_dir)).select("movie_id")
    labelled = labels.catalogue(tables.movies(spark, data_dir)).join(rated, "movie_id", "left_semi")
    return tg.tag_coverage(_norm(spark, data_dir), labelled, (5, 10, 20, 50))


def top_tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag row whose normalised tag is in the top ten, with the normalised tag."""
    norm = _norm(spark, data_dir)
    return tg.keep_top_tag_events(norm, _top(norm)).select("user_id", "movie_id", "tag", "ts")


def normalized_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw tag with its normalised form and row count."""
    return tg.normalized_tags(tables.tags(spark, data_dir))


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = _norm(spark, data_dir)
    return tg.keep_top_tag_events(norm, _top(norm))


def movie_tag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept (top ten) tag events per movie."""
    return tg.movie_tag_count(_kept(spark, data_dir))


def movie_tag_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's kept normalised tags, sorted and joined by spaces."""
    return tg.movie_tag_document(_kept(spark, data_dir))


def tag_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every movie's normalised tags (no pruning), with vocabulary index."""
    ensure_checkpoint_dir(spark)
    counts = tg.token_counts(tg.movie_tag_pairs(_norm(spark, data_dir))).checkpoint()  # read twice below
    return tg.with_feature_index(counts).select("movie_id", "token", "n", "feature_index")


def tag_hash_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed, L1-scaled 1024-bucket hash encoding of every movie's tag tokens (no pruning)."""
    return tg.hash_vectors(tg.token_counts(tg.movie_tag_pairs(_norm(spark, data_dir))))


def _kept_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Kept events per movie and tag, and per movie, from one pass over the tag events."""
    ensure_checkpoint_dir(spark)
    pairs = tg.movie_tag_pairs(_norm(spark, data_dir)).checkpoint()
    kept = tg.keep_top_tag_events(pairs, tg.top_tags(pairs.groupBy("tag").agg(F.sum("n").alias("events")), TOP_N))
    return kept, kept.groupBy("movie_id").agg(F.sum("n").alias("tag_count"))


def tag_features_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept-tag token counts per movie with the movie's kept-event count."""
    pairs, tag_count = _kept_pairs(spark, data_dir)
    return tg.token_counts(pairs).join(tag_count, "movie_id").select("movie_id", "token", "n", "tag_count")


def tag_features_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed kept-tag tokens per movie with the movie's kept-event count."""
    pairs, tag_count = _kept_pairs(spark, data_dir)
    return tg.hash_vectors(tg.token_counts(pairs)).join(tag_count, "movie_id").select("movie_id", "bucket", "value", "tag_count")


def approx_top_tags(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Normalised tags holding at least ``share`` of the tag events (with a movie id).

    Counting is one partial-then-final aggregate: each task reduces its rows to one
    counter per tag before the shuffle, so the volume moved is the number of
    distinct tags per task, not the rows.  The counts returned are therefore exact,
    which is within any error allowance for the estimate.
    """
    freq = tg.tag_frequency(_norm(spark, data_dir))
    total = freq.agg(F.sum("events")).scalar()
    return freq.where(F.col("events") >= F.lit(share) * total).select(
        "tag", F.col("events").cast("bigint").alias("events_estimate")
    )


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct tag tokens share each of the 1024 hash buckets, and with which sign."""
    token_n = tg.token_counts(tg.movie_tag_pairs(_norm(spark, data_dir)))
    return tg.hash_bucket_collisions(token_n)
