"""Tag features: normalised tags, the most frequent ones, and their token encodings.

Tags are normalised (blanks and hyphens to ``_``, upper case, a ``__tag__`` prefix,
null-like text as ``nan``) so spellings that differ in case or spacing meet.  The
top N tags by events are kept and the other tag events dropped.  A kept tag can give
several tokens: other punctuation splits it.

Encoders work on ``(movie_id, tag, n)`` counts rather than on raw events: tokens and
hashes are computed once per distinct pair, and a movie with many repeated tags costs
no more than its distinct tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkit.functions.hashing import hash_bucket, hash_sign, md5_prefix
from reelkit.functions.text import normalize_tag, tokens
from reelkit.operators.ranking import dense_index

HASH_BUCKETS = 1024


def normalized_tag_events(tags: DataFrame) -> DataFrame:
    """The tag events with ``tag`` replaced by its normalised form."""
    return tags.withColumn("tag", normalize_tag(F.col("tag")))


def normalized_tags(tags: DataFrame) -> DataFrame:
    """``tag, normalized, rows`` for every distinct raw tag (null counts as one value)."""
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("rows")).select(
        "tag", normalize_tag(F.col("tag")).alias("normalized"), "rows"
    )


def tag_frequency(norm_tags: DataFrame) -> DataFrame:
    """``tag, events``: rows with a movie id per normalised tag (0 when none has one)."""
    return norm_tags.groupBy("tag").agg(F.count("movie_id").alias("events"))


def top_tags(frequency: DataFrame, n: int = 10) -> DataFrame:
    """``rank, tag, events`` of the ``n`` most frequent tags; ties by tag ascending.

    Each task keeps its best ``n`` and one task merges them.
    """
    order = [F.desc("events"), F.asc("tag")]
    top = frequency.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "tag", "events")


def tag_cumulative_share(top: DataFrame, all_tag_rows: DataFrame) -> DataFrame:
    """Running events of the top tags and their percentage of all tag rows.

    ``top`` holds at most N rows, so its running sum is a window over N rows.
    """
    total = all_tag_rows.agg(F.count(F.lit(1))).scalar()
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return top.withColumn("cumulative", F.sum("events").over(running).cast("bigint")).select(
        "rank",
        "tag",
        "events",
        "cumulative",
        F.try_divide(F.col("cumulative") * F.lit(100.0), total).alias("percent"),
    )


def keep_top_tag_events(norm_tags: DataFrame, top: DataFrame) -> DataFrame:
    """Tag events whose normalised tag is among ``top``, the most frequent tags.

    Adaptive execution broadcasts the list when it measures small.
    """
    return norm_tags.join(top.select("tag"), "tag", "left_semi")


def tag_coverage(norm_tags: DataFrame, labelled: DataFrame, settings: Sequence[int]) -> DataFrame:
    """Per number of kept tags: how many ``labelled`` movies have an event of a kept tag.

    Each movie is counted by its best-ranked tag, so all settings come from one pass.
    """
    top = top_tags(tag_frequency(norm_tags), max(settings))
    best = norm_tags.join(top.select("tag", "rank"), "tag").groupBy("movie_id").agg(F.min("rank").alias("best"))
    counts = labelled.select("movie_id").distinct().join(best, "movie_id", "left").agg(
        F.count(F.lit(1)).alias("labelled_movies"),
        F.array(*[F.struct(F.lit(n).alias("top_n"), F.count_if(F.col("best") <= n).alias("covered_movies")) for n in settings]).alias("covered"),
    )
    return counts.select("labelled_movies", F.inline("covered")).select(
        "top_n", "labelled_movies", "covered_movies", F.try_divide("covered_movies", "labelled_movies").alias("share")
    )


def movie_tag_pairs(norm_tags: DataFrame) -> DataFrame:
    """``movie_id, tag, n``: events per movie and normalised tag, movie id present."""
    return (
        norm_tags.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def movie_tag_count(kept: DataFrame) -> DataFrame:
    """``movie_id, tag_count``: kept tag events per movie, repeats included."""
    return kept.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("tag_count"))


def movie_tag_document(kept: DataFrame) -> DataFrame:
    """``movie_id, document``: a movie's kept tags sorted and joined by spaces, repeats kept.

    Each movie collects one ``(tag, n)`` pair per distinct kept tag (at most N of
    them), never its raw events, and repeats the tag ``n`` times when writing.
    """
    pairs = movie_tag_pairs(kept)
    return pairs.groupBy("movie_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("tag", "n"))),
                lambda p: F.array_join(F.array_repeat(p["tag"], p["n"].cast("int")), " "),
            ),
            " ",
        ).alias("document")
    )


def token_counts(pairs: DataFrame) -> DataFrame:
    """``movie_id, token, n``: token occurrences per movie from ``movie_tag_pairs``."""
    return (
        pairs.select("movie_id", "n", F.explode(tokens(F.col("tag"))).alias("token"))
        .groupBy("movie_id", "token")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )


def with_feature_index(counts: DataFrame, vocabulary_from: DataFrame | None = None) -> DataFrame:
    """Add ``feature_index``: the token's place in the sorted vocabulary.

    The vocabulary is every distinct token of ``vocabulary_from`` (default: of
    ``counts``); tokens outside it get no index.
    """
    vocab = dense_index(vocabulary_from if vocabulary_from is not None else counts, "token")
    return counts.join(vocab, "token", "left")


def hash_vectors(token_n: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """``movie_id, bucket, value``: signed token hashes summed per bucket, L1-scaled.

    Buckets whose signs cancel are dropped before scaling, so a movie's values have
    absolute sum 1 (or the movie has none).  A movie has at most ``buckets`` rows,
    so the per-movie window stays small.
    """
    h = md5_prefix(F.col("token"))
    summed = (
        token_n.select("movie_id", hash_bucket(h, buckets).alias("bucket"), (hash_sign(h) * F.col("n")).alias("s"))
        .groupBy("movie_id", "bucket")
        .agg(F.sum("s").alias("s"))
        .where(F.col("s") != 0)
    )
    per_movie = Window.partitionBy("movie_id")
    return summed.select(
        "movie_id",
        "bucket",
        (F.col("s").cast("double") / F.sum(F.abs("s")).over(per_movie)).alias("value"),
    )


def hash_bucket_collisions(token_n: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Per hash bucket: distinct tokens sharing it, by sign, and their occurrences.

    Buckets holding several tokens merge them into one feature; tokens of opposite
    sign can cancel.  This shows how much the chosen number of buckets loses.
    """
    per_token = token_n.groupBy("token").agg(F.sum("n").alias("n"))
    h = md5_prefix(F.col("token"))
    return (
        per_token.select(hash_bucket(h, buckets).alias("bucket"), hash_sign(h).alias("sign"), "n")
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.count_if(F.col("sign") > 0).alias("positive_tokens"),
            F.count_if(F.col("sign") < 0).alias("negative_tokens"),
            F.sum("n").cast("bigint").alias("occurrences"),
        )
    )
