"""Streaming jobs and the batch merge reach the batch answers across stops and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelkit.operators import activity as act
from reelkit.operators import labels as lb
from reelkit.operators import tags as tg
from reelkit.streaming import jobs
from reelkit.streaming.merge import merge_rating_batch, rating_stats
from tests.compare import assert_same, spark_rows
from tests.fixtures import small_tables


@pytest.fixture(scope="module")
def small(spark):
    return small_tables(spark)


def _arrive(df, folder, parts):
    """Write ``df`` as ``parts`` files, one write each, so they arrive in order."""
    pieces = df.withColumn("__p", F.monotonically_increasing_id() % parts)
    for p in range(parts):
        pieces.where(F.col("__p") == p).drop("__p").coalesce(1).write.mode("append").parquet(folder)


def test_mean_rating_stream_survives_a_restart(spark, small, tmp_path):
    _, ratings, _ = small
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    half = ratings.limit(6)
    rest = ratings.subtract(half)
    _arrive(half, src, 2)
    jobs.update_movie_rating_stats(spark, src, out, ckpt, files_per_trigger=1)
    jobs.update_movie_rating_stats(spark, src, out, ckpt, files_per_trigger=1)  # nothing new: no double count
    _arrive(rest, src, 2)
    jobs.update_movie_rating_stats(spark, src, out, ckpt, files_per_trigger=1)
    got = spark_rows(jobs.movie_rating_stats(spark, out).select("movie_id", "ratings", "mean_rating"))
    want = spark_rows(lb.movie_mean_rating(ratings).select("movie_id", "ratings", "mean_rating"))
    assert_same(got, want)


def test_daily_and_tag_streams_equal_the_batch_counts(spark, small, tmp_path):
    _, ratings, tags = small
    rs, ts, out, ckpt = (str(tmp_path / n) for n in ("r", "t", "out", "ckpt"))
    _arrive(ratings, rs, 3)
    _arrive(tags, ts, 3)
    jobs.update_daily_interactions(spark, rs, ts, out, ckpt, files_per_trigger=1)
    got = spark_rows(jobs.daily_interactions(spark, out))
    want = spark_rows(act.daily_interactions(act.interaction_log(ratings, tags)))
    assert_same(got, want)
    tout, tckpt = str(tmp_path / "tout"), str(tmp_path / "tckpt")
    jobs.update_tag_frequency(spark, ts, tout, tckpt, files_per_trigger=1)
    freq = {r["tag"]: (r["events"], r["rank"]) for r in jobs.tag_frequency(spark, tout).collect()}
    assert freq["__tag__SCI_FI"] == (3, 1)
    batch = {r["tag"]: r["events"] for r in tg.tag_frequency(tg.normalized_tag_events(tags)).collect()}
    assert {k: v[0] for k, v in freq.items()} == batch


def test_labels_stream_matches_the_batch_labels(spark, small, tmp_path):
    movies, ratings, _ = small
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    _arrive(ratings, src, 3)
    jobs.update_labelled_movies(spark, movies, src, out, ckpt, files_per_trigger=1)
    got = spark_rows(jobs.labelled_movies(spark, out).select("movie_id", "mean_rating", "label", "threshold"))
    want = spark_rows(lb.labelled_movies(movies, ratings).select("movie_id", "mean_rating", "label", "threshold"))
    assert_same(got, want)


def test_merge_is_safe_to_retry(spark, small, tmp_path):
    _, ratings, _ = small
    root = str(tmp_path / "stats")
    numbered = ratings.withColumn("b", (F.col("ts") % 3).cast("int"))
    applied = [merge_rating_batch(spark, root, numbered.where(F.col("b") == b).drop("b"), b) for b in (0, 1, 1, 2)]
    assert applied == [True, True, False, True]
    got = {r["movie_id"]: (r["ratings"], round(r["mean_rating"], 6), r["last_batch"]) for r in rating_stats(spark, root).collect()}
    usable = lb.usable_ratings(numbered)
    want = {
        r["movie_id"]: (r["n"], round(r["m"], 6), r["last"])
        for r in usable.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n"), F.avg("rating").alias("m"), F.max("b").alias("last")
        ).collect()
    }
    assert got == want


def test_an_event_400_days_late_counts_in_its_own_day(spark, tmp_path):
    rs, ts, out, ckpt = (str(tmp_path / n) for n in ("r", "t", "out", "ckpt"))
    day = 86_400
    for when in (500, 100):
        spark.createDataFrame([(1, 7, 4.0, when * day)], jobs.RATINGS_SCHEMA).write.mode("append").parquet(rs)
        spark.createDataFrame([], jobs.TAGS_SCHEMA).write.mode("append").parquet(ts)
        jobs.update_daily_interactions(spark, rs, ts, out, ckpt)
    assert sorted(tuple(r) for r in jobs.daily_interactions(spark, out).collect()) == [(7, "1970_04_11", 1), (7, "1971_05_16", 1)]


def test_stream_state_lies_on_disk_and_the_session_keeps_its_settings(spark, small, tmp_path):
    _, ratings, _ = small
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    _arrive(ratings, src, 2)
    jobs.update_movie_rating_stats(spark, src, out, ckpt, files_per_trigger=1)
    saved = {p.suffix for p in (tmp_path / "ckpt/state/0/0").iterdir()}
    assert saved & {".changelog", ".zip"} and ".delta" not in saved
    assert all(spark.conf.get(name, None) is None for name in jobs.STATE_SETTINGS)


def test_a_stream_keeps_few_state_parts_however_many_shuffle_partitions(spark, small, tmp_path):
    _, ratings, _ = small
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        _arrive(ratings, src, 1)
        jobs.update_movie_rating_stats(spark, src, out, ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "ckpt" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) == max(24, 3 * spark.sparkContext.defaultParallelism)
    assert_same(spark_rows(jobs.movie_rating_stats(spark, out).select("movie_id", "ratings")), spark_rows(lb.movie_mean_rating(ratings).select("movie_id", "ratings")))
