"""Known answers on the small hand-made catalogue and single-operator cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelkit.functions import day_label, hash_bucket, hash_sign, md5_prefix, normalize_category, tokens
from reelkit.operators import activity as act
from reelkit.operators import binning, labels, reports
from reelkit.operators import features as ft_ops
from reelkit.operators import tags as tg
from reelkit.operators.features import FeatureOptions
from tests.fixtures import small_tables


@pytest.fixture(scope="module")
def small(spark):
    return small_tables(spark)


def by_id(df, key="movie_id"):
    return {r[key]: r for r in df.collect()}


def test_labels_use_the_mean_of_movie_means(small):
    movies, ratings, _ = small
    rows = by_id(labels.labelled_movies(movies, ratings))
    assert set(rows) == {1, 2, 3, 4, 6}  # 5 is unrated, 9 is not catalogued
    assert rows[1]["threshold"] == pytest.approx(3.0)
    assert {k: r["label"] for k, r in rows.items()} == {1: 1, 2: 0, 3: 0, 4: 1, 6: 0}
    assert rows[2]["mean_rating"] == pytest.approx(2.25)


def test_genre_tokens_are_counted_after_normalising(spark, small):
    movies, ratings, tags = small
    ft = ft_ops.feature_table(movies, ratings, tags)
    feats = {r["movie_id"]: r["features"] for r in ft.collect()}
    assert feats[1] == {"genre_action": 1.0, "genre_sci_fi": 1.0}
    assert feats[3] == {"genre_no_genres_listed": 1.0}
    assert feats[6] == {"genre_nan": 1.0}
    assert "genre_horror" not in ft_ops.feature_names(ft)


def test_tag_frequency_and_cumulative_share(small):
    _, _, tags = small
    norm = tg.normalized_tag_events(tags)
    top = tg.top_tags(tg.tag_frequency(norm), 4)
    share = [tuple(r) for r in tg.tag_cumulative_share(top, tags).orderBy("rank").collect()]
    assert [(r[1], r[2], r[3]) for r in share] == [
        ("__tag__SCI_FI", 3, 3),
        ("__tag__OSCAR_(BEST_PICTURE)", 2, 5),
        ("__tag__SLOW", 1, 6),
        ("__tag__nan", 1, 7),
    ]
    assert [round(r[4], 4) for r in share] == [42.8571, 71.4286, 85.7143, 100.0]


def test_top_two_tags_give_three_tokens(small):
    _, _, tags = small
    _, counts, entries = ft_ops.tag_blocks(tags, FeatureOptions(with_tags=True, top_tags=2))
    assert {r["movie_id"]: r["tag_count"] for r in counts.collect()} == {1: 2, 2: 1, 4: 1, 5: 1}
    got = {(r["movie_id"], r["name"]): r["value"] for r in entries.collect()}
    assert got == {
        (1, "term___tag__sci_fi"): 2.0,
        (2, "term___tag__oscar_"): 1.0,
        (2, "term_best_picture"): 1.0,
        (4, "term___tag__sci_fi"): 1.0,
        (5, "term___tag__oscar_"): 1.0,
        (5, "term_best_picture"): 1.0,
    }


def _profile(ratings, tags):
    return {
        r["movie_id"]: (r["max_day_interacts"], round(r["mean_day_interacts"], 6), round(r["var_day_interacts"], 6), r["total_interacts"])
        for r in act.activity_profile(ratings, tags).collect()
    }


def test_activity_with_all_and_with_kept_tags(small):
    _, ratings, tags = small
    full = _profile(ratings, tags)
    assert full[1] == (4, 2.0, 3.0, 6)
    assert full[2] == (3, 2.0, 2.0, 4)
    assert full[4] == (2, 1.333333, 0.333333, 4)
    assert all(full[m] == (1, 1.0, 0.0, 1) for m in (3, 5, 6, 9))
    norm = tg.normalized_tag_events(tags)
    kept = tg.keep_top_tag_events(norm, tg.top_tags(tg.tag_frequency(norm), 2))
    pruned = _profile(ratings, kept)
    assert pruned[2] == (2, 1.5, 0.5, 3)
    assert pruned[4] == (2, 1.5, 0.5, 3)
    tag_days, _, _ = ft_ops.tag_blocks(tags, FeatureOptions(with_tags=True, top_tags=2))
    fused = {r["movie_id"]: r for r in act.movie_profile(ratings, tag_days).collect()}
    assert (fused[2]["max_day_interacts"], fused[2]["total_interacts"]) == (2, 3)


def test_fused_profile_agrees_with_the_separate_aggregates(small):
    _, ratings, tags = small
    fused = {r["movie_id"]: r for r in act.movie_profile(ratings, act.tag_day_counts(tags)).collect()}
    means = {r["movie_id"]: r["mean_rating"] for r in labels.movie_mean_rating(ratings).collect()}
    for movie, mean in means.items():
        assert fused[movie]["mean_rating"] == pytest.approx(mean)
    assert fused[5]["mean_rating"] is None  # tagged only
    for movie, values in _profile(ratings, tags).items():
        r = fused[movie]
        assert (r["max_day_interacts"], round(r["mean_day_interacts"], 6), round(r["var_day_interacts"], 6), r["total_interacts"]) == values


def test_binned_activity(small):
    _, ratings, tags = small
    profile = act.activity_profile(ratings, tags)
    binned = binning.quantile_bins(profile, "total_interacts", "total_bin", 10, keep_edges=True)
    binned = binning.uniform_bins(binned, {"max_day_interacts": "max_bin"}, 3)
    rows = by_id(binned)
    assert rows[1]["edges"] == pytest.approx([1.0, 2.8, 4.0, 4.8, 6.0])
    assert (rows[1]["max_bin"], rows[1]["total_bin"]) == (2, 3)
    assert (rows[2]["max_bin"], rows[2]["total_bin"]) == (2, 2)
    assert (rows[4]["max_bin"], rows[4]["total_bin"]) == (1, 2)
    assert all((rows[m]["max_bin"], rows[m]["total_bin"]) == (0, 0) for m in (3, 5, 6, 9))


def test_constant_column_is_bin_zero(spark):
    df = spark.createDataFrame([(i, 7) for i in range(5)], "movie_id int, v int")
    q = binning.quantile_bins(df, "v", "qb", 10)
    u = binning.uniform_bins(q, {"v": "ub"}, 3)
    assert {(r["qb"], r["ub"]) for r in u.collect()} == {(0, 0)}


def test_fill_then_clip(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (2e11,), (-2e11,), (7.0,)], "v double")
    got = [r[0] for r in df.select(ft_ops.clip_value(F.col("v"))).collect()]
    assert got == [0.0, 0.0, 1e11, -1e11, 7.0]


def test_epoch_days_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(-1,), (86399,), (86400,)], "ts bigint")
        assert [r[0] for r in df.select(day_label("ts")).collect()] == ["1969_12_31", "1970_01_01", "1970_01_02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_tokens_keep_unicode_letters(spark):
    df = spark.createDataFrame([("X AMÉLIE",), ("Sci-Fi|Drama",), (None,)], "g string")
    got = [r[0] for r in df.select(tokens(F.col("g"))).collect()]
    assert got[0] == ["amélie"]
    norm = [r[0] for r in df.select(tokens(normalize_category(F.col("g")))).collect()]
    assert norm == [["x_amélie"], ["sci_fi", "drama"], ["nan"]]


def test_combining_marks_split_tokens(spark):
    # "naïve" with a decomposed diaeresis (i then U+0308), made up for the test.
    df = spark.createDataFrame([("nai\u0308ve",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["nai", "ve"]


def test_hash_of_a_token(spark):
    row = spark.createDataFrame([("foo",)], "token string").select(
        md5_prefix("token").alias("h"), hash_bucket(md5_prefix("token"), 1024).alias("b"), hash_sign(md5_prefix("token")).alias("s")
    ).first()
    assert (row["h"], row["b"], row["s"]) == (2898073819, 219, -1)


def test_hash_vectors_have_unit_l1_norm(spark):
    pairs = spark.createDataFrame(
        [(1, "foo", 2), (1, "bar", 1), (2, "foo", 1), (3, "x1", 3)], "movie_id bigint, token string, n bigint"
    )
    sums = {r[0]: r[1] for r in tg.hash_vectors(pairs).groupBy("movie_id").agg(F.sum(F.abs("value"))).collect()}
    assert all(v == pytest.approx(1.0) for v in sums.values())


def _fold_keys(rows):
    return sorted((r["run"], r["movie_id"], r["fold"]) for r in rows)


def test_box_statistics(spark):
    values = [0.60 + 0.01 * i for i in range(9)] + [0.90]
    log = spark.createDataFrame(
        [(1, i, v, None, None) for i, v in enumerate(values)],
        "experiment_id bigint, run int, test_acc double, test_recall double, test_precision double",
    )
    stats = reports.metric_box_stats(log).where("metric = 'test_acc'").first()
    assert (stats["q1"], stats["median"], stats["q3"]) == pytest.approx((0.6225, 0.645, 0.6675))
    assert (stats["lower_whisker"], stats["upper_whisker"], stats["outliers"]) == pytest.approx((0.60, 0.68, 1))
    assert reports.mean_test_accuracy(log).first()["mean_test_acc"] == pytest.approx(0.666)
