"""Jobs without an exact SQL statement: error bounds of the approximate jobs and result laws."""

from __future__ import annotations

import math

import pytest

from reelkit.operators import tags as tg
from reelkit.plans import activity, features, runlog, tagging
from tests.conftest import duck_views


def _sorted_totals(con) -> list[int]:
    sql = """
    WITH e AS (SELECT movie_id FROM ratings WHERE movie_id IS NOT NULL AND ts IS NOT NULL
               UNION ALL SELECT movie_id FROM tags WHERE movie_id IS NOT NULL AND ts IS NOT NULL)
    SELECT count(*) AS n FROM e GROUP BY movie_id ORDER BY n"""
    return [r[0] for r in con.sql(sql).fetchall()]


def _within_rank(sorted_values, value, target_rank, slack) -> bool:
    ranks = [i for i, v in enumerate(sorted_values) if v == value]
    return any(abs(i - target_rank) <= slack for i in ranks)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approx_quantile_edges_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = activity.approx_quantile_bins(spark, data_dir).collect()
    totals = _sorted_totals(duck_views(data_dir))
    n = len(totals)
    edges = rows[0]["edges"]
    assert all(r["edges"] == edges for r in rows)
    assert edges[0] == totals[0] and edges[-1] == totals[-1]
    assert edges == sorted(edges)
    for e in edges:
        assert any(_within_rank(totals, e, k * (n - 1) / 10, 0.01 * n + 1) for k in range(11))
    inner = edges[1:-1]
    for r in rows:
        assert r["bin"] == sum(1 for e in inner if e <= r["total_interacts"])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_heavy_hitter_tags_meet_the_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["tag"]: r["events_estimate"] for r in tagging.approx_top_tags(spark, data_dir).collect()}
    exact = {r["tag"]: r["events"] for r in tagging.tag_frequency(spark, data_dir).collect()}
    total = sum(exact.values())
    for tag, f in exact.items():
        if f >= 0.01 * total:
            assert tag in got
        if f < 0.009 * total:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - exact[tag]) <= 0.001 * total


def test_approx_box_stats_meet_the_bounds(spark, sf001):
    rows = {r["metric"]: r for r in runlog.approx_metric_box_stats(spark, sf001).collect()}
    con = duck_views(sf001)
    for metric, r in rows.items():
        values = sorted(
            v[0]
            for v in con.sql(
                f"SELECT {metric} FROM (SELECT DISTINCT ON (experiment_id, run) * FROM run_summaries ORDER BY ALL) "
                f"WHERE {metric} IS NOT NULL"
            ).fetchall()
        )
        n = len(values)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert _within_rank(values, q, p * (n - 1), 0.01 * n + 1)
        iqr = r["q3"] - r["q1"]
        lo, hi = r["q1"] - 1.5 * iqr, r["q3"] + 1.5 * iqr
        assert r["lower_whisker"] == min(v for v in values if v >= lo)
        assert r["upper_whisker"] == max(v for v in values if v <= hi)
        assert r["outliers"] == sum(1 for v in values if v < lo or v > hi)


def test_wide_table_matches_the_feature_map(spark, sf0001):
    wide = features.feature_table_wide(spark, sf0001)
    narrow = {r["movie_id"]: r for r in features.feature_table_tag_counts(spark, sf0001).collect()}
    term_cols = [c for c in wide.columns if c.startswith(("genre_", "term_"))]
    assert term_cols
    for row in wide.collect():
        feats = narrow[row["movie_id"]]["features"]
        for c in term_cols:
            assert row[c] == feats.get(c, 0.0)
