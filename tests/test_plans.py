"""Plan shape: pushdown and pruning reach the scan, no Python in the plans, no global funnel."""

from __future__ import annotations

import re

import pytest

from reelkit.plans import activity, catalogue, features, tagging


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        catalogue.labelled_movies,
        activity.activity_features_binned,
        tagging.tag_hash_vectors,
        tagging.tag_features_counted,
        features.feature_matrix,
    ],
)
def test_no_python_evaluation_in_plans(spark, sf0001, job):
    plan = executed(job(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    df = catalogue.movie_mean_rating(spark, sf0001)
    plan = executed(df)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)]" in scan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in scan


def test_feature_table_reads_the_events_once(spark, sf0001):
    """The events are aggregated in the checkpointed profile; the table's own plan reads none."""
    plan = executed(features.build_feature_table(spark, sf0001, features.FeatureOptions()))
    assert "ratings.parquet" not in plan
    assert "tags.parquet" not in plan
