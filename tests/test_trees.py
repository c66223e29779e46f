"""Decision-tree laws: limits, routing, parsed trees, importances and cross-validation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reelkit.plans import runlog


def test_experiment_report_writes_its_tables(spark, sf0001, tmp_path):
    folder = str(tmp_path / "report")
    summary = runlog.experiment_report(spark, sf0001, report_folder=folder)
    runs = spark.read.parquet(f"{folder}/run_report")
    assert summary.agg(F.sum("runs")).first()[0] == runs.count()
    stages = spark.read.parquet(f"{folder}/accuracy_by_stage")
    assert stages.count() == 3 * runs.count()
    boxes = spark.read.parquet(f"{folder}/metric_box_stats")
    assert 0 < boxes.select("experiment_id").distinct().count() <= summary.count()
