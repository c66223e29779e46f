"""Reports over a run log of tree experiments.

A run log has one record per run; records with the same ``(experiment_id, run)``
are copies from a replayed append and count once.  The report picks the chosen
fold's values from the per-fold arrays (0-based ``best_model_index``; null when the
position is outside the array) and summarises runs per experiment.  Any number of
runs per experiment is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkit.sources.runlog import RUN_KEY, importance_entries, param_value

TEST_METRICS = ("test_acc", "test_recall", "test_precision")
FOLD_ARRAYS = (
    "validation_acc",
    "validation_recall",
    "validation_precision",
    "train_acc",
    "train_recall",
    "train_precision",
)
SETTING_PARAMS = ("with_tags", "hash_tags", "kbeans", "tag_nums", "depth", "min_leaf_samples")


def distinct_runs(log: DataFrame) -> DataFrame:
    """One record per ``(experiment_id, run)``."""
    return log.dropDuplicates(list(RUN_KEY))


def at_best(array: str) -> Column:
    """Element at 0-based ``best_model_index``; null when outside the array."""
    return F.get(F.col(array), F.col("best_model_index"))


def run_report(log: DataFrame) -> DataFrame:
    """Per run: the test metrics and the chosen fold's validation and train metrics."""
    return distinct_runs(log).select(
        *RUN_KEY,
        *TEST_METRICS,
        *[at_best(a).alias(a) for a in FOLD_ARRAYS],
    )


def mean_test_accuracy(log: DataFrame) -> DataFrame:
    """Per experiment: runs, runs with a test accuracy, and its mean."""
    return distinct_runs(log).groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("test_acc").alias("tested_runs"),
        F.avg("test_acc").alias("mean_test_acc"),
    )


def summarize_report(report: DataFrame) -> DataFrame:
    """Per experiment of a per-run report: runs and the mean of every report value."""
    values = [*TEST_METRICS, *FOLD_ARRAYS]
    return report.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"), *[F.avg(v).alias(f"mean_{v}") for v in values]
    )


def experiment_report(log: DataFrame) -> DataFrame:
    """Per experiment: runs and the mean of every report value over its runs."""
    return summarize_report(run_report(log))


def stage_accuracies(report: DataFrame) -> DataFrame:
    """Train, validation and test accuracy of each run of a per-run report, one row per stage."""
    stages = report.select(
        *RUN_KEY,
        F.col("train_acc").alias("train"),
        F.col("validation_acc").alias("validation"),
        F.col("test_acc").alias("test"),
    )
    return stages.unpivot(list(RUN_KEY), ["train", "validation", "test"], "stage", "accuracy")


def accuracy_by_stage(log: DataFrame) -> DataFrame:
    """Train, validation and test accuracy per run, one row per stage."""
    return stage_accuracies(run_report(log))


def _metric_values(log: DataFrame, by: tuple[str, ...]) -> DataFrame:
    report = distinct_runs(log).select(*by, *TEST_METRICS)
    return report.unpivot(list(by), list(TEST_METRICS), "metric", "value").where(F.col("value").isNotNull())


def metric_box_stats(log: DataFrame, *, per_experiment: bool = True, approximate: bool = False) -> DataFrame:
    """Box-plot statistics of the three test metrics.

    Quartiles are exact linearly interpolated percentiles, or ``percentile_approx``
    values when ``approximate``.  Whiskers are the furthest values within 1.5 IQR
    of the quartiles and outliers the values beyond; they are computed exactly from
    the returned quartiles by joining them back to the values on the group key.
    """
    by = ("experiment_id",) if per_experiment else ()
    values = _metric_values(log, by)
    keys = [*by, "metric"]
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile_approx("value", probs, 10000) if approximate else F.percentile("value", probs)
    stats = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    stats = stats.select(
        *keys,
        "n",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - F.lit(1.5) * iqr
    hi = F.col("q3") + F.lit(1.5) * iqr
    v = F.col("value")
    fenced = values.join(stats, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    )
    return fenced.select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def experiment_comparison(log: DataFrame) -> DataFrame:
    """Mean holdout metrics per option setting, over the runs of all its experiments."""
    runs = distinct_runs(log)
    settings = [param_value(runs, p).alias(p) for p in SETTING_PARAMS]
    per_run = runs.select("experiment_id", *settings, *TEST_METRICS)
    return per_run.groupBy(*SETTING_PARAMS).agg(
        F.count_distinct("experiment_id").alias("experiments"),
        F.count(F.lit(1)).alias("runs"),
        *[F.avg(m).alias(f"mean_{m}") for m in TEST_METRICS],
    )


def feature_importance_summary(log: DataFrame) -> DataFrame:
    """Per experiment and feature: runs listing it, mean over all runs, largest value."""
    runs = distinct_runs(log)
    run_count = runs.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("__runs"))
    entries = importance_entries(runs, *RUN_KEY)
    per_feature = entries.groupBy("experiment_id", "feature").agg(
        F.count_distinct("run").alias("runs_used"),
        F.sum("importance").alias("__sum"),
        F.max("importance").alias("max_importance"),
    )
    return per_feature.join(run_count, "experiment_id").select(
        "experiment_id",
        "feature",
        "runs_used",
        (F.col("__sum") / F.col("__runs")).alias("mean_importance"),
        "max_importance",
    )


def suspect_train_recall(log: DataFrame) -> DataFrame:
    """Experiments whose logged training recall repeats the validation recall."""
    runs = distinct_runs(log)
    same = F.coalesce(F.col("train_recall") == F.col("validation_recall"), F.lit(False))
    out = runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(same).alias("suspect_runs")
    )
    return out.withColumn("all_suspect", F.col("suspect_runs") == F.col("runs"))


def run_log_gaps(log: DataFrame) -> DataFrame:
    """Runs an experiment asked for (its ``runs`` option) but never logged."""
    requested = log.select("experiment_id", param_value(log, "runs").cast("int").alias("requested_runs")).where(
        F.col("requested_runs").isNotNull()
    ).groupBy("experiment_id").agg(F.max("requested_runs").alias("requested_runs"))
    wanted = requested.select(
        "experiment_id",
        "requested_runs",
        F.explode(F.sequence(F.lit(0), F.col("requested_runs") - 1)).alias("missing_run"),
    ).where(F.col("requested_runs") > 0)
    logged = log.select("experiment_id", F.col("run").alias("missing_run")).distinct()
    return wanted.join(logged, ["experiment_id", "missing_run"], "left_anti").select(
        "experiment_id", F.col("missing_run").cast("int"), F.col("requested_runs").cast("int")
    )


def fold_score_spread(log: DataFrame) -> DataFrame:
    """Per experiment: how far fold accuracies spread, and how optimistic the chosen fold is.

    ``mean_fold_spread`` is the mean over runs of the largest minus the smallest
    validation accuracy; ``mean_selection_optimism`` the mean of the chosen fold's
    validation accuracy minus its test accuracy (runs without a test accuracy skipped).
    """
    runs = distinct_runs(log)
    return runs.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.array_max("validation_acc") - F.array_min("validation_acc")).alias("mean_fold_spread"),
        F.avg(at_best("validation_acc") - F.col("test_acc")).alias("mean_selection_optimism"),
    )
