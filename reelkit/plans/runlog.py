"""Jobs over the run log table of tree experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelkit.operators import reports as rp
from reelkit.session import work_dir
from reelkit.sources import tables


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.run_summaries(spark, data_dir)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged run: test metrics and the chosen fold's validation and train metrics."""
    return rp.run_report(_log(spark, data_dir))


def mean_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean holdout accuracy over the runs of each experiment."""
    return rp.mean_test_accuracy(_log(spark, data_dir))


def metric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of the test metrics per experiment."""
    return rp.metric_box_stats(_log(spark, data_dir))


def approx_metric_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate box-plot statistics of the test metrics pooled over all runs."""
    return rp.metric_box_stats(_log(spark, data_dir), per_experiment=False, approximate=True)


def accuracy_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test accuracy per run in long form."""
    return rp.accuracy_by_stage(_log(spark, data_dir))


def write_reports(log: DataFrame, folder: str) -> DataFrame:
    """Write the per-run report, mean test accuracy, box statistics and stage accuracies.

    ``folder`` must be new; nothing existing is replaced.  The log is de-duplicated
    once: the per-run report is written first and the other tables are derived from
    the written copy.  Returns that copy.
    """
    spark = log.sparkSession
    rp.run_report(log).write.parquet(f"{folder}/run_report")
    report = spark.read.parquet(f"{folder}/run_report")
    rp.mean_test_accuracy(report).write.parquet(f"{folder}/mean_test_accuracy")
    rp.metric_box_stats(report).write.parquet(f"{folder}/metric_box_stats")
    rp.stage_accuracies(report).write.parquet(f"{folder}/accuracy_by_stage")
    return report


def experiment_report(spark: SparkSession, data_dir: str, report_folder: str | None = None) -> DataFrame:
    """Per experiment: runs and mean test, chosen-fold validation and train metrics.

    Also writes the per-run report, box statistics and stage accuracies of the same
    log below ``report_folder`` (default: a new work folder); the summary is read
    from the written per-run report.
    """
    report = write_reports(_log(spark, data_dir), report_folder or work_dir(spark, "experiment_report"))
    return rp.summarize_report(report)


def experiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option settings compared by their mean holdout metrics."""
    return rp.experiment_comparison(_log(spark, data_dir))


def feature_importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how strongly each feature mattered per experiment."""
    return rp.feature_importance_summary(_log(spark, data_dir))


def suspect_train_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments whose logged train recall repeats the validation recall."""
    return rp.suspect_train_recall(_log(spark, data_dir))


def run_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs an experiment asked for but never logged."""
    return rp.run_log_gaps(_log(spark, data_dir))


def fold_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: spread of fold accuracies and optimism of the chosen fold."""
    return rp.fold_score_spread(_log(spark, data_dir))
