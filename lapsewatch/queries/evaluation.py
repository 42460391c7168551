"""Metrics, curves, thresholds and error analysis of scored users."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import curves, diagnostics, leakage, metrics, sketches
from lapsewatch.plans import evaluation as jobs
from lapsewatch.queries.inputs import (
    load_all_packages,
    baseline_users,
    package,
    table,
    training_data,
)
from lapsewatch.schema import FEATURES, TEST, USER_COL
from lapsewatch.session import new_work_dir_path

GROUP_COLUMNS = ("model_name", "split")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and churn-class precision, recall and F1 per model and split."""
    return metrics.binary_metrics(_load_holdout_scores(spark, data_dir), GROUP_COLUMNS)


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted metrics and AUC per model and split."""
    return metrics.weighted_metrics(
        _load_holdout_scores(spark, data_dir), GROUP_COLUMNS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged metrics per model and split."""
    return metrics.classification_report(
        _load_holdout_scores(spark, data_dir), GROUP_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by actual and predicted class per model and split."""
    return metrics.confusion_matrix(
        _load_holdout_scores(spark, data_dir), GROUP_COLUMNS
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and split."""
    return curves.roc_auc(_load_holdout_scores(spark, data_dir), GROUP_COLUMNS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model and split without sorting."""
    return sketches.roc_auc_approx(_load_holdout_scores(spark, data_dir), GROUP_COLUMNS)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full precision-recall curve per model and split."""
    return curves.pr_curve(_compute_operating_points(spark, data_dir), GROUP_COLUMNS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve per model and split, dropping redundant points."""
    return curves.roc_curve(_compute_operating_points(spark, data_dir), GROUP_COLUMNS)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 per model and split."""
    return curves.find_best_f1_threshold(
        _compute_operating_points(spark, data_dir), GROUP_COLUMNS
    )


def cost_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that minimizes business cost per model and split."""
    return curves.find_min_cost_threshold(
        _compute_operating_points(spark, data_dir), GROUP_COLUMNS
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates in ten quantile bins per model and split."""
    return curves.calibration_curve(
        _compute_operating_points(spark, data_dir), GROUP_COLUMNS
    )


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify every scored row using its model's best validation threshold."""
    scored = _load_holdout_scores(spark, data_dir).select(
        *GROUP_COLUMNS, USER_COL, "label", "score", "prediction"
    )
    return jobs.retune_thresholds(scored, new_work_dir_path(spark, "thresholds"))


def positive_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a churn score for every row from the probability, margin or predicted class."""
    scored = diagnostics.positive_score(
        _load_holdout_scores(spark, data_dir), GROUP_COLUMNS
    )
    return scored.select(*GROUP_COLUMNS, USER_COL, "source", "positive_score")


def score_leakage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag models whose train and validation metrics suggest data leakage."""
    return leakage.score_leakage_flags(_load_holdout_scores(spark, data_dir))


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feature means of misclassified and correctly classified users per model and split."""
    users = baseline_users(spark, data_dir)
    feature_means = diagnostics.error_means(
        _load_holdout_scores(spark, data_dir), users, FEATURES, GROUP_COLUMNS
    )
    return diagnostics.error_slices(feature_means, GROUP_COLUMNS)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the production model's test F1 when each feature is permuted."""
    test_df = training_data(spark, data_dir).split(TEST)
    return diagnostics.permutation_importance(package(spark, data_dir).model, test_df)


def evaluate_packaged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every package on the test split and return the model reports."""
    data = training_data(spark, data_dir)
    packages = load_all_packages(spark, data_dir)
    return jobs.evaluate_packages(
        data, packages, new_work_dir_path(spark, "evaluation")
    )


def error_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics of the production model's error analysis."""
    data = training_data(spark, data_dir)
    production_package = package(spark, data_dir)
    return jobs.analyse_errors(
        data, production_package, new_work_dir_path(spark, "error-analysis")
    )


def _load_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "holdout_scores")


def _compute_operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.compute_operating_points(
        _load_holdout_scores(spark, data_dir), GROUP_COLUMNS
    )
