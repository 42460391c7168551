"""Queries for drift detection, performance monitoring and retraining."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.package import load_packages, save_package
from lapsewatch.operators import drift, performance
from lapsewatch.operators.history import build_weekly_snapshots
from lapsewatch.operators.sanitizing import get_known_outcomes, deduplicate_users
from lapsewatch.plans import monitoring as jobs
from lapsewatch.plans import retraining
from lapsewatch.plans.events import load_event_log
from lapsewatch.plans.weekly import WeeklyRetrainingPipeline
from lapsewatch.queries.inputs import (
    load_all_packages,
    baseline_users,
    cleaned_events,
    package,
    raw_events,
    table,
    get_table_path,
    training_data,
)
from lapsewatch.schema import TRAIN, USER_COL
from lapsewatch.session import materialize, new_work_dir_path
from lapsewatch.sources.inputs import read_lines


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test per feature on baseline and fresh users."""
    return drift.ks_drift(
        baseline_users(spark, data_dir), _load_fresh_users(spark, data_dir)
    )


def ks_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's KS statistic between a saved baseline profile and fresh users."""
    output_dir = new_work_dir_path(spark, "profile")
    profile = jobs.profile_baseline(baseline_users(spark, data_dir), output_dir)
    return jobs.compare_with_profile(
        profile, table(spark, data_dir, "fresh_users"), output_dir
    )


def mean_shift_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shift in each feature's mean, in baseline standard deviations."""
    return drift.mean_shift_drift(
        baseline_users(spark, data_dir), _load_fresh_users(spark, data_dir)
    )


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the drifted features and flag whether the drift ratio exceeds the threshold."""
    return drift.drift_summary(ks_drift(spark, data_dir))


def weekly_drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize week-over-week drift in user features."""
    return drift.weekly_drift_summary(cleaned_events(spark, data_dir))


def performance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's metrics on newly labelled users with its baseline metrics."""
    outcomes = get_known_outcomes(table(spark, data_dir, "churn_outcomes"))
    labelled_users = _load_fresh_users(spark, data_dir).join(outcomes, USER_COL)
    return performance.performance_drift(
        labelled_users, load_all_packages(spark, data_dir)
    )


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a retraining recommendation per model, based on performance drift and data drift."""
    return jobs.monitor_models(
        load_all_packages(spark, data_dir),
        table(spark, data_dir, "fresh_users"),
        table(spark, data_dir, "churn_outcomes"),
        new_work_dir_path(spark, "monitoring"),
        baseline_users(spark, data_dir),
    )


def daily_performance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served model's daily AUC and flag days when it degraded from the baseline."""
    return jobs.check_daily_performance(
        table(spark, data_dir, "served_scores"),
        table(spark, data_dir, "churn_outcomes"),
        load_all_packages(spark, data_dir),
        new_work_dir_path(spark, "daily-check"),
    )


def backtest_packaged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production model at every past weekly cutoff."""
    snapshots = build_weekly_snapshots(cleaned_events(spark, data_dir))
    return performance.backtest(snapshots, package(spark, data_dir).model)


def retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check logistic models for drift on the latest event files and retrain those flagged."""
    output_dir = new_work_dir_path(spark, "retraining")
    events = load_event_log(spark, get_table_path(data_dir, "event_lines"), output_dir)
    packages = load_all_packages(spark, data_dir)
    baseline = baseline_users(spark, data_dir)
    return retraining.retrain_on_drift(events, packages, output_dir, baseline)


def weekly_retrain_and_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor, retrain and redeploy the production model, returning one row per weekly run."""
    weekly_runs = _create_weekly_pipeline(spark, data_dir).follow_log(
        raw_events(spark, data_dir)
    )
    return weekly_runs.withColumnRenamed("week", "week_start")


def weekly_retrain_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retraining pipeline on new event files, returning one row per Sunday run."""
    lines = read_lines(spark, get_table_path(data_dir, "event_lines"))
    weekly_runs = _create_weekly_pipeline(spark, data_dir).follow_files(lines)
    count_cols = "users", "events", "churned", "validation_users"
    result_cols = (
        "live_since",
        "old_f1",
        "degraded",
        "drift_ratio",
        "new_f1",
        "deployed",
    )
    return weekly_runs.select(
        weekly_runs.week.alias("run_date"), *count_cols, *result_cols
    )


def monitor_from_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature drift and retraining recommendations from only event files and packages."""
    output_dir = new_work_dir_path(spark, "package-monitoring")
    baseline = materialize(training_data(spark, data_dir).split(TRAIN))
    for model_package in load_all_packages(spark, data_dir):
        save_package(
            spark, replace(model_package, baseline=baseline), f"{output_dir}/packages"
        )
    events = load_event_log(spark, get_table_path(data_dir, "event_lines"), output_dir)
    return jobs.monitor_event_log(
        events, load_packages(spark, f"{output_dir}/packages"), output_dir
    )


def _create_weekly_pipeline(
    spark: SparkSession, data_dir: str
) -> WeeklyRetrainingPipeline:
    output_dir = new_work_dir_path(spark, "weekly-cycles")
    return WeeklyRetrainingPipeline(
        package(spark, data_dir), output_dir, baseline_users(spark, data_dir)
    )


def _load_fresh_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_users(table(spark, data_dir, "fresh_users"))
