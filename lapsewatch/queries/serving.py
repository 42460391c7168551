"""Queries for deploying model packages, scoring users and validating scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import payloads, scoring
from lapsewatch.plans import serving as jobs
from lapsewatch.plans import upserts
from lapsewatch.queries.inputs import load_all_packages, package, raw_events, table
from lapsewatch.schema import USER_COL
from lapsewatch.session import new_work_dir_path

LEGACY_MODEL = "legacy v1"


def deploy_model_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy each model package and return its metadata and score summary on ``fresh_users``."""
    packages = load_all_packages(spark, data_dir)
    users_df = table(spark, data_dir, "fresh_users")
    return jobs.deploy_packages(
        packages, users_df, new_work_dir_path(spark, "deployment")
    )


def score_user_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction, probability and risk level of ``fresh_users`` for every package."""
    packages = load_all_packages(spark, data_dir)
    users_df = table(spark, data_dir, "fresh_users")
    predictions_df = jobs.score_user_batch(
        users_df, packages, new_work_dir_path(spark, "batch-scores")
    )
    return predictions_df.drop("scored_at")


def score_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current churn risk of every user in the event log with the production model."""
    events_df = raw_events(spark, data_dir)
    prod_package = package(spark, data_dir)
    return jobs.score_event_log(
        events_df, prod_package, new_work_dir_path(spark, "log-scores")
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each scoring request has numeric values for all 19 features."""
    requests_df = table(spark, data_dir, "score_requests")
    return jobs.validate_requests(requests_df, new_work_dir_path(spark, "validation"))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each request's values with the feature order of the legacy model."""
    requests_df = payloads.deduplicate_requests(
        table(spark, data_dir, "score_requests")
    )
    return payloads.align_features(
        requests_df, package(spark, data_dir, LEGACY_MODEL).features
    )


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk level of each served score."""
    scores_df = scoring.deduplicate_scores(table(spark, data_dir, "served_scores"))
    return scoring.with_risk_level(scores_df).select(
        "score_id", USER_COL, "model_name", "risk_level"
    )


def upsert_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly batches of served scores and return the latest risk per user and model."""
    scores_df = table(spark, data_dir, "served_scores")
    return upserts.upsert_latest_risk(
        scores_df, new_work_dir_path(spark, "latest-risk")
    )
