"""Queries for splitting, cleaning, balancing, scaling and auditing training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewatch.operators import leakage, preparation, sanitizing, splitting
from lapsewatch.plans import preparation as jobs
from lapsewatch.queries.inputs import (
    baseline_users,
    cleaned_events,
    table,
    training_data,
)
from lapsewatch.schema import FEATURES, TRAIN, USER_COL
from lapsewatch.session import new_work_dir_path


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users into train, validation and test sets of exact sizes, ordered by user ID."""
    return splitting.ordered_split(baseline_users(spark, data_dir).select(USER_COL))


def first_activity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users into train, validation and test sets, ordered by first event time."""
    return splitting.first_activity_split(cleaned_events(spark, data_dir))


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of splits, for each previously trained model."""
    return splitting.split_overlap(
        table(spark, data_dir, "holdout_scores"), ["model_name"]
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fresh users with no missing features and a known churn outcome."""
    users = table(spark, data_dir, "fresh_users")
    outcomes = table(spark, data_dir, "churn_outcomes")
    feature_cols = [name for name in users.columns if name in FEATURES]
    return sanitizing.drop_incomplete_rows(users, outcomes, feature_cols)


def sanitize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fresh users with all feature values coerced to finite numbers."""
    users = table(spark, data_dir, "fresh_users")
    return jobs.sanitize_export(users, new_work_dir_path(spark, "sanitize"))


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the train, validation and test sets, with weights and a balanced subset."""
    output_dir = new_work_dir_path(spark, "prepare")
    return jobs.prepare_training_sets(baseline_users(spark, data_dir), output_dir).rows


def training_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class counts for each prepared split."""
    return preparation.training_set_check(training_data(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the training set."""
    return preparation.class_weights(training_data(spark, data_dir))


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled sample of the training set with exactly equal class counts."""
    return preparation.balanced_sample(training_data(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features of all prepared users to z-scores using training set statistics."""
    output_dir = new_work_dir_path(spark, "standardize")
    return jobs.standardize_features(baseline_users(spark, data_dir), output_dir)


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag training features whose names suggest leakage or that are almost perfectly collinear."""
    users = splitting.split_by_id(baseline_users(spark, data_dir))
    return leakage.feature_leakage_audit(users.filter(col("split") == TRAIN), FEATURES)
