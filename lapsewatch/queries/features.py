"""Queries for per-user features: full history, point-in-time, weekly and incremental."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import features, history
from lapsewatch.operators.cleaning import REQUIRED_COLUMNS, clean_events
from lapsewatch.plans import events as jobs
from lapsewatch.plans import upserts
from lapsewatch.queries.inputs import cleaned_events, raw_events, table, get_table_path
from lapsewatch.session import new_work_dir_path


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 19 features for each user over all cleaned events."""
    return features.user_features(cleaned_events(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features and churn labels as of the prediction cutoff."""
    return features.point_in_time_features(cleaned_events(spark, data_dir))


def user_features_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user features from only the required timestamp, user ID and page columns."""
    minimal_events = raw_events(spark, data_dir).select(*REQUIRED_COLUMNS)
    return features.user_features(clean_events(minimal_events))


def user_features_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature row per registered account, using defaults for accounts with no events."""
    accounts = table(spark, data_dir, "user_accounts")
    return features.build_account_features(accounts, user_features(spark, data_dir))


def process_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, labelled feature table that the raw JSON lines give."""
    output_dir = new_work_dir_path(spark, "process")
    events, audit = jobs.load_event_log_with_audit(
        spark, get_table_path(data_dir, "event_lines"), output_dir
    )
    return jobs.process_event_log(events, output_dir, audit=audit)


def weekly_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored point-in-time features and labels of every past weekly cutoff."""
    return jobs.backfill_snapshots(
        raw_events(spark, data_dir), new_work_dir_path(spark, "backfill")
    )


def activity_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend of each user's weekly activity and engagement counts."""
    return history.activity_trends(cleaned_events(spark, data_dir))


def upsert_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table after merging the log in weekly deliveries."""
    output_dir = new_work_dir_path(spark, "feature-store")
    return upserts.upsert_user_features(raw_events(spark, data_dir), output_dir)
