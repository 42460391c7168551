"""Descriptions of the raw log and of the feature table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import correlation, profiling, sketches
from lapsewatch.plans import exploration
from lapsewatch.queries.inputs import (
    baseline_users,
    cleaned_events,
    raw_events,
    get_table_path,
)
from lapsewatch.schema import FEATURES, LABEL_COL, USER_COL
from lapsewatch.session import new_work_dir_path
from lapsewatch.sources.inputs import read_lines


def explore_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exploratory analysis on the raw log and return the report's summary metrics."""
    output_dir = new_work_dir_path(spark, "exploration")
    return exploration.explore_event_log(raw_events(spark, data_dir), output_dir)


def profile_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data types, missing values and numeric statistics of each raw JSON field."""
    lines = read_lines(spark, get_table_path(data_dir, "event_lines"))
    return exploration.profile_json_log(lines, new_work_dir_path(spark, "json-profile"))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, distinct users and distinct pages in the raw log."""
    events = raw_events(spark, data_dir)
    event_counts = profiling.count_events_by(events, [USER_COL, "page"])
    return profiling.dataset_overview(event_counts, len(events.columns))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the raw log's numeric columns."""
    return profiling.describe_numeric(raw_events(spark, data_dir))


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for the raw log's numeric columns."""
    return profiling.describe_numeric_approx(raw_events(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw log."""
    return profiling.missing_values(raw_events(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most visited pages."""
    return profiling.top_pages(_count_events_by(spark, data_dir, "page"))


def level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of events by subscription level."""
    return profiling.level_distribution(_count_events_by(spark, data_dir, "level"))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last subscription level."""
    return profiling.user_level_history(raw_events(spark, data_dir))


def level_changers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with more than one distinct subscription level."""
    return profiling.level_changers(
        _count_events_by(spark, data_dir, USER_COL, "level")
    )


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily active users, daily sessions and rolling 30-day active users."""
    return sketches.active_users(cleaned_events(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label."""
    return correlation.correlation_matrix(
        baseline_users(spark, data_dir), (*FEATURES, LABEL_COL)
    )


def top_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten features most strongly correlated with churn."""
    return correlation.top_label_correlations(baseline_users(spark, data_dir), FEATURES)


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated column pairs, where one column may be redundant."""
    return correlation.collinear_pairs(
        baseline_users(spark, data_dir), (*FEATURES, LABEL_COL)
    )


def _count_events_by(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return profiling.count_events_by(raw_events(spark, data_dir), columns)
