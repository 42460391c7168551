"""Queries for event log ingestion, cleaning and churn labelling."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import cleaning, experiments, labels
from lapsewatch.plans import events as jobs
from lapsewatch.plans.exploration import estimate_survival
from lapsewatch.queries.inputs import cleaned_events, raw_events, table, get_table_path
from lapsewatch.schema import USER_COL
from lapsewatch.session import new_work_dir_path, create_small_df, repartition_if_needed
from lapsewatch.sources.event_log import parse_event_lines, get_rejected_lines
from lapsewatch.sources.inputs import read_lines

_CORE_COLUMNS = (USER_COL, "ts", "page", "session_id", "level")


def ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job on the raw JSON lines and return the typed events it writes."""
    lines = read_lines(spark, get_table_path(data_dir, "event_lines"))
    return jobs.ingest_event_log(lines, new_work_dir_path(spark, "ingest"))


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that fail to parse as events, with the rejection reason."""
    lines = repartition_if_needed(
        read_lines(spark, get_table_path(data_dir, "event_lines"))
    )
    return get_rejected_lines(parse_event_lines(lines))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with the event time parsed into a timestamp column."""
    return cleaning.parse_event_time(raw_events(spark, data_dir).select(*_CORE_COLUMNS))


def drop_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw events with a null user ID."""
    return cleaning.drop_missing_users(
        raw_events(spark, data_dir).select(*_CORE_COLUMNS)
    )


def drop_leaky_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw events whose page would leak the churn label."""
    return cleaning.drop_leaky_pages(raw_events(spark, data_dir).select(*_CORE_COLUMNS))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events with a null user ID or a label-leaking page, and parse the event time."""
    return cleaned_events(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped by each cleaning rule and summarize the remaining events."""
    return cleaning.cleaning_audit(raw_events(spark, data_dir))


def prediction_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned event timestamp and the prediction cutoff derived from it."""
    latest_ts = labels.latest_ts(cleaned_events(spark, data_dir))
    row = (latest_ts, labels.DEFAULT_LABEL_RULE.cutoff_for(latest_ts))
    return create_small_df(spark, [row], "latest_ts bigint, cutoff_ts bigint")


def events_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned events at or before the prediction cutoff."""
    return labels.events_as_of(cleaned_events(spark, data_dir).select(*_CORE_COLUMNS))


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest event timestamp at or before the cutoff."""
    return labels.last_activity(cleaned_events(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users as churned if they were inactive for more than 30 days as of the cutoff."""
    return labels.churn_labels(cleaned_events(spark, data_dir))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every user in the cleaned log; users first seen after the cutoff default to active."""
    events = cleaned_events(spark, data_dir)
    return labels.attach_labels(
        events.select(USER_COL).distinct(), labels.churn_labels(events)
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution for inactivity thresholds of 20 and 30 days."""
    return labels.class_distribution(cleaned_events(spark, data_dir), (20, 30))


def label_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churned users who returned after the cutoff, for thresholds of 10 to 60 days."""
    return labels.label_reversals(
        cleaned_events(spark, data_dir), labels.COMPARISON_THRESHOLDS_DAYS
    )


def retention_offer_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect of each retention offer on the churn rate."""
    accounts = table(spark, data_dir, "user_accounts")
    return experiments.offer_effects(accounts, churn_labels(spark, data_dir))


def churn_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for days to churn, by initial subscription level."""
    return estimate_survival(
        raw_events(spark, data_dir), new_work_dir_path(spark, "survival")
    )
