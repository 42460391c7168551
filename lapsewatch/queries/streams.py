"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch import schema
from lapsewatch.queries.inputs import baseline_users, package, get_table_path
from lapsewatch.session import new_work_dir_path
from lapsewatch.sources.event_log import accepted_events
from lapsewatch.sources.inputs import stream_lines, stream_table
from lapsewatch.sources.tables import ManifestTable
from lapsewatch.stores.features import RecentFeatureStore
from lapsewatch.stores.labels import LabelStore
from lapsewatch.stores.performance import PerformanceStore
from lapsewatch.streaming import events, monitoring, scoring


def stream_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream over JSON lines and return the accepted events."""
    output_dir = new_work_dir_path(spark, "clean-stream")
    lines_df = stream_lines(spark, get_table_path(data_dir, "event_lines"))
    events.start_cleaning(lines_df, output_dir).awaitTermination()
    output_schema = (
        f"{schema.EVENT_SCHEMA}, gender string, datetime timestamp, status string"
    )
    return accepted_events(
        spark.read.schema(output_schema).parquet(f"{output_dir}/lines")
    )


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's lifetime features from the event stream."""
    output_dir = new_work_dir_path(spark, "feature-stream")
    events.start_user_features(
        _read_event_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return ManifestTable(spark, f"{output_dir}/users").read()


def stream_recent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features over the last 24 hours of the event stream."""
    output_dir = new_work_dir_path(spark, "recent-stream")
    events.start_recent_features(
        _read_event_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return RecentFeatureStore(spark, output_dir).read()


def stream_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn labels from the event stream."""
    output_dir = new_work_dir_path(spark, "label-stream")
    events.start_churn_labels(
        _read_event_stream(spark, data_dir), output_dir
    ).awaitTermination()
    return LabelStore(spark, output_dir).read()


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request in the request stream with the production model."""
    output_dir = new_work_dir_path(spark, "scoring-stream")
    requests_df = _read_table_stream(
        spark, data_dir, "score_requests", schema.REQUEST_SCHEMA
    )
    scoring.start_scoring(
        requests_df, package(spark, data_dir), output_dir
    ).awaitTermination()
    reader = spark.read.schema(f"{scoring.RESPONSE_SCHEMA}, verdict string")
    processed_df = reader.parquet(f"{output_dir}/requests")
    return processed_df.filter(processed_df.verdict == scoring.ANSWERED).drop("verdict")


def stream_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per model from streams of predictions and late-arriving outcomes."""
    output_dir = new_work_dir_path(spark, "performance-stream")
    scores_df = _read_table_stream(
        spark, data_dir, "served_scores", schema.SERVED_SCORE_SCHEMA
    )
    outcomes_df = _read_table_stream(
        spark, data_dir, "churn_outcomes", schema.OUTCOME_SCHEMA
    )
    monitoring.start_model_performance(
        scores_df, outcomes_df, output_dir
    ).awaitTermination()
    return PerformanceStore(spark, output_dir).read()


def stream_payload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily drift of each request feature against the training baseline."""
    output_dir = new_work_dir_path(spark, "payload-stream")
    requests_df = _read_table_stream(
        spark, data_dir, "score_requests", schema.REQUEST_SCHEMA
    )
    baseline_df = baseline_users(spark, data_dir)
    monitoring.start_payload_drift(
        requests_df, baseline_df, output_dir
    ).awaitTermination()
    return ManifestTable(spark, f"{output_dir}/drift").read()


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema_ddl: str
) -> DataFrame:
    return stream_table(spark, get_table_path(data_dir, name), schema_ddl)


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table_stream(spark, data_dir, "listen_events", schema.EVENT_SCHEMA)
