"""Monitor deployed models for prediction quality and input drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, to_date
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.operators.drift import compute_feature_moments, with_mean_shift
from lapsewatch.operators.payloads import deduplicate_requests, validate_payloads
from lapsewatch.operators.reshape import unpivot_features
from lapsewatch.operators.sanitizing import get_known_outcomes
from lapsewatch.operators.scoring import deduplicate_scores
from lapsewatch.schema import FEATURES, LABEL_COL, USER_COL
from lapsewatch.session import materialize
from lapsewatch.sources.tables import ManifestTable
from lapsewatch.stores.performance import PerformanceStore
from lapsewatch.streaming.runner import with_materialized_batch, start_stream


def start_model_performance(
    predictions: DataFrame,
    outcomes: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily metrics per model from streams of predictions and late outcomes.

    Both streams are deduplicated using Spark's state store. ``PerformanceStore`` does the join,
    because a stream-stream join would retain every prediction indefinitely and put all of a
    user's predictions in one partition.
    """
    store = PerformanceStore(predictions.sparkSession, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_outcome = col(LABEL_COL).isNotNull()
        new_outcomes = batch_df.filter(is_outcome).select(USER_COL, LABEL_COL)
        store.merge(batch_df.filter(~is_outcome), new_outcomes, batch_id)

    combined_df = deduplicate_scores(predictions).unionByName(
        get_known_outcomes(outcomes), allowMissingColumns=True
    )
    return start_stream(
        combined_df, with_materialized_batch(merge_batch), output, interval
    )


def start_payload_drift(
    requests: DataFrame, baseline: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Compare the daily feature means of valid requests with the training baseline.

    The ``drift`` table has one row per day and feature. Late requests count toward their
    original request date.
    """
    table = ManifestTable(requests.sparkSession, f"{output}/drift")
    baseline_features = [name for name in FEATURES if name in baseline.columns]
    baseline_moments = materialize(compute_feature_moments(baseline, baseline_features))

    def write_drift(means_df: DataFrame, batch_id: int) -> None:
        drift_df = with_mean_shift(means_df, "daily_mean", baseline_moments)
        table.replace(
            drift_df.select(*means_df.columns, "drift_score", "drift"), batch_id
        )

    valid_df = validate_payloads(deduplicate_requests(requests)).filter("is_valid")
    daily_means = (
        unpivot_features(
            valid_df, FEATURES, keep=[to_date("requested_at").alias("request_date")]
        )
        .groupBy("request_date", "feature")
        .agg(count("*").alias("requests"), avg("value").alias("daily_mean"))
    )
    return start_stream(
        daily_means, with_materialized_batch(write_drift), output, interval, "complete"
    )
