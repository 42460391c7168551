"""Jobs that incrementally upsert a table into stored results, one batch at a time."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lapsewatch.operators.cleaning import clean_events
from lapsewatch.operators.reshape import require_columns
from lapsewatch.operators.scoring import latest_risk
from lapsewatch.schema import USER_COL
from lapsewatch.sources.deliveries import DELIVERY_COL, deliveries, delivery_date
from lapsewatch.sources.tables import ManifestTable
from lapsewatch.stores.features import FeatureStore
from lapsewatch.stores.runs import RunStore


def upsert_user_features(
    events: DataFrame, output: str, open_week: date | None = None
) -> DataFrame:
    """Merge a raw event log into the feature store by arrival week, including late events.

    Each week is merged only once. If the log is still growing, set ``open_week`` to the Monday
    of the incomplete week to defer that week to a later run.
    """
    require_columns(events, ["received_at"], "event log")
    cleaned = clean_events(events).withColumn(
        DELIVERY_COL, delivery_date("received_at", "week")
    )
    store = FeatureStore(events.sparkSession, output)
    store.merge(cleaned.filter(col(DELIVERY_COL) < open_week) if open_week else cleaned)
    return store.read()


def upsert_latest_risk(served_scores: DataFrame, output: str) -> DataFrame:
    """Upsert weekly batches of served scores into ``latest_risk``, keyed by model and user.

    The latest score per key is kept, so duplicate and out-of-order scores are safe.
    """
    table = ManifestTable(served_scores.sparkSession, f"{output}/latest_risk")
    scores = served_scores.select(
        "model_name", USER_COL, "score_id", "served_at", "score"
    )
    for batch_df in _split_into_nonempty_batch_sequence(scores, "served_at", "week"):
        table.merge(batch_df, ["model_name", USER_COL], latest_risk)
    return table.read()


def upsert_run_log(records: DataFrame, output: str) -> DataFrame:
    """Upsert monthly batches of tracking records into each run's current parameters and metrics."""
    store = RunStore(records.sparkSession, f"{output}/run_log")
    for batch_df in _split_into_nonempty_batch_sequence(records, "logged_at", "month"):
        store.merge(batch_df)
    return store.read()


def _split_into_nonempty_batch_sequence(
    df: DataFrame, arrival_col: str, period: str
) -> Iterator[DataFrame]:
    """Yield one batch per period, or ``df`` itself if empty so the target table is still created."""
    batch_df = None
    for _, batch_df in deliveries(df, arrival_col, period):
        yield batch_df
    if batch_df is None:
        yield df
