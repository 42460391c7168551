"""Streaming jobs over the event log. None uses a watermark, so late events are not dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.operators import features, tallies
from lapsewatch.operators.cleaning import (
    clean_events,
    parse_event_time,
    passes_cleaning_rules,
)
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule
from lapsewatch.schema import FEATURES, USER_COL
from lapsewatch.sources.event_log import REJECTED, parse_event_lines
from lapsewatch.sources.tables import ManifestTable
from lapsewatch.stores.features import RecentFeatureStore
from lapsewatch.stores.labels import LabelStore
from lapsewatch.streaming.runner import (
    with_materialized_batch,
    start_stream,
    build_stream_writer,
)


def start_cleaning(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Parse and clean event files as they arrive.

    Writes Parquet to the ``lines`` folder, partitioned by status: 'accepted' for cleaned events
    and 'rejected' for quarantined records. The other event streams can use it as their source.
    """
    parsed_df = parse_event_lines(lines)
    filtered_df = parsed_df.filter(
        (col("status") == REJECTED) | passes_cleaning_rules(parsed_df)
    )
    writer = build_stream_writer(parse_event_time(filtered_df), output, interval)
    return writer.format("parquet").partitionBy("status").start(f"{output}/lines")


def start_user_features(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's lifetime features in the ``users`` table.

    The state store holds one fixed-size summary per user, and only updated summaries are emitted.
    Each micro-batch writes just those rows, unless the table is due for compaction.
    """
    table = ManifestTable(events.sparkSession, f"{output}/users")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df, [USER_COL], batch_id)

    partial_summaries = tallies.partials_to_summaries(
        tallies.aggregate_event_stream(clean_events(events))
    )
    summaries = partial_summaries.groupBy(USER_COL).agg(*tallies.summary_merge_aggs())
    features_df = features.with_derived_features(
        tallies.with_busiest_hour(summaries)
    ).select(USER_COL, *FEATURES)
    return start_stream(
        features_df, with_materialized_batch(upsert_batch), output, interval, "update"
    )


def start_recent_features(
    events: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain features over a sliding 24-hour event-time window."""
    store = RecentFeatureStore(events.sparkSession, output)
    return start_stream(clean_events(events), store.merge, output, interval)


def start_churn_labels(
    events: DataFrame,
    output: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain churn labels, marking inactive users as churned when the cutoff advances."""
    store = LabelStore(events.sparkSession, output, rule)
    return start_stream(clean_events(events), store.merge, output, interval)
