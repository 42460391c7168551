"""Incrementally updated per-user features, over the user's lifetime or a sliding window."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, isnotnull, lit

from lapsewatch.functions.event_time import DAY_MS, HOUR_MS
from lapsewatch.functions.numeric import floor_div
from lapsewatch.operators import features, tallies
from lapsewatch.schema import FEATURES, USER_COL
from lapsewatch.session import BROADCAST_ROWS, materialize
from lapsewatch.sources.deliveries import DELIVERY_COL
from lapsewatch.sources.tables import Delivery, ManifestTable
from lapsewatch.stores.clock import EventClock

_LAST = "last_delivery"
_HOUR = "epoch_hour"


class FeatureStore:
    """Lifetime features that match a full recompute, regardless of how the log was batched.

    ``users`` has one row per user: the features, and the summary that the next batch is merged
    into. ``tallies`` stores each batch's partial aggregates, which record the sessions and pages
    already counted. These are separate rows, so row size does not grow with a user's activity.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._tallies = ManifestTable(
            spark, f"{path}/tallies", partition_by=DELIVERY_COL
        )
        self._users = ManifestTable(spark, f"{path}/users")

    def merge(self, events: DataFrame) -> None:
        """Merge cleaned events whose ``delivery`` column holds their batch date or number.

        All new batches are aggregated in one pass, then merged into the feature table one at a
        time, oldest first. After an interruption, the next call resumes from the first
        uncommitted batch. Replaying a batch is a no-op, but its event count must be unchanged.
        """
        partials_df = self._tallies.replace_partitions(self._new_tallies(events))
        for batch_id in self._tallies.parts():
            if not self._users.has_applied(batch_id):
                self._add_to_users(self._tallies.read_part(batch_id), batch_id)
        if not self._users.exists():
            self._add_to_users(partials_df, None)

    def read(self) -> DataFrame:
        """Return each user's features and the latest batch that updated them."""
        return self._users.read().select(USER_COL, *FEATURES, _LAST)

    def _add_to_users(self, partials_df: DataFrame, batch_id: str | None) -> None:
        summaries = tallies.partials_to_summaries(
            partials_df.withColumnRenamed(DELIVERY_COL, _LAST), [USER_COL, _LAST]
        )
        self._users.merge(summaries, [USER_COL], _aggregate_summaries, batch_id)

    def _new_tallies(self, events: DataFrame) -> DataFrame:
        """Return partial aggregates for new batches, excluding distinct values already counted."""
        if not self._tallies.exists():
            return tallies.aggregate_events_by_period(events, DELIVERY_COL)
        is_replayed = col(DELIVERY_COL).cast("string").isin(self._tallies.parts())
        self._require_unchanged(events.filter(is_replayed))
        new_events = events.filter(~is_replayed)
        # If there are too many users to broadcast, filtering by user would cost an extra shuffle.
        can_broadcast = (
            new_events.agg(approx_count_distinct(USER_COL)).first()[0] <= BROADCAST_ROWS
        )
        prior_partials_df = (
            self._tallies.read_matching(new_events.select(USER_COL))
            if can_broadcast
            else self._tallies.read()
        )
        return tallies.aggregate_events_by_period(
            new_events, DELIVERY_COL, prior_partials_df
        )

    def _require_unchanged(self, replayed_events: DataFrame) -> None:
        replayed_counts = dict(replayed_events.groupBy(DELIVERY_COL).count().collect())
        stored_df = self._tallies.read().filter(
            col(DELIVERY_COL).isin(*replayed_counts)
        )
        for batch_id, stored_count in (
            stored_df.groupBy(DELIVERY_COL).sum("total_events").collect()
        ):
            if stored_count != replayed_counts[batch_id]:
                raise ValueError(
                    f"Delivery {batch_id} was merged with {stored_count} events, not {replayed_counts[batch_id]}"
                )


class RecentFeatureStore:
    """Features over a sliding window that ends at the latest event time, not wall-clock time.

    ``events`` and their partial aggregates in ``tallies`` are partitioned by hour, and compaction
    drops expired hours. Each batch recomputes only users with new or expired events, from the
    aggregates of the full hours and the raw events of the hour in which the window starts. In
    ``users``, a user with no events left in the window has null features until the next compaction.
    """

    def __init__(self, spark: SparkSession, path: str, window_ms: int = DAY_MS):
        self._events = ManifestTable(spark, f"{path}/events", partition_by=_HOUR)
        self._tallies = ManifestTable(spark, f"{path}/tallies", partition_by=_HOUR)
        self._users = ManifestTable(spark, f"{path}/users")
        self._clock = EventClock(spark, f"{path}/clock")
        self._window_ms = window_ms

    def merge(self, events: DataFrame, batch_id: Delivery) -> None:
        """Merge a batch of cleaned events, advance the window and upsert the features."""
        window_end = self._clock.after(events)
        start = self._start(window_end)
        new_events = events.select(
            *features.get_feature_source_columns(events),
            _hour_bucket(col("ts")).alias(_HOUR),
        )
        new_events = new_events.filter(col("ts") > start)
        self._events.append(new_events, batch_id)
        self._tallies.append(
            tallies.aggregate_events(new_events, [USER_COL, _HOUR]), batch_id
        )

        expired_events = self._events.read().filter(
            _time_range_filter(self._start(self._clock.now), start)
        )
        affected_users = materialize(
            new_events.select(USER_COL)
            .union(expired_events.select(USER_COL))
            .distinct()
        )
        features_df = affected_users.join(
            self._features(affected_users, start), USER_COL, "left"
        )
        self._users.upsert(features_df, [USER_COL], batch_id, keep=_filter_active_users)
        self._clock.move_to(window_end)
        for table in (self._events, self._tallies):
            table.compact_if_due(
                lambda df: df.filter(col(_HOUR) >= _hour_bucket(start))
            )

    def read(self) -> DataFrame:
        """Return the features of users active in the window, which ends at ``as_of_ts``."""
        window_end = lit(self._clock.now).cast("bigint")
        return _filter_active_users(self._users.read()).select(
            USER_COL, window_end.alias("as_of_ts"), *FEATURES
        )

    def _start(self, window_end: int | None) -> Column:
        return lit(window_end).cast("bigint") - self._window_ms

    def _features(self, users: DataFrame, start: Column) -> DataFrame:
        full_hour_partials = self._tallies.read_matching(users).filter(
            col(_HOUR) > _hour_bucket(start)
        )
        first_hour_events = self._events.read_matching(users).filter(
            col(_HOUR) == _hour_bucket(start)
        )
        first_hour_partials = tallies.aggregate_events(
            first_hour_events.filter(col("ts") > start)
        )
        merged_partials = tallies.merge_partial_aggregates(
            full_hour_partials.drop(_HOUR).unionByName(first_hour_partials)
        )
        return features.with_derived_features(
            tallies.finalize_aggregates(merged_partials)
        ).select(USER_COL, *FEATURES)


def _hour_bucket(ts: Column) -> Column:
    return floor_div(ts, HOUR_MS)


def _time_range_filter(start: Column, end: Column) -> Column:
    """Return a predicate for ``start < ts <= end`` that allows partition pruning by hour."""
    return col(_HOUR).between(_hour_bucket(start), _hour_bucket(end)) & col(
        "ts"
    ).between(start + 1, end)


def _filter_active_users(users: DataFrame) -> DataFrame:
    return users.filter(isnotnull("total_events"))


def _aggregate_summaries(summaries: DataFrame) -> DataFrame:
    totals_df = summaries.groupBy(USER_COL).agg(
        *tallies.summary_merge_aggs(), F.max(_LAST).alias(_LAST)
    )
    return features.with_derived_features(tallies.with_busiest_hour(totals_df))
