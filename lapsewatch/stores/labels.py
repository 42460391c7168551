"""Churn labels that are updated incrementally as the cutoff advances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lapsewatch.functions.event_time import DAY_MS
from lapsewatch.functions.numeric import floor_div
from lapsewatch.operators.cleaning import filter_timestamped_events
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule
from lapsewatch.schema import LABEL_COL, USER_COL
from lapsewatch.sources.tables import Delivery, ManifestTable
from lapsewatch.stores.clock import EventClock

_LAST_ACTIVITY_COL = "last_activity_ts"


class LabelStore:
    """Labels that match a full recompute, even with late or duplicate events.

    The cutoff never decreases, so ``labels`` only needs each user's latest event at or before it.
    ``pending`` buffers the event times after the cutoff, partitioned by day. It is append-only,
    and compaction drops the rows that the cutoff has passed.
    """

    def __init__(
        self, spark: SparkSession, path: str, rule: LabelRule = DEFAULT_LABEL_RULE
    ):
        self._pending = ManifestTable(spark, f"{path}/pending", partition_by="day")
        self._labels = ManifestTable(spark, f"{path}/labels")
        self._clock = EventClock(spark, f"{path}/clock")
        self._rule = rule

    def merge(self, events: DataFrame, batch_id: Delivery) -> None:
        """Merge a batch of cleaned events and upsert the labels that may have changed."""
        new_events = filter_timestamped_events(events).select(USER_COL, "ts")
        ts = col("ts")
        max_ts = self._clock.after(new_events)
        old_cutoff, new_cutoff = map(self._rule.cutoff_for, (self._clock.now, max_ts))
        cutoff = lit(new_cutoff).cast("bigint")

        def compute_labels(activity_df: DataFrame) -> DataFrame:
            label = self._rule.label(F.max(_LAST_ACTIVITY_COL), cutoff).alias(LABEL_COL)
            return activity_df.groupBy(USER_COL).agg(
                F.max(_LAST_ACTIVITY_COL).alias(_LAST_ACTIVITY_COL), label
            )

        updates_df = new_events.filter(ts <= cutoff)
        if self._clock.now is not None and new_cutoff > old_cutoff:
            updates_df = updates_df.union(self._overtaken(old_cutoff, new_cutoff))
        pending_df = new_events.filter(ts > cutoff).withColumn(
            "day", floor_div(ts, DAY_MS)
        )
        self._pending.append(pending_df, batch_id)
        self._labels.merge(
            compute_labels(updates_df.toDF(USER_COL, _LAST_ACTIVITY_COL)),
            [USER_COL],
            compute_labels,
            batch_id,
        )
        self._clock.move_to(max_ts)
        self._pending.compact_if_due(lambda df: df.filter(ts > cutoff))

    def read(self) -> DataFrame:
        """Return the label and last activity of each user as of the current cutoff."""
        return self._labels.read()

    def _overtaken(self, old_cutoff: int, new_cutoff: int) -> DataFrame:
        """Return pending events between the cutoffs and newly inactive users' last activity."""
        partition_filter = col("day").between(
            old_cutoff // DAY_MS, new_cutoff // DAY_MS
        )
        due_events = self._pending.read().filter(
            partition_filter & col("ts").between(old_cutoff + 1, new_cutoff)
        )
        inactivity_cutoff = new_cutoff - self._rule.threshold_days * DAY_MS
        inactive_users = self._labels.read().filter(
            (col(LABEL_COL) == 0) & (col(_LAST_ACTIVITY_COL) < inactivity_cutoff)
        )
        return due_events.select(USER_COL, "ts").union(
            inactive_users.select(USER_COL, _LAST_ACTIVITY_COL)
        )
