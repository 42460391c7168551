"""Persist a store's latest event time, to avoid scanning stored events for it."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.labels import latest_ts
from lapsewatch.sources.files import VersionedDocument


class EventClock:
    """An event-time high-water mark. ``now`` is None until the first timestamped event.

    A store advances its clock after all other writes for a batch, so that a batch replayed
    after a restart starts from the same timestamp.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stored = VersionedDocument(spark, path)
        self.now = self._stored.read()["latest_ts"] if self._stored.version() else None

    def after(self, events: DataFrame) -> int | None:
        """Return the high-water mark including ``events``, without advancing the clock."""
        return max(
            (ts for ts in (self.now, latest_ts(events)) if ts is not None), default=None
        )

    def move_to(self, ts: int | None) -> None:
        """Persist ``ts`` as the high-water mark."""
        if ts != self.now:
            self._stored.publish({"latest_ts": ts})
            self.now = ts
