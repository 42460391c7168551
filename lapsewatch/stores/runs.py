"""The run log: the current parameters and metrics of every training run."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.runs import ENTRY_KEY, to_run_entries, current_entries
from lapsewatch.sources.tables import ManifestTable


class RunStore:
    """Stores deduplicated tracking calls in ``records`` and the latest values in ``entries``."""

    def __init__(self, spark: SparkSession, path: str):
        self._records = ManifestTable(spark, f"{path}/records")
        self._entries = ManifestTable(spark, f"{path}/entries")

    def merge(self, records: DataFrame) -> None:
        """Merge tracking records, skipping any whose ``record_id`` is already stored."""
        new_records = records.dropDuplicates(["record_id"])
        if self._records.exists():
            existing_records = self._records.read_matching(records.select("record_id"))
            new_records = new_records.join(existing_records, "record_id", "left_anti")
        self._records.append(new_records)
        # Apply the part just appended, plus any that an interrupted job left unapplied.
        for part in self._records.parts():
            if not self._entries.has_applied(part):
                new_entries = to_run_entries(self._records.read_part(part))
                self._entries.merge(new_entries, ENTRY_KEY, current_entries, part)

    def records(self) -> DataFrame:
        """Return all distinct tracking records."""
        return self._records.read()

    def read(self) -> DataFrame:
        """Return one row per run, kind and item, with the run's parent and name."""
        return self._entries.read().drop("record_id")
