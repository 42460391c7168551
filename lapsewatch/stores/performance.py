"""Daily model performance metrics, updated as late outcomes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, to_date, when

from lapsewatch.functions.numeric import is_binary
from lapsewatch.operators.metrics import (
    CONFUSION_CELLS,
    to_scored_table,
    confusion_cell_conditions,
    with_binary_metrics,
)
from lapsewatch.operators.reshape import named
from lapsewatch.schema import LABEL_COL, USER_COL
from lapsewatch.session import materialize
from lapsewatch.sources.tables import Delivery, ManifestTable

_MODEL_DAY_KEYS = ("model_name", "served_date")


class PerformanceStore:
    """Joins predictions to outcomes, regardless of arrival order or delay.

    ``outcomes`` stores every user's outcome, ``waiting`` the predictions that arrived before their
    outcome, and ``metrics`` the confusion counts. Each pair is joined once, in the batch where its
    second record arrives. Predictions are pre-aggregated by user, model and day before any join,
    so a frequently scored user produces few rows and does not skew the join.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._outcomes = ManifestTable(spark, f"{path}/outcomes")
        self._waiting = ManifestTable(spark, f"{path}/waiting")
        self._metrics = ManifestTable(spark, f"{path}/metrics")

    def merge(
        self, predictions: DataFrame, outcomes: DataFrame, batch_id: Delivery
    ) -> None:
        """Merge served predictions and known outcomes, already deduplicated across batches."""
        self._outcomes.append(outcomes, batch_id)
        prediction_counts = (
            predictions.filter(col(USER_COL).isNotNull() & is_binary("prediction"))
            .groupBy(
                "model_name",
                to_date("served_at").alias("served_date"),
                USER_COL,
                "prediction",
            )
            .agg(count("*").alias("times"))
        )
        known_outcomes = self._outcomes.read_matching(
            prediction_counts.select(USER_COL)
        )
        prediction_counts = materialize(
            prediction_counts.join(known_outcomes, USER_COL, "left")
        )
        matched_df = prediction_counts.filter(isnotnull(LABEL_COL))
        if self._waiting.exists():
            resolved_df = self._waiting.read_matching(outcomes.select(USER_COL))
            matched_df = matched_df.unionByName(resolved_df.join(outcomes, USER_COL))
        confusion_cols = {
            cell: when(condition, col("times")).otherwise(0)
            for cell, condition in confusion_cell_conditions().items()
        }
        counts = materialize(
            _aggregate_metrics(
                to_scored_table(matched_df).select(
                    *_MODEL_DAY_KEYS, *named(confusion_cols)
                )
            )
        )
        self._metrics.merge(counts, _MODEL_DAY_KEYS, _aggregate_metrics, batch_id)
        self._waiting.append(
            prediction_counts.filter(isnull(LABEL_COL)).drop(LABEL_COL), batch_id
        )
        # Each outcome arrives only once, so matched predictions can safely stay until compaction.
        self._waiting.compact_if_due(
            lambda df: df.join(self._outcomes.read(), USER_COL, "anti")
        )
        self._outcomes.compact_if_due()

    def read(self) -> DataFrame:
        """Return confusion counts and metrics per model and serving date."""
        return self._metrics.read()


def _aggregate_metrics(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy(*_MODEL_DAY_KEYS).agg(
        *[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS]
    )
    return with_binary_metrics(totals_df).drop("samples")
