"""Queries over tracking records: one row per parameter or metric that a training run logged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, struct, when

from lapsewatch.functions.numeric import null_as_false, is_finite

ENTRY_KEY = ("run_id", "kind", "item")
SELECTION_METRIC = "val_f1"

_ENTRY_VALUE_COLUMNS = (
    "record_id",
    "parent_run_id",
    "run_name",
    "param_value",
    "metric_value",
)


def to_run_entries(records: DataFrame) -> DataFrame:
    """Convert deduplicated records to entries with ``times_logged`` 1. NaN metrics become null."""
    metric = col("metric_value")
    return records.withColumn("metric_value", when(~isnan(metric), metric)).select(
        *ENTRY_KEY, *_ENTRY_VALUE_COLUMNS, lit(1).cast("bigint").alias("times_logged")
    )


def current_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each run, kind and item, even if its value is null."""
    return (
        entries.groupBy(*ENTRY_KEY)
        .agg(
            F.max(struct(*_ENTRY_VALUE_COLUMNS)).alias("last"),
            F.sum("times_logged").alias("times_logged"),
        )
        .select(*ENTRY_KEY, "last.*", "times_logged")
    )


def select_best_runs(records: DataFrame, metric: str = SELECTION_METRIC) -> DataFrame:
    """Select the child run with the highest metric per parent run; ties go to the earliest.

    A child run counts as successful if its latest value for the metric is finite.
    """
    is_selection_metric = (col("kind") == "metric") & (col("item") == metric)
    latest_metric = F.max(
        when(is_selection_metric, struct("record_id", "metric_value", "run_name"))
    )
    succeeded = null_as_false(is_finite("last.metric_value"))
    sort_key = when(succeeded, struct(-col("last.metric_value"), "run_id", "last"))
    return (
        records.filter(col("parent_run_id").isNotNull())
        .groupBy("parent_run_id", "run_id")
        .agg(latest_metric.alias("last"))
        .groupBy("parent_run_id")
        .agg(
            count("*").alias("children"),
            count_if(succeeded).alias("successes"),
            F.min(sort_key).alias("best"),
        )
        .withColumns(
            {
                "best_run_id": col("best.run_id"),
                "best_run_name": col("best.last.run_name"),
                f"best_{metric}": col("best.last.metric_value"),
            }
        )
        .drop("best")
    )
