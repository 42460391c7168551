"""Heuristic checks for target leakage in features and model metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from lapsewatch.operators.correlation import collinear_pairs
from lapsewatch.operators.metrics import binary_metrics
from lapsewatch.operators.reshape import named
from lapsewatch.schema import TRAIN, VALIDATION
from lapsewatch.session import create_small_df

# Feature name substrings that suggest temporal information.
SUSPICIOUS_NAME_PARTS = (
    "date",
    "time",
    "ts_",
    "_at",
    "last_",
    "first_",
    "recent",
    "future",
)
DUPLICATE_CORRELATION_THRESHOLD = 0.99

# Thresholds for suspicious results: near-perfect metrics, validation accuracy well above train
# accuracy, or high accuracy with almost no gap between the two.
NEAR_PERFECT_THRESHOLD = 0.98
MAX_VALIDATION_LEAD = 0.02
MIN_TRAIN_VAL_GAP = 0.01
HIGH_ACCURACY_THRESHOLD = 0.8


def feature_leakage_audit(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """List features with suspicious names and feature pairs with near-perfect correlation."""
    name_findings = [
        ("name", feature, matches[0], None)
        for feature in features
        if (
            matches := [
                part for part in SUSPICIOUS_NAME_PARTS if part in feature.lower()
            ]
        )
    ]
    correlation_findings = collinear_pairs(
        train_df, features, DUPLICATE_CORRELATION_THRESHOLD
    ).select(lit("correlation"), "column_a", "column_b", F.abs("r"))
    schema = "finding string, feature string, detail string, abs_r double"
    return create_small_df(train_df.sparkSession, name_findings, schema).union(
        correlation_findings
    )


def score_leakage_flags(scored_df: DataFrame) -> DataFrame:
    """Flag models whose train and validation metrics suggest target leakage."""
    metric_aggs = {
        f"{prefix}_{metric}": F.max(when(col("split") == split, col(metric)))
        for metric in ("accuracy", "f1")
        for prefix, split in (("train", TRAIN), ("val", VALIDATION))
    }
    train_accuracy = col("train_accuracy")
    val_accuracy = col("val_accuracy")
    flags = {
        "high_accuracy": greatest(train_accuracy, val_accuracy)
        >= NEAR_PERFECT_THRESHOLD,
        "high_f1": greatest("train_f1", "val_f1") >= NEAR_PERFECT_THRESHOLD,
        "validation_better": val_accuracy > train_accuracy + MAX_VALIDATION_LEAD,
        "no_gap": (train_accuracy - val_accuracy < MIN_TRAIN_VAL_GAP)
        & (train_accuracy > HIGH_ACCURACY_THRESHOLD),
    }
    train_val_df = scored_df.filter(col("split").isin(TRAIN, VALIDATION))
    return (
        binary_metrics(train_val_df, ["model_name", "split"])
        .groupBy("model_name")
        .agg(*named(metric_aggs))
        .filter(train_accuracy.isNotNull() & val_accuracy.isNotNull())
        .withColumns(flags)
        .withColumn("suspected", greatest(*flags))
    )
