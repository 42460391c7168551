"""Survival analysis of time to churn, treating still-active users as right-censored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    product,
    sqrt,
    try_divide,
    when,
)

from lapsewatch.functions.event_time import DAY_MS
from lapsewatch.functions.numeric import floor_div
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule, events_as_of
from lapsewatch.schema import LABEL_COL, USER_COL

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def compute_user_lifetimes(
    events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Compute ``duration_days`` and the label for each user seen by the cutoff in a cleaned log.

    A lifetime ends when inactivity reaches the churn threshold, or otherwise at the cutoff. The
    ``segment`` is 'paid' if any event at the user's first timestamp was paid, otherwise 'other'.
    """
    is_paid = col("level") == "paid" if "level" in events.columns else lit(False)
    first_ts = F.min("ts")
    last_ts = F.max("ts")
    cutoff = col("cutoff_ts")
    label = rule.label(last_ts, cutoff)
    started_paid = F.min(when(is_paid, col("ts"))) == first_ts
    end_ts = when(label == 1, last_ts + rule.threshold_days * DAY_MS).otherwise(cutoff)
    return (
        events_as_of(events, rule)
        .groupBy(USER_COL, "cutoff_ts")
        .agg(
            when(started_paid, "paid").otherwise("other").alias("segment"),
            floor_div(end_ts - first_ts, DAY_MS).alias("duration_days"),
            label.alias(LABEL_COL),
        )
        .drop("cutoff_ts")
    )


def survival_curves(lifetimes: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves with Greenwood confidence intervals, per segment and for 'all'.

    Each window partition has at most one row per day, regardless of the number of users.
    """
    segment_window = Window.partitionBy("segment").orderBy("duration_days")
    churned = col("churned")
    at_risk = col("at_risk")
    survival = col("survival")
    forward_window = segment_window.rowsBetween(0, Window.unboundedFollowing)
    at_risk_count = F.sum(churned + col("censored")).over(forward_window)
    greenwood_sum = F.sum(try_divide(churned / at_risk, at_risk - churned)).over(
        segment_window
    )
    margin = CONFIDENCE_Z * col("std_error")
    return (
        lifetimes.withColumn("segment", explode(array(lit("all"), "segment")))
        .groupBy("segment", "duration_days")
        .agg(
            F.sum(LABEL_COL).alias("churned"),
            F.sum(1 - col(LABEL_COL)).alias("censored"),
        )
        .select(
            "segment",
            "duration_days",
            at_risk_count.alias("at_risk"),
            "churned",
            "censored",
        )
        .withColumn("survival", product(1 - churned / at_risk).over(segment_window))
        .withColumn(
            "std_error",
            when(survival > 0, survival * sqrt(greenwood_sum)).otherwise(0.0),
        )
        .withColumn("ci_lower", greatest(survival - margin, lit(0.0)))
        .withColumn("ci_upper", least(survival + margin, lit(1.0)))
    )
