"""Churn labels based on how long a user has been inactive before the prediction cutoff."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.event_time import DAY_MS
from lapsewatch.functions.numeric import null_as_false
from lapsewatch.schema import LABEL_COL, USER_COL

# Minimum and maximum churn rate at which labels are considered suitable for training.
SUITABLE_CHURN_RATE_RANGE = (0.05, 0.50)
# Candidate inactivity thresholds, in days, to compare before choosing one.
COMPARISON_THRESHOLDS_DAYS = (10, 20, 30, 45, 60)


@dataclass(frozen=True)
class LabelRule:
    """The prediction cutoff and inactivity threshold that define churn.

    The cutoff is ``cutoff_ts`` (epoch milliseconds) if given, otherwise ``horizon_days`` before
    the latest cleaned event. A user has churned if their last event up to the cutoff is strictly
    more than ``threshold_days`` before it.
    """

    horizon_days: int = 7
    threshold_days: int = 30
    cutoff_ts: int | None = None

    def __post_init__(self):
        if self.horizon_days < 0 or self.threshold_days < 0:
            raise ValueError(
                "The horizon and the inactivity threshold must not be negative"
            )

    def cutoff_for(self, latest_ts: int | None) -> int | None:
        """Return the cutoff for a log ending at ``latest_ts``.

        Returns None if the log has no timestamps and ``cutoff_ts`` is not set.
        """
        if self.cutoff_ts is not None or latest_ts is None:
            return self.cutoff_ts
        return latest_ts - self.horizon_days * DAY_MS

    def label(self, last_activity_ts: Column, cutoff_ts: Column) -> Column:
        """Return 1 if churned, otherwise 0. Users with no activity up to the cutoff get 0."""
        return null_as_false(
            last_activity_ts < cutoff_ts - self.threshold_days * DAY_MS
        ).cast("int")


DEFAULT_LABEL_RULE = LabelRule()


def latest_ts(events: DataFrame) -> int | None:
    """Return the latest event timestamp, or None if there are no timestamps."""
    return events.agg(F.max("ts")).first()[0]


def prediction_cutoff(
    events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> Column:
    """Return the cutoff for cleaned events as a literal, which enables predicate pushdown."""
    cutoff = (
        rule.cutoff_for(latest_ts(events)) if rule.cutoff_ts is None else rule.cutoff_ts
    )
    return lit(cutoff).cast("bigint")


def events_as_of(events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE) -> DataFrame:
    """Filter cleaned events to those at or before the cutoff and add a ``cutoff_ts`` column."""
    cutoff = prediction_cutoff(events, rule)
    return events.filter(col("ts") <= cutoff).withColumn("cutoff_ts", cutoff)


def last_activity(events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE) -> DataFrame:
    """Return each user's last event time up to the cutoff. Users first seen later are excluded."""
    return (
        events_as_of(events, rule)
        .groupBy(USER_COL, "cutoff_ts")
        .agg(F.max("ts").alias("last_activity_ts"))
    )


def churn_labels(events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE) -> DataFrame:
    """Label the users seen by the cutoff. Events after the cutoff do not affect the label."""
    label = rule.label(col("last_activity_ts"), col("cutoff_ts"))
    return last_activity(events, rule).withColumn(LABEL_COL, label)


def attach_labels(users: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join labels to users. Users without a label are treated as active."""
    return users.join(labels.select(USER_COL, LABEL_COL), USER_COL, "left").fillna(
        {LABEL_COL: 0}
    )


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and whether the balance is suitable for training."""
    counts_df = labelled_df.agg(
        count("*").alias("users"), count_if(col(LABEL_COL) == 1).alias("churned")
    )
    return _with_class_balance_stats(counts_df)


def class_distribution(
    events: DataFrame,
    thresholds_days: Sequence[int],
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Compute the class balance for each inactivity threshold with a single shuffle."""
    return _with_class_balance_stats(
        _count_labels(events, thresholds_days, rule).drop("returned")
    )


def label_reversals(
    events: DataFrame,
    thresholds_days: Sequence[int],
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Count the users labelled as churned who returned after the cutoff, per inactivity threshold.

    A high ``return_rate`` means the threshold mislabels temporary inactivity as churn.
    """
    counts_df = _count_labels(events, thresholds_days, rule).drop("users", "unlabelled")
    return counts_df.withColumn("return_rate", try_divide("returned", "churned"))


def _count_labels(
    events: DataFrame, thresholds_days: Sequence[int], rule: LabelRule
) -> DataFrame:
    cutoff = prediction_cutoff(events, rule)
    ts = col("ts")
    last_seen = col("last_seen")

    def count_for_threshold(days: int) -> Column:
        is_churned = replace(rule, threshold_days=days).label(last_seen, cutoff) == 1
        return struct(
            lit(days).alias("threshold_days"),
            count("*").alias("users"),
            count_if(last_seen.isNull()).alias("unlabelled"),
            count_if(is_churned).alias("churned"),
            count_if(is_churned & (col("last_ts") > cutoff)).alias("returned"),
        )

    return (
        events.groupBy(USER_COL)
        .agg(
            F.max(when(ts <= cutoff, ts)).alias("last_seen"), F.max(ts).alias("last_ts")
        )
        .agg(array(*map(count_for_threshold, thresholds_days)).alias("by_threshold"))
        .select(inline("by_threshold"))
    )


def _with_class_balance_stats(counts_df: DataFrame) -> DataFrame:
    churned = col("churned")
    active = col("users") - churned
    churn_rate = try_divide(churned, col("users"))
    return counts_df.withColumns(
        {
            "active": active,
            "churn_rate": churn_rate,
            "balance_ratio": active / greatest(churned, lit(1)),
            "both_classes": (churned > 0) & (active > 0),
            "suitable": null_as_false(churn_rate.between(*SUITABLE_CHURN_RATE_RANGE)),
        }
    )
