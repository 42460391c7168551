"""Weekly snapshots of user features and labels, and weekly activity trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from lapsewatch.functions.event_time import WEEK_MS, week_number
from lapsewatch.functions.numeric import floor_div
from lapsewatch.operators import features, tallies
from lapsewatch.operators.cleaning import filter_timestamped_events
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule, prediction_cutoff
from lapsewatch.schema import FEATURES, LABEL_COL, USER_COL
from lapsewatch.session import materialize


def build_weekly_snapshots(
    events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Build point-in-time features and labels at the cutoff and at weekly intervals before it.

    Each event is aggregated once, under the earliest cutoff that includes it, and the weekly
    aggregates are then merged cumulatively. Events are therefore not reprocessed for each
    cutoff, and no window partition holds more than one row per week.
    """
    latest_cutoff = prediction_cutoff(events, rule)
    cutoff = col("cutoff_ts")
    key_cols = [USER_COL, "cutoff_ts"]
    first_cutoff = (
        latest_cutoff - floor_div(latest_cutoff - col("ts"), WEEK_MS) * WEEK_MS
    )
    events_with_cutoff = events.filter(col("ts") <= latest_cutoff).withColumn(
        "cutoff_ts", first_cutoff
    )

    user_window = Window.partitionBy(USER_COL).orderBy(cutoff)
    cumulative_df = tallies.summarize_by_period(events_with_cutoff, "cutoff_ts").select(
        *key_cols,
        *tallies.summary_merge_aggs(
            user_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        coalesce(lead(cutoff).over(user_window) - WEEK_MS, latest_cutoff).alias(
            "unchanged_until"
        ),
    )
    return (
        features.with_derived_features(tallies.with_busiest_hour(cumulative_df))
        .withColumn(
            "cutoff_ts", explode(sequence(cutoff, "unchanged_until", lit(WEEK_MS)))
        )
        .select(
            cutoff,
            USER_COL,
            *FEATURES,
            rule.label(col("last_ts"), cutoff).alias(LABEL_COL),
        )
    )


def activity_trends(events: DataFrame) -> DataFrame:
    """Compute the least-squares slopes of each user's weekly event and engagement counts.

    Each series runs from the user's first week to the last week in the log, with inactive weeks
    counted as 0. Zeros do not affect the regression sums, so the dense series is never built.
    """
    week = week_number(col("ts"))
    engagement_pages = [
        tallies.PAGE_COUNTS[name] for name in features.ENGAGEMENT_COUNTS
    ]
    engagement_week = when(col("page").isin(engagement_pages), week)
    users_df = materialize(
        filter_timestamped_events(events)
        .groupBy(USER_COL)
        .agg(
            F.min(week).alias("first_week"),
            F.max(week).alias("last_week"),
            count("*").alias("events"),
            F.sum(week).alias("events_week_sum"),
            count(engagement_week).alias("engagements"),
            coalesce(F.sum(engagement_week), lit(0)).alias("engagements_week_sum"),
        )
    )
    first_week = col("first_week")
    global_last_week = users_df.agg(F.max("last_week")).scalar()
    num_weeks = col("weeks").cast("double")

    def compute_slope(count_col: str) -> Column:
        # Sum of (week - midpoint week) over the events, doubled to keep it an exact integer.
        moment = expr(
            f"2 * {count_col}_week_sum - (2 * first_week + weeks - 1) * {count_col}"
        )
        return try_divide(6.0 * moment, num_weeks * (num_weeks * num_weeks - 1))

    return users_df.withColumn("weeks", global_last_week - first_week + 1).select(
        USER_COL,
        "weeks",
        compute_slope("events").alias("activity_trend"),
        compute_slope("engagements").alias("engagement_trend"),
    )
