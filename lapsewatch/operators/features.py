"""Compute the 19 behavioural user features, over the full event log or as of a point in time.

Features are derived from the per-user aggregates in :mod:`lapsewatch.operators.tallies`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapsewatch.functions.event_time import DAY_MS
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule, prediction_cutoff
from lapsewatch.operators.tallies import (
    PAGE_COUNTS,
    finalize_aggregates,
    aggregate_events,
)
from lapsewatch.schema import FEATURES, LABEL_COL, USER_COL

ENGAGEMENT_COUNTS = ("thumbs_up", "thumbs_down", "add_friend", "add_playlist")
DEFAULT_PEAK_HOUR = 12

# SQL expressions for the features that are not already aggregate columns.
_DAYS_ACTIVE = f"(coalesce((last_ts - first_ts) div {DAY_MS}, 0) + 1)"
_FORMULAS = {
    "avg_session_length": "total_events / greatest(unique_sessions, 1)",
    "days_active": _DAYS_ACTIVE,
    "engagement_ratio": f"({' + '.join(ENGAGEMENT_COUNTS)}) / total_events",
    "avg_daily_events": f"total_events / {_DAYS_ACTIVE}",
    "paid_events_ratio": "paid_events / total_events",
    "last_level_paid": "int(paid_events > 0)",
    "weekend_activity_ratio": "weekend_events / total_events",
    "peak_hour": f"coalesce(busiest_hour, {DEFAULT_PEAK_HOUR})",
    "session_variety": " + ".join(
        ["other_pages", *[f"int({name} > 0)" for name in PAGE_COUNTS]]
    ),
}

type FeatureView = Callable[[DataFrame, LabelRule], DataFrame]


def get_feature_source_columns(events: DataFrame) -> list[str]:
    """Return the columns of ``events`` that are used to compute features."""
    return [
        name
        for name in (USER_COL, "ts", "page", "session_id", "level")
        if name in events.columns
    ]


def with_derived_features(aggregates_df: DataFrame) -> DataFrame:
    """Add the derived feature columns. The input aggregates must include ``busiest_hour``."""
    feature_exprs = [f"{sql} AS {name}" for name, sql in _FORMULAS.items()]
    return aggregates_df.selectExpr("*", *feature_exprs)


def user_features(
    events: DataFrame, key_cols: Sequence[str] = (USER_COL,)
) -> DataFrame:
    """Compute the 19 features per key from cleaned events. Duplicate rows are counted.

    Four features have legacy names: ``avg_session_length`` is events per session, ``days_active``
    is the span from first to last event, ``last_level_paid`` means ever paid, and
    ``session_variety`` counts distinct pages.
    """
    return compute_user_activity(events, key_cols).select(*key_cols, *FEATURES)


def compute_user_activity(
    events: DataFrame, key_cols: Sequence[str] = (USER_COL,)
) -> DataFrame:
    """Compute :func:`user_features`, keeping aggregate columns such as ``last_ts``."""
    return with_derived_features(
        finalize_aggregates(aggregate_events(events, key_cols), key_cols)
    )


def labelled_features(
    events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Compute each user's features over the full event log, with the label as of the cutoff.

    These features include events after the cutoff; :func:`point_in_time_features` excludes them.
    """
    cutoff = prediction_cutoff(events, rule)
    users_df = with_derived_features(
        finalize_aggregates(aggregate_events(events, cutoff=cutoff))
    )
    return users_df.select(
        USER_COL,
        *FEATURES,
        rule.label(col("last_activity_ts"), cutoff).alias(LABEL_COL),
    )


def point_in_time_features(
    events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Compute features and labels as of the cutoff, for users with events at or before it."""
    cutoff = prediction_cutoff(events, rule)
    users_df = compute_user_activity(events.filter(col("ts") <= cutoff))
    return users_df.select(
        USER_COL, *FEATURES, rule.label(col("last_ts"), cutoff).alias(LABEL_COL)
    )


def forecast_features(
    events: DataFrame, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Compute features from events before the inactivity window and labels from events within it.

    No event contributes to both a feature and the label. This avoids target leakage, so a model
    trained on the result forecasts churn instead of detecting it after the fact.
    """
    cutoff = prediction_cutoff(events, rule)
    ts = col("ts")
    window_start = cutoff - rule.threshold_days * DAY_MS
    retained_users = (
        events.filter(ts.between(window_start, cutoff)).select(USER_COL).distinct()
    )
    return (
        user_features(events.filter(ts < window_start))
        .join(retained_users.withColumn(LABEL_COL, lit(0)), USER_COL, "left")
        .fillna({LABEL_COL: 1})
    )


# Labelled feature views, ordered from the most events used per user to the fewest.
FEATURE_VIEWS: dict[str, FeatureView] = {
    "lifetime": labelled_features,
    "point-in-time": point_in_time_features,
    "forecast": forecast_features,
}


def build_account_features(accounts: DataFrame, features_df: DataFrame) -> DataFrame:
    """Build a feature row for every account.

    For accounts without events, ``peak_hour`` defaults to noon and all other features to 0.
    """
    return (
        accounts.select(USER_COL)
        .join(features_df, USER_COL, "left")
        .select(
            USER_COL, col("total_events").isNotNull().alias("has_events"), *FEATURES
        )
        .fillna({**dict.fromkeys(FEATURES, 0), "peak_hour": DEFAULT_PEAK_HOUR})
    )
