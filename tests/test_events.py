"""Tests for cleaning, labels and features on a small event log with hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, timestamp_millis

from lapsewatch.functions import event_time
from lapsewatch.functions.event_time import DAY_MS, WEEK_MS
from lapsewatch.operators import cleaning, features, history, labels
from lapsewatch.operators.labels import LabelRule
from lapsewatch.schema import EVENT_SCHEMA, FEATURES
from lapsewatch.session import create_small_df
from tests.support import assert_same_rows, to_epoch_millis, index_rows_by

CUTOFF = to_epoch_millis("2024-03-01")
EVENTS = [
    ("a", to_epoch_millis("2024-01-06 23:00"), "NextSong", 1, "paid"),
    ("a", to_epoch_millis("2024-01-07 01:00"), "Thumbs Up", 1, "free"),
    ("on boundary", to_epoch_millis("2024-01-31"), "Home", 2, "free"),
    ("before boundary", to_epoch_millis("2024-01-31") - 1, None, None, None),
    ("returns", to_epoch_millis("2024-01-02 10:00"), "NextSong", 3, "free"),
    ("returns", to_epoch_millis("2024-03-08"), "NextSong", 4, "free"),
    ("new", to_epoch_millis("2024-03-05 12:00"), "Help", 5, "free"),
    ("", CUTOFF, "cancel", 6, "Paid"),
    ("timeless", None, "Home", 9, "free"),
    (None, to_epoch_millis("2024-03-20"), "Cancel", 7, "free"),
    ("leaky", to_epoch_millis("2024-03-25"), "Downgrade", 8, "paid"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return create_small_df(spark, EVENTS, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def events(raw):
    return cleaning.clean_events(raw)


def collect_churn_by_user(df) -> dict:
    return dict(df.select("user_id", "churn").collect())


def test_audit_counts_dropped_row_under_first_matching_rule(raw):
    audit = cleaning.cleaning_audit(raw).first()
    assert tuple(audit) == (
        11,
        1,
        1,
        9,
        7,
        to_epoch_millis("2024-01-02 10:00"),
        to_epoch_millis("2024-03-08"),
    )


def test_cleaning_is_idempotent(events):
    assert_same_rows(cleaning.clean_events(events), events)


def test_cleaning_can_exclude_signed_out_events(raw, events):
    assert (
        cleaning.clean_events(raw, keep_signed_out=False).count() == events.count() - 1
    )


def test_cleaning_error_lists_missing_columns(raw):
    with pytest.raises(ValueError, match="ts, page"):
        cleaning.clean_events(raw.drop("ts", "page"))


def test_cleaning_requires_ts_in_epoch_millis(raw):
    with pytest.raises(ValueError, match="epoch milliseconds, not timestamp"):
        cleaning.clean_events(raw.withColumn("ts", timestamp_millis("ts")))


def test_cleaning_normalizes_numeric_user_ids_to_strings(spark):
    rows = [(17.0, 1, "Home"), (1.5, 1, "Home"), (float("nan"), 1, "Home")]
    raw_df = create_small_df(spark, rows, "user_id double, ts long, page string")
    assert {row.user_id for row in cleaning.clean_events(raw_df).collect()} == {
        "17",
        "1.5",
    }


def test_labels_use_strict_threshold_and_ignore_events_after_cutoff(events):
    expected = {"a": 1, "on boundary": 0, "before boundary": 1, "returns": 1, "": 0}
    assert collect_churn_by_user(labels.churn_labels(events)) == expected
    assert collect_churn_by_user(features.point_in_time_features(events)) == expected
    assert collect_churn_by_user(features.labelled_features(events)) == {
        **expected,
        "new": 0,
        "timeless": 0,
    }


def test_explicit_cutoff_and_threshold_override_defaults(events):
    rule = LabelRule(threshold_days=3, cutoff_ts=to_epoch_millis("2024-01-08"))
    assert collect_churn_by_user(labels.churn_labels(events, rule)) == {
        "a": 0,
        "returns": 1,
    }
    assert labels.events_as_of(events, rule).count() == 3


def test_user_features_match_hand_computed_values(events):
    users = index_rows_by(features.user_features(events), "user_id")
    assert {name: users["a"][name] for name in FEATURES if users["a"][name]} == {
        "total_events": 2,
        "unique_sessions": 1,
        "total_songs_played": 1,
        "avg_session_length": 2.0,
        "days_active": 1,
        "thumbs_up": 1,
        "engagement_ratio": 0.5,
        "avg_daily_events": 2.0,
        "paid_events_ratio": 0.5,
        "last_level_paid": 1,
        "weekend_activity_ratio": 1.0,
        "peak_hour": 1,
        "session_variety": 2,
    }
    sparse_user = users["before boundary"]
    assert (
        sparse_user.unique_sessions,
        sparse_user.avg_session_length,
        sparse_user.session_variety,
    ) == (0, 1.0, 0)
    assert (users["returns"].days_active, users["returns"].peak_hour) == (66, 0)
    assert (users["timeless"].days_active, users["timeless"].peak_hour) == (1, 12)
    assert users[""].last_level_paid == 0


def test_missing_session_column_differs_from_all_null_column(events):
    users = index_rows_by(
        features.user_features(events.drop("session_id", "level")), "user_id"
    )
    assert {(row.unique_sessions, row.last_level_paid) for row in users.values()} == {
        (1, 0)
    }


def test_point_in_time_features_ignore_events_after_cutoff(events):
    rule = LabelRule(cutoff_ts=CUTOFF)
    expected_df = features.labelled_features(events.filter(col("ts") <= CUTOFF), rule)
    assert_same_rows(features.point_in_time_features(events, rule), expected_df)


def test_forecast_features_exclude_events_in_inactivity_window(spark, raw):
    in_window_df = create_small_df(
        spark, [("a", to_epoch_millis("2024-01-31"), "Help", 2, "free")], EVENT_SCHEMA
    )
    before, after = (
        index_rows_by(
            features.forecast_features(cleaning.clean_events(raw_df)), "user_id"
        )
        for raw_df in (raw, raw.union(in_window_df))
    )
    assert before.keys() == after.keys() == {"a", "before boundary", "returns"}
    assert (before["a"].churn, after["a"].churn) == (1, 0)
    assert before["a"][:-1] == after["a"][:-1]


@pytest.mark.parametrize("weeks_back", [0, 4, 8])
def test_weekly_snapshot_matches_point_in_time_features(events, weeks_back):
    cutoff = CUTOFF - weeks_back * WEEK_MS
    snapshot_df = history.build_weekly_snapshots(events).filter(
        col("cutoff_ts") == cutoff
    )
    expected_df = features.point_in_time_features(events, LabelRule(cutoff_ts=cutoff))
    assert_same_rows(snapshot_df.drop("cutoff_ts"), expected_df)


def test_trends_count_inactive_weeks_as_zero(spark):
    monday = to_epoch_millis("2024-01-01")
    weekly_counts = {
        "rising": [1, 2, 3],
        "flat": [2, 2, 2],
        "gone": [4, 0, 0],
        "new": [0, 0, 5],
    }
    rows = [
        (user, monday + week * WEEK_MS + day * DAY_MS, "Home", 1, "free")
        for user, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for day in range(count)
    ]
    trends_df = history.activity_trends(create_small_df(spark, rows, EVENT_SCHEMA))
    assert dict(trends_df.select("user_id", "activity_trend").collect()) == {
        "rising": 1.0,
        "flat": 0.0,
        "gone": -2.0,
        "new": None,
    }


def test_date_parts_handle_pre_epoch_and_out_of_range_timestamps(spark):
    ts = col("ts")
    timestamps_df = create_small_df(
        spark, [(to_epoch_millis("1969-12-28 23:30"),), (2**63 - 1,)], "ts bigint"
    )
    pre_epoch_sunday, out_of_range = timestamps_df.select(
        event_time.utc_date(ts),
        event_time.week_start_date(event_time.week_number(ts)),
        event_time.utc_hour(ts),
        event_time.is_weekend(ts),
    ).collect()
    assert tuple(pre_epoch_sunday) == (date(1969, 12, 28), date(1969, 12, 22), 23, True)
    assert out_of_range[:2] == (None, None)
