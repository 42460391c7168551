"""DuckDB SQL for the per-user feature queries."""

from lapsewatch.queries.events_sql import (
    CHURN_LABELS_SQL,
    CLEAN_EVENTS_SQL,
    EVENTS_AS_OF_SQL,
    INGEST_EVENT_LOG_SQL,
    build_clean_events_sql,
)
from lapsewatch.schema import FEATURES


def build_features_sql(events: str, group_keys: str = "user_id") -> str:
    """Build SQL that aggregates a cleaned events query into the 19 features per group."""
    return f"""
    WITH source AS ({events}),
    peaks AS (
        SELECT {group_keys}, first(hour ORDER BY events DESC, hour) AS busiest_hour
        FROM (
            SELECT {group_keys}, hour(epoch_ms(ts)) AS hour, count(*) AS events
            FROM source WHERE ts IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    )
    SELECT {group_keys},
        count(*) AS total_events,
        count(DISTINCT session_id) AS unique_sessions,
        count(*) FILTER (page = 'NextSong') AS total_songs_played,
        total_events / greatest(1, unique_sessions) AS avg_session_length,
        coalesce((max(ts) - min(ts)) // 86400000, 0) + 1 AS days_active,
        count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
        count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
        count(*) FILTER (page = 'Home') AS home_visits,
        count(*) FILTER (page = 'Settings') AS settings_visits,
        count(*) FILTER (page = 'Help') AS help_visits,
        count(*) FILTER (page = 'Add Friend') AS add_friend,
        count(*) FILTER (page = 'Add to Playlist') AS add_playlist,
        (thumbs_up + thumbs_down + add_friend + add_playlist) / total_events AS engagement_ratio,
        total_events / days_active AS avg_daily_events,
        count(*) FILTER (level = 'paid') / total_events AS paid_events_ratio,
        (paid_events_ratio > 0)::INT AS last_level_paid,
        count(*) FILTER (isodow(epoch_ms(ts)) >= 6) / total_events AS weekend_activity_ratio,
        coalesce(any_value(busiest_hour), 12)::INT AS peak_hour,
        count(DISTINCT page) AS session_variety
    FROM source LEFT JOIN peaks USING ({group_keys})
    GROUP BY {group_keys}
    """


def build_labelled_features_sql(events: str) -> str:
    """Build SQL that joins features over all cleaned events to labels as of the cutoff."""
    return f"""
    SELECT * FROM ({build_features_sql(events)}) JOIN (
        SELECT user_id,
            coalesce(max(ts) FILTER (ts <= cutoff) < max(cutoff) - 2592000000, false)::INT AS churn
        FROM (SELECT *, max(ts) OVER () - 604800000 AS cutoff FROM ({events}))
        GROUP BY user_id
    ) USING (user_id)
    """


USER_FEATURES_SQL = build_features_sql(CLEAN_EVENTS_SQL)

POINT_IN_TIME_FEATURES_SQL = f"""
SELECT f.*, churn
FROM ({build_features_sql(EVENTS_AS_OF_SQL)}) f JOIN ({CHURN_LABELS_SQL}) USING (user_id)
"""

USER_FEATURES_MINIMAL_SQL = build_features_sql(
    f"SELECT user_id, ts, page, 1 AS session_id, 'free' AS level FROM ({CLEAN_EVENTS_SQL})"
)

_FEATURE_DEFAULTS_SQL = ", ".join(
    f"coalesce({name}, {12 if name == 'peak_hour' else 0}) AS {name}"
    for name in FEATURES
)

USER_FEATURES_DEFAULTS_SQL = f"""
SELECT user_id, f.total_events IS NOT NULL AS has_events, {_FEATURE_DEFAULTS_SQL}
FROM user_accounts LEFT JOIN ({USER_FEATURES_SQL}) f USING (user_id)
"""

PROCESS_EVENT_LOG_SQL = build_labelled_features_sql(
    build_clean_events_sql(f"({INGEST_EVENT_LOG_SQL})")
)

_EVENTS_BY_CUTOFF_SQL = f"""
SELECT * FROM ({CLEAN_EVENTS_SQL}) JOIN (
    SELECT unnest(generate_series(max(ts) - 604800000, min(ts), -604800000)) AS cutoff_ts
    FROM ({CLEAN_EVENTS_SQL})
) ON ts <= cutoff_ts
"""

WEEKLY_LABEL_BACKFILL_SQL = f"""
SELECT * FROM ({build_features_sql(_EVENTS_BY_CUTOFF_SQL, "cutoff_ts, user_id")}) JOIN (
    SELECT cutoff_ts, user_id, (max(ts) < cutoff_ts - 2592000000)::INT AS churn
    FROM ({_EVENTS_BY_CUTOFF_SQL}) GROUP BY cutoff_ts, user_id
) USING (cutoff_ts, user_id)
"""

ACTIVITY_TREND_FEATURES_SQL = f"""
WITH counts AS (
    SELECT user_id, (date_trunc('week', datetime)::DATE - DATE '1970-01-05') // 7 AS week,
        count(*) AS events,
        count(*) FILTER (page IN ('Thumbs Up', 'Thumbs Down', 'Add Friend', 'Add to Playlist'))
            AS engagements
    FROM ({CLEAN_EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT user_id, unnest(generate_series(min(week), (SELECT max(week) FROM counts))) AS week
    FROM counts GROUP BY user_id
)
SELECT user_id, count(*) AS weeks,
    CASE WHEN weeks > 1 THEN regr_slope(coalesce(events, 0), week) END AS activity_trend,
    CASE WHEN weeks > 1 THEN regr_slope(coalesce(engagements, 0), week) END AS engagement_trend
FROM series LEFT JOIN counts USING (user_id, week)
GROUP BY user_id
"""

UPSERT_USER_FEATURES_SQL = f"""
SELECT * FROM ({USER_FEATURES_SQL}) JOIN (
    SELECT user_id, date_trunc('week', max(received_at))::DATE AS last_delivery
    FROM ({CLEAN_EVENTS_SQL}) GROUP BY user_id
) USING (user_id)
"""
