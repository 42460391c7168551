"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from lapsewatch.queries.evaluation_sql import build_class_metrics_sql
from lapsewatch.queries.events_sql import (
    CHURN_LABELS_SQL,
    CLEAN_EVENTS_SQL,
    INGEST_EVENT_LOG_SQL,
    build_clean_events_sql,
)
from lapsewatch.queries.features_sql import USER_FEATURES_SQL, build_features_sql
from lapsewatch.queries.monitoring_sql import OUTCOMES_SQL, build_moments_sql
from lapsewatch.queries.profiles_sql import unpivot_sql
from lapsewatch.queries.serving_sql import VALID_REQUESTS_SQL, score_users_sql

STREAM_CLEAN_EVENTS_SQL = f"""
SELECT * EXCLUDE (event_date) FROM ({build_clean_events_sql(f"({INGEST_EVENT_LOG_SQL})")})
"""

STREAM_USER_FEATURES_SQL = USER_FEATURES_SQL

STREAM_RECENT_FEATURES_SQL = build_features_sql(
    f"""
    SELECT *, max(ts) OVER () AS as_of_ts FROM ({CLEAN_EVENTS_SQL})
    QUALIFY ts > as_of_ts - 86400000
    """,
    "user_id, as_of_ts",
)

STREAM_CHURN_LABELS_SQL = (
    f"SELECT user_id, last_activity_ts, churn FROM ({CHURN_LABELS_SQL})"
)

SCORE_REQUEST_STREAM_SQL = f"""
SELECT request_id, user_id, prediction, probability, risk_level, model_name
FROM ({score_users_sql(VALID_REQUESTS_SQL, model="prod_v3")})
"""

_SCORES_WITH_OUTCOMES = f"""
SELECT DISTINCT *, served_at::DATE AS served_date
FROM served_scores JOIN ({OUTCOMES_SQL}) USING (user_id) WHERE prediction IN (0, 1)
"""

STREAM_MODEL_PERFORMANCE_SQL = f"""
SELECT model_name, served_date, hits AS tp, predicted - hits AS fp, support - hits AS fn,
    samples - tp - fp - fn AS tn, accuracy, "precision", recall, f1
FROM ({build_class_metrics_sql(_SCORES_WITH_OUTCOMES, "model_name, served_date")}) WHERE class = 1
"""

STREAM_PAYLOAD_DRIFT_SQL = f"""
SELECT request_date, feature, requests, daily_mean,
    abs(daily_mean - mean) / CASE std WHEN 0 THEN 1 ELSE std END AS drift_score,
    coalesce(drift_score > 2, false) AS drift
FROM (
    SELECT requested_at::DATE AS request_date, feature, count(*) AS requests,
        avg(value) AS daily_mean
    FROM ({unpivot_sql(VALID_REQUESTS_SQL)}) GROUP BY ALL
) LEFT JOIN ({build_moments_sql(unpivot_sql("FROM baseline_users"))}) USING (feature)
"""
