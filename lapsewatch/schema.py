"""Column names and schemas of the tables shared between jobs."""

USER_COL = "user_id"
LABEL_COL = "churn"
SEED = 42

# Per-user feature columns, in the order used by tables and models.
FEATURES = (
    "total_events",
    "unique_sessions",
    "total_songs_played",
    "avg_session_length",
    "days_active",
    "thumbs_up",
    "thumbs_down",
    "home_visits",
    "settings_visits",
    "help_visits",
    "add_friend",
    "add_playlist",
    "engagement_ratio",
    "avg_daily_events",
    "paid_events_ratio",
    "last_level_paid",
    "weekend_activity_ratio",
    "peak_hour",
    "session_variety",
)

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")

# Baseline metrics stored in a model package. Precision, recall and F1 are for class 1.
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

LINE_SCHEMA = "file_name string, raw_line string"
EVENT_SCHEMA = "user_id string, ts bigint, page string, session_id bigint, level string"
REQUEST_SCHEMA = (
    "request_id bigint, user_id string, requested_at timestamp_ntz, payload string"
)
OUTCOME_SCHEMA = "user_id string, churn int"
SERVED_SCORE_SCHEMA = (
    "score_id bigint, user_id string, model_name string, served_at timestamp_ntz, "
    "prediction int, score double"
)
RUN_RECORD_SCHEMA = (
    "record_id bigint, run_id bigint, parent_run_id bigint, run_name string, kind string, "
    "item string, param_value string, metric_value double, logged_at timestamp_ntz"
)
