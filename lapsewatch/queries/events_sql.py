"""DuckDB SQL for the queries that ingest, clean and label events."""

_PARSED_LINES_SQL = """
SELECT file_name, raw_line, body,
    CASE
        WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'not one JSON object'
        WHEN json_type(body, '$.ts') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            THEN 'ts is not an integer'
        WHEN json_type(body, '$.sessionId') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
            THEN 'sessionId is not an integer'
    END AS reason
FROM (SELECT *, try_cast(raw_line AS JSON) AS body FROM event_lines WHERE trim(raw_line) <> '')
"""

INGEST_EVENT_LOG_SQL = f"""
SELECT *, epoch_ms(ts)::DATE AS event_date
FROM (
    SELECT body ->> '$.userId' AS user_id, try_cast(body ->> '$.ts' AS BIGINT) AS ts,
        body ->> '$.page' AS page, try_cast(body ->> '$.sessionId' AS BIGINT) AS session_id,
        body ->> '$.level' AS level, body ->> '$.gender' AS gender
    FROM ({_PARSED_LINES_SQL}) WHERE reason IS NULL
)
"""

QUARANTINED_LINES_SQL = f"""
SELECT file_name, raw_line, reason FROM ({_PARSED_LINES_SQL}) WHERE reason IS NOT NULL
"""

_LEAKY_PAGE_PREDICATE = """coalesce(page IN ('Cancellation Confirmation', 'Downgrade', 'Submit Downgrade',
    'Cancel', 'Unsubscribe', 'Submit Cancel'), false)"""
_CORE_COLUMNS = "user_id, ts, page, session_id, level"


def build_clean_events_sql(events: str) -> str:
    """Build SQL that cleans `events`, a table name or parenthesised subquery."""
    return f"""
    SELECT *, epoch_ms(ts) AS datetime FROM {events} WHERE user_id IS NOT NULL AND NOT {_LEAKY_PAGE_PREDICATE}
    """


PARSE_EVENT_TIME_SQL = (
    f"SELECT {_CORE_COLUMNS}, epoch_ms(ts) AS datetime FROM listen_events"
)

DROP_MISSING_USERS_SQL = (
    f"SELECT {_CORE_COLUMNS} FROM listen_events WHERE user_id IS NOT NULL"
)

DROP_LEAKY_PAGES_SQL = (
    f"SELECT {_CORE_COLUMNS} FROM listen_events WHERE NOT {_LEAKY_PAGE_PREDICATE}"
)

CLEAN_EVENTS_SQL = build_clean_events_sql("listen_events")

CLEANING_AUDIT_SQL = f"""
SELECT
    (SELECT count(*) FROM listen_events) AS raw_events,
    (SELECT count(*) FROM listen_events WHERE user_id IS NULL) AS missing_user,
    (SELECT count(*) FROM listen_events WHERE user_id IS NOT NULL AND {_LEAKY_PAGE_PREDICATE}) AS leaky_page,
    count(*) AS kept_events, count(DISTINCT user_id) AS users,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM ({CLEAN_EVENTS_SQL})
"""

PREDICTION_CUTOFF_SQL = f"""
SELECT max(ts) AS latest_ts, max(ts) - 604800000 AS cutoff_ts FROM ({CLEAN_EVENTS_SQL})
"""

EVENTS_AS_OF_SQL = f"""
SELECT * FROM (
    SELECT {_CORE_COLUMNS}, (SELECT cutoff_ts FROM ({PREDICTION_CUTOFF_SQL})) AS cutoff_ts
    FROM ({CLEAN_EVENTS_SQL})
) WHERE ts <= cutoff_ts
"""

LAST_ACTIVITY_SQL = f"""
SELECT user_id, cutoff_ts, max(ts) AS last_activity_ts FROM ({EVENTS_AS_OF_SQL}) GROUP BY ALL
"""

CHURN_LABELS_SQL = f"""
SELECT *, (last_activity_ts < cutoff_ts - 2592000000)::INT AS churn FROM ({LAST_ACTIVITY_SQL})
"""

_DISTINCT_USERS_SQL = f"SELECT DISTINCT user_id FROM ({CLEAN_EVENTS_SQL})"

ATTACH_LABELS_SQL = f"""
SELECT user_id, coalesce(churn, 0) AS churn
FROM ({_DISTINCT_USERS_SQL}) LEFT JOIN ({CHURN_LABELS_SQL}) USING (user_id)
"""


def _build_class_counts_sql(threshold_days: int) -> str:
    return f"""
    SELECT {threshold_days} AS threshold_days, count(*) AS users,
        count(*) FILTER (cutoff_ts IS NULL) AS unlabelled,
        count(*) FILTER (last_activity_ts < cutoff_ts - {threshold_days * 86400000}) AS churned
    FROM ({_DISTINCT_USERS_SQL}) LEFT JOIN ({LAST_ACTIVITY_SQL}) USING (user_id)
    """


CLASS_DISTRIBUTION_SQL = f"""
SELECT *, users - churned AS active, churned / nullif(users, 0) AS churn_rate,
    active / greatest(churned, 1) AS balance_ratio, churned > 0 AND active > 0 AS both_classes,
    coalesce(churn_rate BETWEEN 0.05 AND 0.50, false) AS suitable
FROM ({_build_class_counts_sql(20)} UNION ALL {_build_class_counts_sql(30)})
"""

LABEL_REVERSALS_SQL = f"""
SELECT threshold_days, count(user_id) AS churned, count(user_id) FILTER (came_back) AS returned,
    returned / nullif(churned, 0) AS return_rate
FROM (VALUES (10), (20), (30), (45), (60)) AS thresholds (threshold_days)
LEFT JOIN (
    SELECT user_id, any_value(cutoff_ts - last_activity_ts) AS silence,
        bool_or(ts > cutoff_ts) AS came_back
    FROM ({LAST_ACTIVITY_SQL}) JOIN ({CLEAN_EVENTS_SQL}) USING (user_id) GROUP BY user_id
) ON silence > threshold_days * 86400000::BIGINT
GROUP BY threshold_days
"""

RETENTION_OFFER_EFFECT_SQL = f"""
SELECT *, treated_rate - control_rate AS effect,
    sqrt(treated_rate * (1 - treated_rate) / treated_users
        + control_rate * (1 - control_rate) / control_users) AS std_error
FROM (
    SELECT campaign,
        count(*) FILTER (arm = 'treatment') AS treated_users,
        count(*) FILTER (arm = 'control') AS control_users,
        avg(churn) FILTER (arm = 'treatment') AS treated_rate,
        avg(churn) FILTER (arm = 'control') AS control_rate
    FROM user_accounts JOIN ({CHURN_LABELS_SQL}) USING (user_id)
    WHERE campaign IS NOT NULL AND arm IN ('treatment', 'control')
    GROUP BY campaign
)
"""

CHURN_SURVIVAL_CURVES_SQL = f"""
WITH starts AS (
    SELECT user_id, ts AS start, if(bool_or(level = 'paid'), 'paid', 'other') AS segment
    FROM (FROM ({CLEAN_EVENTS_SQL}) QUALIFY ts = min(ts) OVER (PARTITION BY user_id))
    GROUP BY user_id, ts
), lifetimes AS (
    SELECT unnest(['all', segment]) AS segment, churn,
        (if(churn = 1, last_activity_ts + 2592000000, cutoff_ts) - start) // 86400000 AS days
    FROM starts JOIN ({CHURN_LABELS_SQL}) USING (user_id)
), counts AS (
    SELECT segment, days AS duration_days,
        (sum(count(*)) OVER (PARTITION BY segment ORDER BY days DESC))::BIGINT AS at_risk,
        count(*) FILTER (churn = 1) AS churned, count(*) FILTER (churn = 0) AS censored
    FROM lifetimes GROUP BY segment, days
), curves AS (
    SELECT *, product(1 - churned / at_risk) OVER so_far AS survival,
        sum(churned / at_risk / nullif(at_risk - churned, 0)) OVER so_far AS variance
    FROM counts WINDOW so_far AS (PARTITION BY segment ORDER BY duration_days)
)
SELECT * EXCLUDE (variance), if(survival = 0, 0, survival * sqrt(variance)) AS std_error,
    greatest(survival - 1.96 * std_error, 0) AS ci_lower,
    least(survival + 1.96 * std_error, 1) AS ci_upper
FROM curves
"""
