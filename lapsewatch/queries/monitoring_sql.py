"""DuckDB SQL for the drift and performance checks."""

from lapsewatch.queries.evaluation_sql import build_auc_sql, build_class_metrics_sql
from lapsewatch.queries.events_sql import CLEAN_EVENTS_SQL
from lapsewatch.queries.features_sql import (
    PROCESS_EVENT_LOG_SQL,
    WEEKLY_LABEL_BACKFILL_SQL,
    build_features_sql,
)
from lapsewatch.queries.preparation_sql import FRESH_FEATURES, PREPARED_USERS_SQL
from lapsewatch.queries.profiles_sql import unpivot_sql, append_null_row_sql
from lapsewatch.queries.serving_sql import FRESH_SCORES_SQL, score_users_sql
from lapsewatch.schema import FEATURES, METRICS

OUTCOMES_SQL = (
    "SELECT DISTINCT user_id, churn AS label FROM churn_outcomes WHERE churn IN (0, 1)"
)

_BASELINE_VALUES_SQL = unpivot_sql(
    append_null_row_sql("FROM baseline_users"), FRESH_FEATURES
)
_FRESH_VALUES_SQL = unpivot_sql(
    append_null_row_sql("SELECT DISTINCT * FROM fresh_users"), FRESH_FEATURES
)


def _build_ks_test_sql(values_sql: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, n AS baseline_count, m AS fresh_count, ks_stat,
        CASE WHEN z < 0.2 THEN 1 WHEN series < 1e-300 THEN 0 ELSE series END AS p_value,
        coalesce(p_value < 0.05, false) AS drift
    FROM (
        SELECT *, 2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 101)])
            AS series
        FROM (
            SELECT {group_keys}, n, m, max(abs(a / nullif(n, 0) - b / nullif(m, 0))) AS ks_stat,
                ks_stat * sqrt(n * m / nullif(n + m, 0)) AS z
            FROM (
                SELECT {group_keys},
                    count(x) FILTER (NOT fresh) OVER whole AS n,
                    count(x) FILTER (fresh) OVER whole AS m,
                    count(x) FILTER (NOT fresh) OVER upwards AS a,
                    count(x) FILTER (fresh) OVER upwards AS b
                FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS x FROM ({values_sql}))
                WINDOW whole AS (PARTITION BY {group_keys}), upwards AS (whole ORDER BY x)
            ) GROUP BY {group_keys}, n, m
        )
    )
    """


def build_moments_sql(values_sql: str) -> str:
    """Build SQL for the mean and sample standard deviation of each feature's finite values."""
    return f"""
    SELECT feature, avg(x) AS mean,
        CASE WHEN min(x) = max(x) AND count(x) > 1 THEN 0 ELSE stddev_samp(x) END AS std
    FROM (SELECT feature, CASE WHEN isfinite(value) THEN value END AS x FROM ({values_sql}))
    GROUP BY feature
    """


KS_DRIFT_SQL = _build_ks_test_sql(
    f"""
    SELECT feature, value, false AS fresh FROM ({_BASELINE_VALUES_SQL})
    UNION ALL SELECT feature, value, true FROM ({_FRESH_VALUES_SQL})
    """,
    "feature",
)

MEAN_SHIFT_DRIFT_SQL = f"""
SELECT feature, b.mean AS baseline_mean, b.std AS baseline_std, f.mean AS fresh_mean,
    abs(f.mean - b.mean) / CASE b.std WHEN 0 THEN 1 ELSE b.std END AS drift_score,
    coalesce(drift_score > 2, false) AS drift
FROM ({build_moments_sql(_BASELINE_VALUES_SQL)}) b FULL JOIN ({build_moments_sql(_FRESH_VALUES_SQL)}) f USING (feature)
"""

_DRIFT_SUMMARY_AGGS_SQL = f"""
coalesce(
    string_agg(feature, ',' ORDER BY list_position({list(FEATURES)}, feature)) FILTER (drift), ''
) AS drifted_features,
(count(*) FILTER (drift))::INT AS drift_count, drift_count / count(*) AS drift_ratio,
drift_ratio > 0.2 AS significant
"""

DRIFT_SUMMARY_SQL = f"SELECT count(*)::INT AS total_features, {_DRIFT_SUMMARY_AGGS_SQL} FROM ({KS_DRIFT_SQL})"

_WEEKLY_FEATURES_SQL = build_features_sql(
    f"""
    SELECT *, date_trunc('week', datetime)::DATE AS week_start
    FROM ({CLEAN_EVENTS_SQL}) WHERE ts IS NOT NULL
    """,
    "week_start, user_id",
)

_WEEK_OVER_WEEK_VALUES_SQL = """
SELECT week_start, feature, value, true AS fresh FROM weekly
UNION ALL SELECT week_start + 7, feature, value, false FROM weekly
"""

WEEKLY_DRIFT_SUMMARY_SQL = f"""
WITH weekly AS ({unpivot_sql(_WEEKLY_FEATURES_SQL)})
SELECT week_start, fresh_count AS users, baseline_count AS previous_users, {_DRIFT_SUMMARY_AGGS_SQL}
FROM ({_build_ks_test_sql(_WEEK_OVER_WEEK_VALUES_SQL, "week_start, feature")}) WHERE fresh_count > 0 AND baseline_count > 0
GROUP BY week_start, fresh_count, baseline_count
"""


def _build_performance_drift_sql(labelled_scores_sql: str) -> str:
    baseline_metrics_sql = ", ".join(f'performance."{name}"' for name in METRICS)
    return f"""
    WITH labelled AS MATERIALIZED (
        SELECT model_name, label, prediction, probability AS score
        FROM ({labelled_scores_sql}) WHERE probability IS NOT NULL
    )
    SELECT *, baseline_value - current_value AS metric_drop,
        coalesce(metric_drop > 0.05, false) AS significant
    FROM (
        SELECT model_name, unnest({list(METRICS)}) AS metric,
            coalesce(samples, 0) AS labelled_users,
            unnest([{baseline_metrics_sql}]) AS baseline_value,
            unnest([accuracy, "precision", recall, f1, if(model_type = 'logistic', roc_auc, NULL)])
                AS current_value
        FROM model_packages
        LEFT JOIN (FROM ({build_class_metrics_sql("FROM labelled", "model_name")}) WHERE class = 1)
            USING (model_name)
        LEFT JOIN ({build_auc_sql("FROM labelled", "model_name")}) USING (model_name)
    )
    """


PERFORMANCE_DRIFT_SQL = _build_performance_drift_sql(
    f"FROM ({FRESH_SCORES_SQL}) JOIN ({OUTCOMES_SQL}) USING (user_id)"
)

_TRAIN_AND_LOGGED_VALUES_SQL = f"""
SELECT feature, value, false AS fresh
FROM ({unpivot_sql(append_null_row_sql(f"FROM ({PREPARED_USERS_SQL}) WHERE split = 'train'"))})
UNION ALL SELECT feature, value, true FROM ({unpivot_sql(append_null_row_sql("FROM logged"))})
"""

MONITOR_FROM_PACKAGE_SQL = f"""
WITH logged AS MATERIALIZED (SELECT *, churn AS label FROM ({PROCESS_EVENT_LOG_SQL}))
SELECT model_name, tests.*, avg(drift::INT) OVER (PARTITION BY model_name) AS drift_ratio,
    degraded, degraded OR drift_ratio > 0.2 AS retrain
FROM model_packages
JOIN ({_build_ks_test_sql(_TRAIN_AND_LOGGED_VALUES_SQL, "feature")}) tests ON list_contains(feature_columns, feature)
JOIN (
    SELECT model_name, bool_or(significant) AS degraded
    FROM ({_build_performance_drift_sql(score_users_sql("FROM logged"))}) GROUP BY model_name
) USING (model_name)
"""

MONITORING_REPORT_SQL = f"""
SELECT *, drift_count / greatest(1, total_features) AS drift_ratio, drift_ratio > 0.2 AS data_drift,
    degraded OR data_drift AS retrain
FROM (
    SELECT model_name, labelled_users,
        coalesce(
            string_agg(metric, ',' ORDER BY list_position({list(METRICS)}, metric))
                FILTER (significant),
            ''
        ) AS dropped_metrics,
        bool_or(significant) AS degraded
    FROM ({PERFORMANCE_DRIFT_SQL}) GROUP BY ALL
) JOIN (
    SELECT model_name, count(feature)::INT AS total_features,
        coalesce(
            string_agg(feature, ',' ORDER BY list_position(feature_columns, feature))
                FILTER (drift),
            ''
        ) AS drifted_features,
        (count(*) FILTER (drift))::INT AS drift_count
    FROM model_packages LEFT JOIN ({KS_DRIFT_SQL}) ON list_contains(feature_columns, feature)
    GROUP BY model_name
) USING (model_name)
"""

_SERVED_WITH_OUTCOME_SQL = f"""
SELECT DISTINCT *, served_at::DATE AS served_date
FROM served_scores JOIN ({OUTCOMES_SQL}) USING (user_id) WHERE isfinite(score)
"""

DAILY_PERFORMANCE_CHECK_SQL = f"""
SELECT model_name, served_date, positives + negatives AS labelled, positives AS churned, roc_auc,
    performance.roc_auc AS baseline_auc, coalesce(roc_auc < baseline_auc - 0.05, false) AS degraded
FROM ({build_auc_sql(_SERVED_WITH_OUTCOME_SQL, "model_name, served_date")})
LEFT JOIN model_packages USING (model_name)
"""

BACKTEST_PACKAGED_MODEL_SQL = f"""
WITH replayed AS MATERIALIZED (
    SELECT cutoff_ts, churn AS label, prediction, probability AS score
    FROM ({score_users_sql(WEEKLY_LABEL_BACKFILL_SQL, model="prod_v3")})
)
SELECT cutoff_ts, samples AS users, support AS churned, high_risk, accuracy, "precision", recall,
    f1, roc_auc
FROM ({build_class_metrics_sql("FROM replayed", "cutoff_ts")})
JOIN ({build_auc_sql("FROM replayed", "cutoff_ts")}) USING (cutoff_ts)
JOIN (SELECT cutoff_ts, count(*) FILTER (score >= 0.7) AS high_risk FROM replayed GROUP BY ALL)
    USING (cutoff_ts)
WHERE class = 1
"""
