"""DuckDB SQL for metrics, curves, thresholds and error analysis."""

from lapsewatch.queries.preparation_sql import PREPARED_USERS_SQL
from lapsewatch.queries.profiles_sql import unpivot_sql
from lapsewatch.queries.serving_sql import score_users_sql

_GROUP_COLUMNS = "model_name, split"
_CLASSIFIED_ROWS_SQL = (
    "FROM holdout_scores WHERE label IN (0, 1) AND prediction IN (0, 1)"
)
_FINITE_SCORE_ROWS_SQL = "FROM holdout_scores WHERE label IN (0, 1) AND isfinite(score)"


def build_class_metrics_sql(scored_sql: str, group_columns: str) -> str:
    """Build SQL for per-class counts and metrics, with one row per group and class."""
    return f"""
    SELECT {group_columns}, class, count(*) AS samples, avg((label = prediction)::INT) AS accuracy,
        count(*) FILTER (label = class) AS support,
        count(*) FILTER (prediction = class) AS predicted,
        count(*) FILTER (label = class AND prediction = class) AS hits,
        coalesce(hits / nullif(predicted, 0), 0) AS "precision",
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(support + predicted, 0), 0) AS f1
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({scored_sql})) GROUP BY {group_columns}, class
    """


def build_auc_sql(scored_sql: str, group_columns: str) -> str:
    """Build SQL for the ROC AUC per group, using the rank-sum formula."""
    return f"""
    SELECT {group_columns}, count(*) FILTER (label = 1) AS positives,
        count(*) FILTER (label = 0) AS negatives,
        (sum(label * mid_rank) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_columns} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_columns}, score) - 1) / 2 AS mid_rank
        FROM ({scored_sql})
    ) GROUP BY {group_columns}
    """


def _build_weighted_metrics_sql(scored_sql: str) -> str:
    auc_input_sql = f"""
    SELECT {_GROUP_COLUMNS}, label, CASE WHEN has_scores THEN score ELSE prediction END AS score
    FROM (
        SELECT *, count(*) FILTER (isfinite(score)) OVER (PARTITION BY {_GROUP_COLUMNS}) > 0 AS has_scores
        FROM ({scored_sql})
    ) s WHERE isfinite(s.score) OR NOT has_scores
    """
    return f"""
    SELECT {_GROUP_COLUMNS}, samples, accuracy, sum("precision" * support) / samples AS weighted_precision,
        sum(recall * support) / samples AS weighted_recall,
        sum(f1 * support) / samples AS weighted_f1, coalesce(max(a.roc_auc), 0) AS roc_auc
    FROM ({build_class_metrics_sql(scored_sql, _GROUP_COLUMNS)}) JOIN ({build_auc_sql(auc_input_sql, _GROUP_COLUMNS)}) a USING ({_GROUP_COLUMNS})
    GROUP BY {_GROUP_COLUMNS}, samples, accuracy
    """


def _build_operating_points_sql(scored_sql: str) -> str:
    return f"""
    SELECT DISTINCT {_GROUP_COLUMNS}, score AS threshold,
        sum(label) OVER downwards::BIGINT AS tp, sum(1 - label) OVER downwards::BIGINT AS fp,
        sum(label) OVER whole::BIGINT AS positives, sum(1 - label) OVER whole::BIGINT AS negatives
    FROM ({scored_sql})
    WINDOW whole AS (PARTITION BY {_GROUP_COLUMNS}), downwards AS (whole ORDER BY score DESC)
    """


def _build_best_f1_sql(scored_sql: str) -> str:
    return f"""
    SELECT {_GROUP_COLUMNS}, threshold, tp / (tp + fp) AS "precision",
        coalesce(tp / nullif(positives, 0), 0) AS recall, 2 * tp / (tp + fp + positives) AS f1,
        lag(threshold, 1, threshold) OVER (PARTITION BY {_GROUP_COLUMNS} ORDER BY threshold)
            AS threshold_below
    FROM ({_build_operating_points_sql(scored_sql)})
    QUALIFY row_number() OVER (PARTITION BY {_GROUP_COLUMNS} ORDER BY f1 DESC, threshold) = 1
    """


def _build_calibration_sql(scored_sql: str) -> str:
    return f"""
    SELECT {_GROUP_COLUMNS}, len([edge FOR edge IN edges IF edge < score])::INT AS bin,
        count(*) AS samples, avg(score) AS mean_score, avg(label) AS positive_rate
    FROM ({scored_sql}) JOIN (
        SELECT {_GROUP_COLUMNS}, [scores[k * (len(scores) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges
        FROM (SELECT {_GROUP_COLUMNS}, list(score ORDER BY score) AS scores FROM ({scored_sql}) GROUP BY ALL)
    ) USING ({_GROUP_COLUMNS}) GROUP BY ALL
    """


def _build_error_slices_sql(scored_users_sql: str) -> str:
    return f"""
    SELECT {_GROUP_COLUMNS}, feature,
        row_number() OVER (PARTITION BY {_GROUP_COLUMNS} ORDER BY mean_wrong DESC, feature)::INT AS place,
        mean_wrong, mean_right, mean_wrong - mean_right AS difference
    FROM (
        SELECT {_GROUP_COLUMNS}, feature, avg(value) FILTER (label <> prediction) AS mean_wrong,
            avg(value) FILTER (label = prediction) AS mean_right
        FROM ({unpivot_sql(scored_users_sql)}) WHERE isfinite(value) GROUP BY ALL
    ) WHERE mean_wrong IS NOT NULL QUALIFY place <= 15
    """


BINARY_METRICS_SQL = f"""
SELECT {_GROUP_COLUMNS}, samples, accuracy, "precision", recall, f1
FROM ({build_class_metrics_sql(_CLASSIFIED_ROWS_SQL, _GROUP_COLUMNS)}) WHERE class = 1
"""

WEIGHTED_METRICS_SQL = _build_weighted_metrics_sql(_CLASSIFIED_ROWS_SQL)

CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (FROM ({build_class_metrics_sql(_CLASSIFIED_ROWS_SQL, _GROUP_COLUMNS)}) WHERE support + predicted > 0)
SELECT {_GROUP_COLUMNS}, class::VARCHAR AS entry, "precision", recall, f1, support FROM classes
UNION ALL
SELECT DISTINCT {_GROUP_COLUMNS}, 'accuracy', NULL, NULL, accuracy, samples FROM classes
UNION ALL
SELECT {_GROUP_COLUMNS}, 'macro avg', avg("precision"), avg(recall), avg(f1), samples
FROM classes GROUP BY {_GROUP_COLUMNS}, samples
UNION ALL
SELECT {_GROUP_COLUMNS}, 'weighted avg', sum("precision" * support) / samples,
    sum(recall * support) / samples, sum(f1 * support) / samples, samples
FROM classes GROUP BY {_GROUP_COLUMNS}, samples
"""

CONFUSION_MATRIX_SQL = f"""
SELECT {_GROUP_COLUMNS}, label, prediction, count(user_id) AS samples
FROM (
    SELECT DISTINCT {_GROUP_COLUMNS}, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    {_CLASSIFIED_ROWS_SQL}
) LEFT JOIN holdout_scores USING ({_GROUP_COLUMNS}, label, prediction) GROUP BY ALL
"""

ROC_AUC_SQL = build_auc_sql(_FINITE_SCORE_ROWS_SQL, _GROUP_COLUMNS)

PR_CURVE_SQL = f"""
SELECT {_GROUP_COLUMNS}, tp + fp AS flagged, threshold, tp / (tp + fp) AS "precision",
    coalesce(tp / nullif(positives, 0), 1) AS recall
FROM ({_build_operating_points_sql(_FINITE_SCORE_ROWS_SQL)})
UNION ALL
SELECT DISTINCT {_GROUP_COLUMNS}, 0, NULL, 1, 0 {_FINITE_SCORE_ROWS_SQL}
"""

ROC_CURVE_SQL = f"""
SELECT {_GROUP_COLUMNS}, fp, tp, threshold, fp / nullif(negatives, 0) AS fpr,
    tp / nullif(positives, 0) AS tpr
FROM (
    SELECT * FROM ({_build_operating_points_sql(_FINITE_SCORE_ROWS_SQL)})
    WINDOW path AS (PARTITION BY {_GROUP_COLUMNS} ORDER BY threshold DESC)
    QUALIFY coalesce(
        lag(fp) OVER path + lead(fp) OVER path <> 2 * fp
            OR lag(tp) OVER path + lead(tp) OVER path <> 2 * tp,
        true
    )
    UNION ALL
    SELECT DISTINCT {_GROUP_COLUMNS}, NULL, 0, 0, positives, negatives FROM ({_build_operating_points_sql(_FINITE_SCORE_ROWS_SQL)})
)
"""

BEST_F1_THRESHOLD_SQL = _build_best_f1_sql(_FINITE_SCORE_ROWS_SQL)

COST_THRESHOLD_SQL = f"""
SELECT {_GROUP_COLUMNS}, threshold, tp + fp AS flagged, fp, positives - tp AS fn,
    10 * fp + 100 * fn AS total_cost
FROM (
    FROM ({_build_operating_points_sql(_FINITE_SCORE_ROWS_SQL)})
    UNION ALL
    SELECT DISTINCT {_GROUP_COLUMNS}, NULL, 0, 0, positives, negatives FROM ({_build_operating_points_sql(_FINITE_SCORE_ROWS_SQL)})
) QUALIFY row_number() OVER (PARTITION BY {_GROUP_COLUMNS} ORDER BY total_cost, flagged) = 1
"""

CALIBRATION_CURVE_SQL = _build_calibration_sql(_FINITE_SCORE_ROWS_SQL)

APPLY_THRESHOLD_SQL = f"""
SELECT {_GROUP_COLUMNS}, user_id, label, score, prediction, coalesce(best, 0.5) AS threshold,
    (score >= threshold)::INT AS tuned_prediction
FROM holdout_scores LEFT JOIN (
    SELECT model_name, threshold AS best FROM ({BEST_F1_THRESHOLD_SQL}) WHERE split = 'validation'
) USING (model_name) WHERE isfinite(score)
"""

POSITIVE_SCORE_SQL = f"""
SELECT {_GROUP_COLUMNS}, user_id,
    CASE
        WHEN count(s) OVER whole > 0 THEN 'probability'
        WHEN count(m) OVER whole > 0 THEN 'margin'
        ELSE 'class'
    END AS source,
    CASE source
        WHEN 'probability' THEN s
        WHEN 'margin' THEN (m - min(m) OVER whole) / (max(m) OVER whole - min(m) OVER whole + 1e-12)
        ELSE prediction
    END AS positive_score
FROM (
    SELECT *, CASE WHEN isfinite(score) THEN score END AS s,
        CASE WHEN isfinite(margin) THEN margin END AS m
    FROM holdout_scores
) WINDOW whole AS (PARTITION BY {_GROUP_COLUMNS})
"""

SCORE_LEAKAGE_FLAGS_SQL = f"""
SELECT model_name, t.accuracy AS train_accuracy, v.accuracy AS val_accuracy,
    t.f1 AS train_f1, v.f1 AS val_f1,
    t.accuracy >= 0.98 OR v.accuracy >= 0.98 AS high_accuracy,
    t.f1 >= 0.98 OR v.f1 >= 0.98 AS high_f1,
    v.accuracy > t.accuracy + 0.02 AS validation_better,
    t.accuracy - v.accuracy < 0.01 AND t.accuracy > 0.8 AS no_gap,
    high_accuracy OR high_f1 OR validation_better OR no_gap AS suspected
FROM ({BINARY_METRICS_SQL}) t JOIN ({BINARY_METRICS_SQL}) v USING (model_name)
WHERE t.split = 'train' AND v.split = 'validation'
"""

ERROR_SLICES_SQL = _build_error_slices_sql(
    f"FROM ({_CLASSIFIED_ROWS_SQL}) JOIN baseline_users USING (user_id)"
)

_TEST_SCORES_SQL = f"""
SELECT *, churn AS label, probability AS score
FROM ({score_users_sql(PREPARED_USERS_SQL)}) WHERE split = 'test'
"""

EVALUATE_PACKAGED_MODEL_SQL = f"""
WITH prepared AS ({PREPARED_USERS_SQL}), tested AS MATERIALIZED ({_TEST_SCORES_SQL})
SELECT model_name, (SELECT count(*) FROM baseline_users) AS total_users,
    (SELECT count(*) FROM prepared WHERE split = 'train') AS training_samples,
    (SELECT count(*) FROM prepared WHERE split = 'validation') AS validation_samples,
    (SELECT count(*) FROM prepared WHERE split = 'test') AS test_samples,
    len(feature_columns)::INT AS features_count,
    (SELECT avg(churn) FROM baseline_users WHERE churn IN (0, 1)) AS churn_rate,
    accuracy, weighted_precision, weighted_recall, weighted_f1, roc_auc
FROM model_packages LEFT JOIN ({_build_weighted_metrics_sql("FROM tested")}) USING (model_name)
"""

ERROR_ANALYSIS_REPORT_SQL = f"""
WITH tested AS MATERIALIZED (FROM ({_TEST_SCORES_SQL}) WHERE model_name = 'prod_v3')
SELECT 'confusion' AS section, unnest(['tp', 'fp', 'fn', 'tn']) AS item,
    unnest([hits, predicted - hits, support - hits, samples - predicted - support + hits])::DOUBLE
        AS figure
FROM ({build_class_metrics_sql("FROM tested", _GROUP_COLUMNS)}) WHERE class = 1
UNION ALL
SELECT 'ranking', 'roc_auc', roc_auc FROM ({build_auc_sql("FROM tested", _GROUP_COLUMNS)})
UNION ALL
SELECT 'ranking', unnest(['best_threshold', 'best_f1']), unnest([threshold, f1])
FROM ({_build_best_f1_sql("FROM tested")})
UNION ALL
SELECT unnest(['bin_probability', 'bin_churn_rate']), bin::VARCHAR,
    unnest([mean_score, positive_rate])
FROM ({_build_calibration_sql("FROM tested")})
UNION ALL
SELECT 'error_mean', feature, mean_wrong FROM ({_build_error_slices_sql("FROM tested")})
"""
