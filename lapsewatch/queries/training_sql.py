"""DuckDB SQL for the queries over the training run log."""

RUN_LOG_SQL = """
SELECT run_id, kind, item, parent_run_id, run_name, param_value,
    CASE WHEN NOT isnan(metric_value) THEN metric_value END AS metric_value,
    count(*) OVER (PARTITION BY run_id, kind, item) AS times_logged
FROM (SELECT DISTINCT * FROM run_records)
QUALIFY record_id = max(record_id) OVER (PARTITION BY run_id, kind, item)
"""

BEST_MODEL_SQL = """
WITH children AS (FROM run_records WHERE parent_run_id IS NOT NULL),
successes AS (
    SELECT parent_run_id, run_id, run_name, metric_value
    FROM children WHERE kind = 'metric' AND item = 'val_f1'
    QUALIFY row_number() OVER (PARTITION BY parent_run_id, run_id ORDER BY record_id DESC) = 1
        AND isfinite(metric_value)
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY parent_run_id) AS successes FROM successes
    QUALIFY row_number() OVER (PARTITION BY parent_run_id ORDER BY metric_value DESC, run_id) = 1
)
SELECT parent_run_id, children, coalesce(successes, 0) AS successes, run_id AS best_run_id,
    run_name AS best_run_name, metric_value AS best_val_f1
FROM (SELECT parent_run_id, count(DISTINCT run_id) AS children FROM children GROUP BY ALL)
LEFT JOIN winners USING (parent_run_id)
"""
