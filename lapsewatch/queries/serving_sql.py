"""DuckDB SQL for the queries that score users and validate scoring requests."""

from collections.abc import Sequence

from lapsewatch.queries.events_sql import CLEAN_EVENTS_SQL
from lapsewatch.queries.features_sql import USER_FEATURES_SQL
from lapsewatch.queries.preparation_sql import FRESH_FEATURES, build_parse_number_sql
from lapsewatch.schema import FEATURES


def risk_level_sql(probability_expr: str) -> str:
    """Build a SQL expression that buckets a probability into a risk level."""
    return f"""
    CASE
        WHEN NOT isfinite({probability_expr}) THEN NULL
        WHEN {probability_expr} < 0.3 THEN 'Low'
        WHEN {probability_expr} < 0.7 THEN 'Medium'
        WHEN {probability_expr} >= 0.7 THEN 'High'
    END
    """


def score_users_sql(
    users_sql: str, features: Sequence[str] = FEATURES, model: str | None = None
) -> str:
    """Build SQL that scores each user with every model package, or only ``model`` if given."""
    feature_cases = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in features)
    join_condition = f"model_name = '{model}'" if model else "true"
    return f"""
    SELECT *, (z > 0)::INT AS prediction,
        CASE
            WHEN z IS NULL THEN NULL
            WHEN model_type = 'logistic' THEN 1 / (1 + exp(-z))
            WHEN model_type = 'one_class' THEN 0.5
            ELSE prediction
        END AS probability,
        {risk_level_sql("probability")} AS risk_level
    FROM (
        SELECT *, CASE WHEN isfinite(total) THEN total END AS z
        FROM (
            SELECT *, list_reduce(
                [intercept] || [
                    coefficients[i] * CASE feature_columns[i] {feature_cases} ELSE 0 END
                    FOR i IN generate_series(1, len(coefficients))
                ],
                lambda so_far, term: so_far + term
            ) AS total
            FROM ({users_sql}) JOIN model_packages ON {join_condition}
        )
    )
    """


def _numeric_field_sql(json_expr: str, key_expr: str) -> str:
    text_expr = f"json_extract_string({json_expr}, {key_expr})"
    return f"""
    CASE json_type({json_expr}, {key_expr})
        WHEN 'BOOLEAN' THEN ({text_expr} = 'true')::DOUBLE
        ELSE CASE WHEN isfinite({build_parse_number_sql(text_expr)}) THEN {build_parse_number_sql(text_expr)} END
    END
    """


FRESH_SCORES_SQL = score_users_sql("SELECT DISTINCT * FROM fresh_users", FRESH_FEATURES)

DEPLOY_MODEL_PACKAGE_SQL = f"""
SELECT model_name, replace(model_name, ' ', '_') || '_production' AS package_name, model_type,
    array_to_string(feature_columns, ',') AS feature_list,
    len(feature_columns)::INT AS feature_count, performance.f1 AS baseline_f1,
    performance.roc_auc AS baseline_roc_auc, coalesce(users, 0) AS scored_users, mean_probability
FROM model_packages LEFT JOIN (
    SELECT model_name, count(probability) AS users, avg(probability) AS mean_probability
    FROM ({FRESH_SCORES_SQL}) GROUP BY model_name
) USING (model_name)
"""

SCORE_USER_BATCH_SQL = f"""
SELECT model_name, user_id, prediction, probability, risk_level,
    len(feature_columns)::INT AS feature_count
FROM ({FRESH_SCORES_SQL})
"""

SCORE_EVENT_LOG_SQL = f"""
SELECT user_id, last_ts, prediction,
    CASE WHEN probability < 1e-300 THEN 0 ELSE probability END AS probability, risk_level
FROM ({score_users_sql(USER_FEATURES_SQL, model="prod_v3")})
JOIN (SELECT user_id, max(ts) AS last_ts FROM ({CLEAN_EVENTS_SQL}) GROUP BY user_id) USING (user_id)
"""

_PARSED_REQUESTS = """
SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
FROM (SELECT DISTINCT *, try_cast(payload AS JSON) AS parsed FROM score_requests)
"""

_FEATURE_EXPRS = ", ".join(
    f"{_numeric_field_sql('body', repr(name))} AS {name}" for name in FEATURES
)
_INVALID_FIELD_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in FEATURES
)

_VALIDATED_REQUESTS = f"""
SELECT *, CASE WHEN body IS NOT NULL THEN concat_ws(',', {_INVALID_FIELD_EXPRS}) END AS bad_fields
FROM (SELECT *, {_FEATURE_EXPRS} FROM ({_PARSED_REQUESTS}))
"""

VALID_REQUESTS_SQL = f"FROM ({_VALIDATED_REQUESTS}) WHERE bad_fields = ''"

VALIDATE_PAYLOADS_SQL = f"""
SELECT request_id, coalesce(bad_fields = '', false) AS is_valid,
    CASE WHEN body IS NULL THEN 'malformed' WHEN is_valid THEN 'ok' ELSE 'bad_fields' END AS reason,
    bad_fields
FROM ({_VALIDATED_REQUESTS})
"""

ALIGN_FEATURES_SQL = f"""
SELECT request_id, place::INT AS place, feature,
    CASE WHEN absent THEN 0 ELSE {_numeric_field_sql("fields", "feature")} END AS feature_value,
    absent AS was_absent
FROM (
    SELECT *, NOT list_contains(json_keys(fields), feature) AS absent
    FROM (
        SELECT request_id, unnest(feature_columns) AS feature,
            generate_subscripts(feature_columns, 1) AS place,
            CASE json_type(body, 'user_features')
                WHEN 'OBJECT' THEN json_extract(body, 'user_features') ELSE body
            END AS fields
        FROM ({_PARSED_REQUESTS}) JOIN model_packages ON model_name = 'legacy v1'
        WHERE body IS NOT NULL
    )
)
"""

RISK_LEVELS_SQL = f"""
SELECT DISTINCT score_id, user_id, model_name, {risk_level_sql("score")} AS risk_level FROM served_scores
"""

UPSERT_LATEST_RISK_SQL = f"""
SELECT model_name, user_id, score_id, served_at, score, {risk_level_sql("score")} AS risk_level
FROM served_scores WHERE user_id IS NOT NULL AND isfinite(score)
QUALIFY row_number() OVER (
    PARTITION BY model_name, user_id ORDER BY served_at DESC, score_id DESC
) = 1
"""
