"""DuckDB SQL for the queries that prepare training data."""

from lapsewatch.queries.events_sql import CLEAN_EVENTS_SQL
from lapsewatch.queries.profiles_sql import correlations_sql
from lapsewatch.schema import FEATURES

FRESH_FEATURES = tuple(sorted(set(FEATURES) - {"help_visits"}))


def _split(users_sql: str, order_by: str) -> str:
    return f"""
    SELECT * EXCLUDE (n),
        CASE
            WHEN place > n - n // 5 THEN 'test'
            WHEN place > n - n // 5 - (n - n // 5) // 5 THEN 'validation'
            ELSE 'train'
        END AS split
    FROM (
        SELECT *, row_number() OVER (ORDER BY {order_by}) AS place, count(*) OVER () AS n
        FROM ({users_sql})
    )
    """


def _build_completeness_predicate(features: tuple[str, ...]) -> str:
    return " AND ".join(f"NOT isnan({name})" for name in features)


def _build_finite_features_sql(features: tuple[str, ...]) -> str:
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} ELSE 0 END AS {name}"
        for name in features
    )


def build_parse_number_sql(string_expr: str) -> str:
    """Build SQL that parses a decimal string as a double, returning null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({string_expr}, '{pattern}') THEN try_cast({string_expr} AS DOUBLE) END"


ORDERED_SPLIT_SQL = _split("SELECT user_id FROM baseline_users", "user_id")

FIRST_ACTIVITY_SPLIT_SQL = _split(
    f"SELECT user_id, min(ts) AS first_ts FROM ({CLEAN_EVENTS_SQL}) GROUP BY user_id",
    "first_ts NULLS LAST, user_id",
)

SPLIT_OVERLAP_SQL = """
SELECT model_name, split_a, split_b,
    count(*) FILTER (list_contains(splits, split_a)) AS users_a,
    count(*) FILTER (list_contains(splits, split_b)) AS users_b,
    count(*) FILTER (list_has_all(splits, [split_a, split_b])) AS shared_users
FROM (
    SELECT model_name, list(split) AS splits, unnest(['train', 'train', 'validation']) AS split_a,
        unnest(['validation', 'test', 'test']) AS split_b
    FROM holdout_scores GROUP BY model_name, user_id
) GROUP BY ALL
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT DISTINCT user_id, {", ".join(FRESH_FEATURES)}, churn
FROM fresh_users JOIN churn_outcomes USING (user_id)
WHERE churn IN (0, 1) AND {_build_completeness_predicate(FRESH_FEATURES)}
"""

SANITIZE_FEATURES_SQL = f"""
SELECT DISTINCT user_id, {_build_finite_features_sql((*FRESH_FEATURES, "tenure_days", "monthly_fee"))}
FROM (
    SELECT * REPLACE (
        {build_parse_number_sql("tenure_days")} AS tenure_days, {build_parse_number_sql("monthly_fee")} AS monthly_fee
    ) FROM fresh_users
)
"""

PREPARED_USERS_SQL = f"""
SELECT user_id, split, {_build_finite_features_sql(FEATURES)}, churn
FROM (FROM baseline_users WHERE churn IN (0, 1) AND {_build_completeness_predicate(FEATURES)})
JOIN ({ORDERED_SPLIT_SQL}) USING (user_id)
"""

TRAINING_SET_CHECK_SQL = f"""
SELECT split, count(churn) AS users, count(*) FILTER (churn = 0) AS active,
    count(*) FILTER (churn = 1) AS churned,
    users >= 10 AND active > 0 AND churned > 0 AS can_balance
FROM (SELECT unnest(['train', 'validation', 'test']) AS split)
LEFT JOIN ({PREPARED_USERS_SQL}) USING (split) GROUP BY split
"""

CLASS_WEIGHTS_SQL = f"""
SELECT *, arg_max(weight, churn) OVER () / arg_min(weight, churn) OVER () AS positive_scale
FROM (
    SELECT churn, users, count(*) OVER () = 2 AND sum(users) OVER () >= 10 AS can_balance,
        CASE WHEN can_balance THEN sum(users) OVER () / (2 * users) ELSE 1 END AS weight
    FROM (
        SELECT churn, count(*) AS users FROM ({PREPARED_USERS_SQL})
        WHERE split = 'train' GROUP BY churn
    )
)
"""


def _build_z_score_sql(feature: str) -> str:
    mean, stddev, min_value, max_value = (
        f"{agg_func}({feature}) FILTER (split = 'train') OVER ()"
        for agg_func in ("avg", "stddev_pop", "min", "max")
    )
    return f"({feature} - {mean}) / CASE WHEN {min_value} = {max_value} THEN 1 ELSE {stddev} END"


STANDARDIZE_FEATURES_SQL = f"""
SELECT user_id, split, {", ".join(f"{_build_z_score_sql(name)} AS {name}" for name in FEATURES)}
FROM ({PREPARED_USERS_SQL}) QUALIFY bool_or(split = 'train') OVER ()
"""

_TRAIN_USERS_SQL = f"""
FROM baseline_users JOIN ({ORDERED_SPLIT_SQL}) USING (user_id) WHERE split = 'train'
"""

FEATURE_LEAKAGE_AUDIT_SQL = f"""
SELECT 'name' AS finding, feature, arg_min(part, ordinal) AS detail, NULL::DOUBLE AS abs_r
FROM (SELECT unnest({list(FEATURES)}) AS feature) JOIN (
    SELECT unnest(['date', 'time', 'ts_', '_at', 'last_', 'first_', 'recent', 'future']) AS part,
        unnest(range(8)) AS ordinal
) ON contains(lower(feature), part) GROUP BY feature
UNION ALL
SELECT 'correlation', column_a, column_b, abs(r)
FROM ({correlations_sql(_TRAIN_USERS_SQL)}) WHERE in_order AND abs(r) > 0.99
"""
