"""DuckDB SQL for the descriptions of the raw log and of the feature table."""

from collections.abc import Sequence

from lapsewatch.queries.events_sql import CLEAN_EVENTS_SQL
from lapsewatch.queries.features_sql import build_labelled_features_sql
from lapsewatch.schema import FEATURES, LABEL_COL

_NUMERIC_COLUMNS = (
    "ts",
    "session_id",
    "item_in_session",
    "http_status",
    "song_seconds",
)


def unpivot_sql(source_sql: str, columns: Sequence[str] = FEATURES) -> str:
    """Build SQL that unpivots ``columns`` into ``feature``, ``ordinal`` and ``value``."""
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""
    SELECT * EXCLUDE ({", ".join(columns)}), unnest({list(columns)}) AS feature,
        unnest(range({len(columns)})) AS ordinal, unnest([{value_exprs}]) AS value
    FROM ({source_sql})
    """


def append_null_row_sql(source_sql: str) -> str:
    """Build SQL that appends an all-null row, so every column is reported even on empty input."""
    return f"FROM ({source_sql}) UNION ALL BY NAME SELECT NULL::VARCHAR AS user_id"


def correlations_sql(users_sql: str) -> str:
    """Build SQL for the correlation of every ordered pair of feature and label columns."""
    return f"""
    WITH cells AS ({unpivot_sql(append_null_row_sql(users_sql), (*FEATURES, LABEL_COL))}),
    finite AS (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM cells),
    paired AS (
        SELECT a.feature AS column_a, b.feature AS column_b, a.ordinal < b.ordinal AS in_order,
            a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
        FROM finite a JOIN finite b ON a.user_id IS NOT DISTINCT FROM b.user_id
    )
    SELECT column_a, column_b, in_order, count(x) AS pair_rows,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM paired GROUP BY ALL
    """


def _top_label_correlations_sql(users_sql: str) -> str:
    return f"""
    SELECT column_a AS feature, row_number() OVER (ORDER BY abs(r) DESC, column_a)::INT AS place,
        abs(r) AS abs_r
    FROM ({correlations_sql(users_sql)}) WHERE column_b = 'churn' AND in_order AND r IS NOT NULL
    QUALIFY place <= 10
    """


def _collinear_pairs_sql(users_sql: str) -> str:
    return f"""
    SELECT column_a, column_b, r FROM ({correlations_sql(users_sql)}) WHERE in_order AND abs(r) > 0.8
    """


DATASET_OVERVIEW_SQL = """
SELECT count(*) AS "rows", (SELECT count(*) FROM (DESCRIBE listen_events)) AS "columns",
    count(DISTINCT user_id) AS users, count(DISTINCT page) AS pages
FROM listen_events
"""

DESCRIBE_NUMERIC_SQL = f"""
SELECT feature AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT feature, CASE WHEN isfinite(value) THEN value END AS x
    FROM ({unpivot_sql(append_null_row_sql("FROM listen_events"), _NUMERIC_COLUMNS)})
) GROUP BY feature
"""

MISSING_VALUES_SQL = """
SELECT * FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS(*))
        FROM (
            SELECT * REPLACE (if(isnan(song_seconds), NULL, song_seconds) AS song_seconds)
            FROM listen_events
        )
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing
) WHERE missing > 0
"""

TOP_PAGES_SQL = """
SELECT page, row_number() OVER (ORDER BY count(*) DESC, page)::INT AS place, count(*) AS events,
    count(*) OVER () AS distinct_pages
FROM listen_events WHERE page IS NOT NULL GROUP BY page QUALIFY place <= 15
"""

LEVEL_DISTRIBUTION_SQL = """
SELECT level, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM listen_events WHERE level IS NOT NULL GROUP BY level
"""

USER_LEVEL_HISTORY_SQL = """
SELECT user_id, levels[1] AS first_level, levels[-1] AS last_level, level_count,
    level_count > 1 AS changed
FROM (
    SELECT user_id, count(DISTINCT level) AS level_count,
        list(level ORDER BY ts, received_at, level)
            FILTER (level IS NOT NULL AND ts IS NOT NULL) AS levels
    FROM listen_events WHERE user_id IS NOT NULL GROUP BY user_id
)
"""

LEVEL_CHANGERS_SQL = f"""
SELECT count(*) FILTER (changed) AS level_changers,
    100 * level_changers / nullif(count(*), 0) AS level_changer_percent
FROM ({USER_LEVEL_HISTORY_SQL})
"""

CORRELATION_MATRIX_SQL = f"""
SELECT column_a, column_b, pair_rows, r FROM ({correlations_sql("FROM baseline_users")})
"""

TOP_LABEL_CORRELATIONS_SQL = _top_label_correlations_sql("FROM baseline_users")

COLLINEAR_PAIRS_SQL = _collinear_pairs_sql("FROM baseline_users")

EXPLORE_EVENT_LOG_SQL = f"""
WITH labelled AS MATERIALIZED ({build_labelled_features_sql(CLEAN_EVENTS_SQL)})
SELECT 'overview' AS section, unnest(['rows', 'columns', 'users', 'pages']) AS item,
    unnest(["rows", "columns", users, pages])::DOUBLE AS figure
FROM ({DATASET_OVERVIEW_SQL})
UNION ALL
SELECT 'overview', unnest(['level_changers', 'level_changer_percent']),
    unnest([level_changers, level_changer_percent])
FROM ({LEVEL_CHANGERS_SQL})
UNION ALL
SELECT 'churn', unnest(['users', 'churned', 'active', 'churn_rate']),
    unnest([count(*), count(*) FILTER (churn = 1), count(*) FILTER (churn = 0), avg(churn)])
FROM labelled
UNION ALL
SELECT 'churn_correlation', feature, abs_r FROM ({_top_label_correlations_sql("FROM labelled")})
UNION ALL
SELECT 'collinear', column_a || '|' || column_b, r FROM ({_collinear_pairs_sql("FROM labelled")})
"""

PROFILE_JSON_LOG_SQL = """
WITH objects AS MATERIALIZED (
    SELECT body FROM (SELECT try_cast(raw_line AS JSON) AS body FROM event_lines)
    WHERE json_type(body) = 'OBJECT'
), members AS (
    SELECT key AS field_name, type, type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
        CASE WHEN is_number THEN value::DOUBLE END AS x
    FROM objects, json_each(body)
)
SELECT field_name, count(*) FILTER (is_number) AS numbers,
    count(*) FILTER (type = 'VARCHAR') AS strings, count(*) FILTER (type = 'BOOLEAN') AS booleans,
    count(*) FILTER (type IN ('OBJECT', 'ARRAY')) AS nested,
    (SELECT count(*) FROM objects) - count(*) FILTER (type <> 'NULL') AS missing,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM members GROUP BY field_name
"""
