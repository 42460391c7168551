"""Make feature tables safe to fit on: complete, numeric and finite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, when
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from lapsewatch.functions.numeric import (
    all_of,
    to_double,
    column,
    is_binary,
    is_finite,
    is_missing,
)
from lapsewatch.operators.copies import deduplicate
from lapsewatch.operators.reshape import named, unpivot_features_by_index
from lapsewatch.schema import LABEL_COL, USER_COL

_TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Deduplicate an export that may deliver a user's row more than once."""
    return deduplicate(users, [USER_COL])


def get_known_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return one ``(user_id, churn)`` per labelled user. Repeated user rows must be identical."""
    # Grouping by both columns forces a later join on the user id to reshuffle this side. Adaptive
    # query execution splits a skewed key on the other side only if both sides come from a shuffle.
    return deduplicate(
        outcomes.filter(is_binary(LABEL_COL)).select(USER_COL, LABEL_COL),
        [USER_COL, LABEL_COL],
    )


def get_time_columns(df: DataFrame) -> list[str]:
    """Return the date and timestamp columns, which are never used as features."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, _TIME_TYPES)
    ]


def feature_columns(df: DataFrame) -> list[str]:
    """Return all columns except the user id, label and time columns, in schema order."""
    excluded = {USER_COL, LABEL_COL, *get_time_columns(df)}
    return [name for name in df.columns if name not in excluded]


def is_complete(df: DataFrame, features: Sequence[str]) -> Column:
    """True if no feature is null or NaN. Infinite values do not count as missing."""
    return all_of(~is_missing(df, name) for name in features)


def finite_feature_columns(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Cast the features to double, replacing missing, infinite and non-numeric values with 0."""
    double_cols = {name: to_double(df, name) for name in features}
    return named(
        {name: when(is_finite(x), x).otherwise(0.0) for name, x in double_cols.items()}
    )


def drop_incomplete_rows(
    users: DataFrame, outcomes: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Join features to separately delivered labels, keeping the complete, labelled users."""
    complete_df = users.filter(is_complete(users, features)).select(
        USER_COL, *map(column, features)
    )
    return deduplicate_users(complete_df).join(get_known_outcomes(outcomes), USER_COL)


def sanitize_features(users: DataFrame) -> DataFrame:
    """Drop the time columns and convert every feature to a finite double. No rows are dropped."""
    label_cols = [LABEL_COL] if LABEL_COL in users.columns else []
    return users.select(
        USER_COL, *finite_feature_columns(users, feature_columns(users)), *label_cols
    )


def sanitizing_report(users: DataFrame) -> dict:
    """Report the columns that :func:`sanitize_features` removes and how many values it replaces."""
    values_df = unpivot_features_by_index(users, feature_columns(users))
    missing = is_missing(values_df, "value")
    counts_df = values_df.agg(
        count_if(missing).alias("missing_replaced"),
        count_if(~missing & ~is_finite("value")).alias("infinite_replaced"),
    )
    return {"removed_columns": get_time_columns(users), **counts_df.first().asDict()}
