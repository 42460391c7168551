"""Reshaping and lookup helpers shared by several operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from lapsewatch.functions.numeric import to_double
from lapsewatch.session import BROADCAST_ROWS, broadcast_if_small, create_small_df


def require_columns(
    df: DataFrame, required_cols: Iterable[str], description: str
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"The {description} lacks required columns: {', '.join(missing_cols)}"
        )


def unpivot_features_by_index(
    df: DataFrame, features: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot to one row of ``keep``, ``feature`` and a double ``value`` per row and feature.

    ``feature`` is the index into ``features``, which is cheaper to group and sort by than a
    name. Apply :func:`with_feature_names` to the much smaller aggregated result.
    """
    values = array(*[to_double(df, name) for name in features]).cast("array<double>")
    return df.select(*keep, posexplode(values).alias("feature", "value"))


def with_feature_names(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the index in ``feature`` with the feature name."""
    names = lit(list(features)).cast("array<string>")
    return rows.withColumn("feature", get(names, col("feature")))


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Like :func:`unpivot_features_by_index`, but with feature names instead of indices."""
    return with_feature_names(unpivot_features_by_index(df, features, keep), features)


def fill_missing_feature_rows(
    results_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a row of nulls for each feature that has no result."""
    features_df = create_small_df(
        results_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return features_df.join(results_df, "feature", "left")


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [value.alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator expression that emits one row per record, with its keys as columns."""
    return inline(array(*[struct(*named(record)) for record in records]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def rows_to_report_section(
    section: str, rows: DataFrame, item: Column, value_col: str
) -> DataFrame:
    """Build a ``(section, item, figure)`` report section with one item per row."""
    return rows.select(
        lit(section).alias("section"),
        item.cast("string").alias("item"),
        col(value_col).cast("double").alias("figure"),
    )


def columns_to_report_section(section: str, df: DataFrame) -> DataFrame:
    """Build a report section with one item per column of a single-row DataFrame."""
    return rows_to_report_section(
        section, unpivot_features(df, df.columns), col("feature"), "value"
    )


def collect_comma_separated(
    col_name: str, condition: Column, sort_key: Column
) -> Column:
    """Aggregate a few strings per group, such as feature names, into comma-separated text."""
    entries = collect_list(
        when(condition, struct(sort_key.alias("order"), col(col_name)))
    )
    return array_join(sort_array(entries)[col_name], ",")


def join_group_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join each row to the single summary row of its group.

    The summary is counted first. A small one is broadcast to avoid shuffling ``rows``.
    A larger one uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return rows.join(
        broadcast_if_small(summary_df, max_broadcast_rows), list(join_keys), "left"
    )
