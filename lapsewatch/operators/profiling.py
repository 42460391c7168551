"""Profile a raw event log: size, missing values, distributions and subscription changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    lit,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.numeric import (
    to_double,
    finite_or_null,
    is_finite,
    is_missing,
    numeric_columns,
)
from lapsewatch.operators.ordering import with_running_totals, get_top_n_rows
from lapsewatch.operators.reshape import explode_records, unpivot_features, named
from lapsewatch.schema import USER_COL
from lapsewatch.session import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The quantile sketch has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 4_000
# Search for exact quartiles within this fraction of rows on either side of the sketch estimate.
_QUANTILE_SEARCH_MARGIN = 10 / _SKETCH_ACCURACY


def count_events_by(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``events`` grouped by the given columns, ignoring any that are not in the log.

    Operators that take ``counts_df`` need only this aggregate, so several can share one scan.
    """
    group_cols = [name for name in columns if name in events.columns]
    return events.groupBy(*group_cols).agg(F.count("*").alias("events"))


def dataset_overview(counts_df: DataFrame, column_count: int) -> DataFrame:
    """Return one row with the counts of rows, columns, distinct users and distinct pages."""
    page_aggs = (
        [count_distinct("page").alias("pages")] if "page" in counts_df.columns else []
    )
    return counts_df.agg(
        coalesce(F.sum("events"), lit(0)).alias("rows"),
        lit(column_count).alias("columns"),
        count_distinct(USER_COL).alias("users"),
        *page_aggs,
    )


def missing_values(table: DataFrame) -> DataFrame:
    """Count null or NaN values per column, omitting columns that have none."""
    missing_counts = {name: count_if(is_missing(table, name)) for name in table.columns}
    return _aggregate_per_column(table, missing_counts, "missing").filter(
        col("missing") > 0
    )


def value_counts(counts_df: DataFrame, col_name: str) -> DataFrame:
    """Count ``events`` for each non-null value of a column."""
    return (
        counts_df.filter(col(col_name).isNotNull())
        .groupBy(col_name)
        .agg(F.sum("events").alias("events"))
    )


def top_pages(counts_df: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most visited pages, with the number of distinct pages in the whole log."""
    pages_df = materialize(value_counts(counts_df, "page"))
    distinct_pages = pages_df.agg(F.count("*")).scalar()
    return get_top_n_rows(pages_df, limit, "events", "page").select(
        "page", "place", "events", distinct_pages.alias("distinct_pages")
    )


def level_distribution(counts_df: DataFrame) -> DataFrame:
    """Return each subscription level's event count and share of events with a non-null level."""
    levels_df = materialize(value_counts(counts_df, "level"))
    return levels_df.withColumn(
        "share", col("events") / levels_df.agg(F.sum("events")).scalar()
    )


def level_changers(counts_df: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of users with more than one level."""
    changer_count = count_if(col("levels") > 1)
    return (
        counts_df.filter(col(USER_COL).isNotNull())
        .groupBy(USER_COL)
        .agg(count_distinct("level").alias("levels"))
        .agg(
            changer_count.alias("level_changers"),
            try_divide(100.0 * changer_count, F.count("*")).alias(
                "level_changer_percent"
            ),
        )
    )


def user_level_history(events: DataFrame) -> DataFrame:
    """Return each user's first and last subscription level, and whether it ever changed.

    Events are ordered by ``ts``, then by ``received_at`` if present, then by ``level``.
    """
    arrival_cols = ["received_at"] if "received_at" in events.columns else []
    sort_key = when(
        col("ts").isNotNull() & col("level").isNotNull(),
        struct("ts", *arrival_cols, "level"),
    )
    return (
        events.filter(col(USER_COL).isNotNull())
        .groupBy(USER_COL, "level")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
        .groupBy(USER_COL)
        .agg(
            F.min("first")["level"].alias("first_level"),
            F.max("last")["level"].alias("last_level"),
            F.count("level").alias("level_count"),
        )
        .withColumn("changed", col("level_count") > 1)
    )


def describe_numeric_approx(table: DataFrame) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per numeric column in one scan."""
    quartiles = {name: get("quantiles", index) for index, name in enumerate(QUARTILES)}
    return _sketch_columns(table, list(QUARTILES.values())).select(
        "column_name", "value_count", "min_value", *named(quartiles), "max_value"
    )


def describe_numeric(table: DataFrame) -> DataFrame:
    """Compute exact statistics of each numeric column's finite values, interpolating quartiles.

    Avoids sorting the full table. The first scan brackets each quartile with a sketch, and the
    second shuffles only the distinct values inside the brackets.
    """
    percentiles = [
        q + sign * _QUANTILE_SEARCH_MARGIN
        for q in QUARTILES.values()
        for sign in (-1, 1)
    ]
    summary_df = materialize(_sketch_columns(table, percentiles))
    clipped_cols = {
        row.column_name: _clip_to_quartile_brackets(table, row)
        for row in summary_df.collect()
    }
    counts_df = (
        unpivot_features(table.select(*named(clipped_cols)), list(clipped_cols))
        .filter(is_finite("value"))
        .groupBy(col("feature").alias("column_name"), "value")
        .agg(F.count("*").alias("rows"))
    )
    return summary_df.join(
        _compute_quartiles(counts_df, "column_name"), "column_name", "left"
    ).select(
        "column_name",
        "value_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def describe_values(df: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Like :func:`describe_numeric`, for any number of groups. Distinct values are range-sorted."""
    finite_df = df.select(group_col, value.alias("value")).filter(is_finite("value"))
    summary_df = finite_df.groupBy(group_col).agg(*_summary_stat_aggs(col("value")))
    counts_df = finite_df.groupBy(group_col, "value").agg(F.count("*").alias("rows"))
    return summary_df.join(_compute_quartiles(counts_df, group_col), group_col).select(
        group_col, "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def _compute_quartiles(counts_df: DataFrame, group_col: str) -> DataFrame:
    return (
        with_running_totals(counts_df, [group_col], col("value"), ["rows"])
        .groupBy(group_col)
        .agg(*named({name: _interpolate_quantile(q) for name, q in QUARTILES.items()}))
    )


def _summary_stat_aggs(value: Column) -> list[Column]:
    min_value = F.min(value)
    max_value = F.max(value)
    count = F.count(value)
    std = when((min_value == max_value) & (count > 1), 0.0).otherwise(
        stddev_samp(value)
    )
    return [
        count.alias("value_count"),
        avg(value).alias("mean"),
        std.alias("std"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    ]


def _sketch_columns(table: DataFrame, percentiles: Sequence[float]) -> DataFrame:
    def build_stats_struct(col_name: str) -> Column:
        value = finite_or_null(to_double(table, col_name))
        quantiles = percentile_approx(value, percentiles, _SKETCH_ACCURACY).alias(
            "quantiles"
        )
        return struct(*_summary_stat_aggs(value), quantiles)

    numeric_cols = numeric_columns(table)
    if not numeric_cols:
        raise ValueError("The table has no numeric column to describe")
    aggregates = {name: build_stats_struct(name) for name in numeric_cols}
    return _aggregate_per_column(table, aggregates, "statistics").select(
        "column_name", "statistics.*"
    )


def _aggregate_per_column(
    table: DataFrame, aggregates: dict[str, Column], output_col: str
) -> DataFrame:
    return table.agg(array(*aggregates.values()).alias("results")).select(
        explode_records(
            {"column_name": lit(name), output_col: col("results")[index]}
            for index, name in enumerate(aggregates)
        )
    )


def _clip_to_quartile_brackets(table: DataFrame, sketch: Row) -> Column:
    """Clip values outside the brackets to a bracket boundary, which preserves the quartiles."""
    value = finite_or_null(to_double(table, sketch.column_name))
    if sketch.value_count < _SKETCH_ACCURACY:
        return value
    clipped = when(value > sketch.quantiles[-1], sketch.quantiles[-1])
    for low, high in zip(sketch.quantiles[::2], sketch.quantiles[1::2], strict=True):
        clipped = clipped.when(value <= high, greatest(value, lit(low)))
    return clipped


def _interpolate_quantile(quantile: float) -> Column:
    position = quantile * (col("total_rows") - 1)
    lower, upper = (
        F.min(when(col("running_rows") > round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return lower + F.max(position - floor(position)) * (upper - lower)
