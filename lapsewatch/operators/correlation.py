"""Pairwise Pearson correlations, each computed over the rows where both values are finite."""

from collections.abc import Iterable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.numeric import to_double, is_finite
from lapsewatch.operators.ordering import get_top_n_rows
from lapsewatch.schema import LABEL_COL
from lapsewatch.session import create_small_df, repartition_if_needed

COLLINEARITY_THRESHOLD = 0.8


def pair_correlations(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Compute ``pair_rows`` and ``r`` for each pair of column names in a single scan.

    Map-side aggregation reduces each partition to one set of moments per pair before the shuffle.
    ``r`` is null for a constant column. Constant columns are detected by comparing min and max,
    since a floating-point variance may not be exactly zero.
    """
    pairs = list(pairs)
    col_names = list(dict.fromkeys(name for pair in pairs for name in pair))
    num_cols = max(len(col_names), 1)
    col_index = {name: index for index, name in enumerate(col_names)}
    encoded_pairs = [(col_index[a] * num_cols + col_index[b], a, b) for a, b in pairs]
    pair_ids = expr(
        f"array({', '.join(str(pair_id) for pair_id, _, _ in encoded_pairs)})"
    ).cast("array<int>")
    values = array(*[to_double(df, name) for name in col_names]).cast("array<double>")

    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    r = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    stats_df = (
        repartition_if_needed(df.select(values.alias("numbers")))
        .select("numbers", explode(pair_ids).alias("pair"))
        .selectExpr(
            "pair",
            f"numbers[int(pair div {num_cols})] x",
            f"numbers[pair % {num_cols}] y",
        )
        .filter(is_finite("x") & is_finite("y"))
        .groupBy("pair")
        .agg(count("*").alias("pair_rows"), when(has_variance, r).alias("r"))
    )
    pairs_df = create_small_df(
        df.sparkSession, encoded_pairs, "pair int, column_a string, column_b string"
    )
    return pairs_df.join(stats_df, "pair", "left").drop("pair").fillna({"pair_rows": 0})


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full correlation matrix in long format, mirrored from its upper triangle."""
    a, b = col("column_a"), col("column_b")
    symmetric_pairs = array_distinct(
        array(struct(a, b), struct(b.alias("column_a"), a.alias("column_b")))
    )
    triangle_df = pair_correlations(df, combinations_with_replacement(columns, 2))
    return triangle_df.select(
        explode(symmetric_pairs).alias("cell"), "pair_rows", "r"
    ).select("cell.*", "pair_rows", "r")


def top_label_correlations(
    df: DataFrame, features: Sequence[str], n: int = 10
) -> DataFrame:
    """Return the ``n`` features with the highest absolute correlation with the churn label."""
    correlations = pair_correlations(df, [(name, LABEL_COL) for name in features])
    return select_top_label_correlations(correlations, n)


def select_top_label_correlations(correlations: DataFrame, n: int = 10) -> DataFrame:
    """Like :func:`top_label_correlations`, but from precomputed correlations."""
    label_corr_df = correlations.filter(
        (col("column_b") == LABEL_COL)
        & (col("column_a") != LABEL_COL)
        & col("r").isNotNull()
    ).select(col("column_a").alias("feature"), F.abs("r").alias("abs_r"))
    return get_top_n_rows(label_corr_df, n, "abs_r", "feature").select(
        "feature", "place", "abs_r"
    )


def collinear_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = COLLINEARITY_THRESHOLD
) -> DataFrame:
    """Return the unique column pairs whose absolute correlation exceeds ``threshold``."""
    return select_collinear_pairs(
        pair_correlations(df, combinations(columns, 2)), columns, threshold
    )


def select_collinear_pairs(
    correlations: DataFrame,
    columns: Sequence[str],
    threshold: float = COLLINEARITY_THRESHOLD,
) -> DataFrame:
    """Like :func:`collinear_pairs`, but from precomputed correlations."""
    col_order = lit(list(columns)).cast("array<string>")
    pos_a, pos_b = (
        array_position(col_order, col(name)) for name in ("column_a", "column_b")
    )
    return correlations.filter((pos_a < pos_b) & (F.abs("r") > threshold)).select(
        "column_a", "column_b", "r"
    )
