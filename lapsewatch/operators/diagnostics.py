"""Model diagnostics: error analysis and permutation feature importance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    col,
    desc,
    element_at,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    stddev_pop,
    when,
)

from lapsewatch.functions.numeric import to_double, column, finite_or_null, is_finite
from lapsewatch.models.scorers import Scorer, feature_inputs
from lapsewatch.operators.metrics import binary_metrics, has_label_and_prediction
from lapsewatch.operators.ordering import (
    random_sort_key,
    get_top_n_rows,
    with_row_number,
)
from lapsewatch.operators.reshape import (
    join_group_summary,
    unpivot_features,
    named,
    fill_missing_feature_rows,
)
from lapsewatch.schema import LABEL_COL, SEED, USER_COL

# Avoids division by zero in min-max scaling when all margins in a group are equal.
_MARGIN_EPSILON = 1e-12


def positive_score(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add a churn score using the best ``source`` available in each group.

    In order of preference: probability, ``margin`` min-max scaled per group, predicted class.
    """
    score = finite_or_null(col("score"))
    margin = finite_or_null(col("margin"))
    source = (
        when(F.count(score) > 0, "probability")
        .when(F.count(margin) > 0, "margin")
        .otherwise("class")
    )
    group_stats_df = scored.groupBy(*groups).agg(
        source.alias("source"),
        F.min(margin).alias("_least"),
        F.max(margin).alias("_greatest"),
    )
    min_margin = col("_least")
    max_margin = col("_greatest")
    churn_score = (
        when(col("source") == "probability", score)
        .when(
            col("source") == "margin",
            (margin - min_margin) / (max_margin - min_margin + _MARGIN_EPSILON),
        )
        .otherwise(col("prediction").cast("double"))
    )
    return (
        join_group_summary(scored, group_stats_df, groups)
        .withColumn("positive_score", churn_score)
        .drop("_least", "_greatest")
    )


def error_means(
    scored: DataFrame, users: DataFrame, features: Sequence[str], groups: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean over misclassified and correctly classified rows, per group.

    Rows are pre-aggregated per user, so a frequently scored user does not skew the join. Both
    sides grow with the user count and are far larger than their files, so neither is broadcast.
    """
    is_error = col("_wrong")
    prediction_count = col("_times")
    user_counts_df = (
        scored.filter(has_label_and_prediction())
        .groupBy(*groups, USER_COL, (col("label") != col("prediction")).alias("_wrong"))
        .agg(F.count("*").alias("_times"))
    )

    def weighted_mean(name: str) -> Column:
        value = to_double(users, name)
        weight = when(is_finite(value), prediction_count)
        return (F.sum(weight * value) / F.sum(weight)).alias(name)

    means_df = (
        user_counts_df.join(users.drop(*groups).hint("merge"), USER_COL)
        .groupBy(*groups, is_error)
        .agg(*map(weighted_mean, features))
    )
    return (
        unpivot_features(means_df, features, keep=[*groups, is_error])
        .filter(col("value").isNotNull())
        .groupBy(*groups, "feature")
        .agg(
            F.max(when(is_error, col("value"))).alias("mean_wrong"),
            F.max(when(~is_error, col("value"))).alias("mean_right"),
        )
        .withColumn("difference", col("mean_wrong") - col("mean_right"))
    )


def error_slices(
    means_df: DataFrame, groups: Sequence[str], count: int = 15
) -> DataFrame:
    """Return each group's top ``count`` features by ``mean_wrong`` from :func:`error_means`."""
    rank_window = Window.partitionBy(*groups).orderBy(desc("mean_wrong"), "feature")
    return (
        means_df.filter(col("mean_wrong").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select(*groups, "feature", "place", "mean_wrong", "mean_right", "difference")
    )


def permutation_importance(
    model: Scorer,
    users: DataFrame,
    metric: str = "f1",
    repeats: int = 10,
    count: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in ``metric`` when each feature is permuted across labelled users.

    Each repeat pairs every user one-to-one with a donor row that supplies the permuted values.
    All repeats and features, plus the unpermuted baseline, are then scored in a single pass.
    """
    permuted_index = col("_shuffled")
    # Position 0 matches no feature, so it yields the unpermuted baseline.
    exploded_values = posexplode(array_prepend("_donated", 0.0)).alias(
        "_shuffled", "_donation"
    )
    permuted_cols = {
        name: when(permuted_index == position, col("_donation")).otherwise(column(name))
        for position, name in enumerate(model.features, start=1)
    }
    paired_df = _pair_with_donors(users, model.features, repeats, seed)
    permuted_df = paired_df.select("*", exploded_values).withColumns(permuted_cols)
    baseline_col = f"baseline_{metric}"
    baseline_value = F.max(when(permuted_index == 0, col(metric)))
    metric_drop = col(baseline_col) - col(metric)
    feature_names = lit(list(model.features)).cast("array<string>")
    importances_df = (
        binary_metrics(model.score(permuted_df), ["_repeat", "_shuffled"])
        .withColumn(baseline_col, baseline_value.over(Window.partitionBy("_repeat")))
        .filter(permuted_index > 0)
        .groupBy(element_at(feature_names, permuted_index).alias("feature"))
        .agg(
            F.max(baseline_col).alias(baseline_col),
            avg(metric_drop).alias("importance_mean"),
            stddev_pop(metric_drop).alias("importance_std"),
        )
    )
    all_features_df = fill_missing_feature_rows(importances_df, model.features).fillna(
        0.0
    )
    return get_top_n_rows(all_features_df, count, "importance_mean", "feature")


def _pair_with_donors(
    users: DataFrame, features: Sequence[str], repeats: int, seed: int
) -> DataFrame:
    """Join the users in id order to a seeded random permutation of the users, once per repeat.

    Only ids are ranked per repeat. All join inputs grow with the user count, and Spark's size
    estimates ignore the repeats, so merge hints force sort-merge joins instead of broadcasts.
    """
    feature_cols = named(
        dict(zip(features, feature_inputs(users, features), strict=True))
    )
    indexed_df, num_users = with_row_number(
        users.select(USER_COL, col(LABEL_COL).alias("label"), *feature_cols), [USER_COL]
    )
    donor_index = col("place").alias("_donor")
    repeated_df = indexed_df.select(
        USER_COL, donor_index, explode(sequence(lit(1), lit(repeats))).alias("_repeat")
    )
    permuted_df, _ = with_row_number(
        repeated_df,
        ["_repeat", random_sort_key(seed, "_repeat", USER_COL), USER_COL, "_donor"],
    )
    row_num_in_repeat = col("place") - (col("_repeat") - 1).cast("bigint") * num_users
    donor_values = array(*map(column, features)).cast("array<double>").alias("_donated")
    return (
        permuted_df.select("_repeat", "_donor", row_num_in_repeat.alias("place"))
        .join(indexed_df.select(donor_index, donor_values).hint("merge"), "_donor")
        .join(indexed_df.hint("merge"), "place")
    )
