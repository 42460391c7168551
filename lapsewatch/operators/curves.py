"""Exact ranking metrics: ROC AUC, ROC and PR curves, threshold selection and calibration.

Only rows with a ``label`` of 0 or 1 and a finite ``score`` are used. Equal scores are aggregated
map-side first, so ties cross a threshold together and a frequent score does not become a hot key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from lapsewatch.functions.numeric import (
    finite_or_null,
    floor_div,
    is_binary,
    is_finite,
    ratio_or_zero,
)
from lapsewatch.operators import ordering
from lapsewatch.operators.reshape import join_group_summary, named
from lapsewatch.schema import VALIDATION

DEFAULT_THRESHOLD = 0.5

# Business cost of an unnecessary retention offer and of a missed churner.
FALSE_POSITIVE_COST = 10
FALSE_NEGATIVE_COST = 100


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Keep only rows with a binary label and a finite score."""
    return scored.filter(is_binary("label") & is_finite("score"))


def roc_auc(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per group, counting ties as half. Null if a group has only one class."""
    return roc_auc_with_counts(filter_valid_scores(scored), groups, {})


def roc_auc_with_counts(
    scored: DataFrame, groups: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Compute :func:`roc_auc` and count the rows, scored or not, that match each condition.

    Concordant pairs (``wins``) are counted within each score range bucket. A bucket's positives
    also outrank all negatives in lower buckets, so cross-bucket pairs need only the bucket totals.
    """
    score = col("score")
    positives = col("positives")
    negatives = col("negatives")
    totals = [
        F.sum(name).alias(name) for name in ("positives", "negatives", *conditions)
    ]
    negatives_outranked = (
        F.sum(negatives).over(ordering.cumulative_bucket_window(score)) - negatives / 2
    )
    buckets_df = (
        ordering.assign_range_buckets(
            _count_by_score(scored, groups, conditions), groups, score
        )
        .withColumn("wins", positives * negatives_outranked)
        .groupBy(*groups, ordering.SLICE)
        .agg(*totals, F.sum("wins").alias("wins"))
    )
    return roc_auc_from_slices(buckets_df, groups, list(conditions))


def roc_auc_from_slices(
    buckets_df: DataFrame, groups: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Combine per-bucket ``wins``, class counts and ``count_cols`` into group totals and AUC."""
    positives = col("positives")
    negatives = col("negatives")
    totals = [
        F.sum(name).alias(name) for name in ("positives", "negatives", *count_cols)
    ]
    preceding_negatives = ordering.sum_preceding_buckets("negatives", groups).cast(
        "double"
    )
    return (
        buckets_df.withColumn("wins", col("wins") + positives * preceding_negatives)
        .groupBy(*groups)
        .agg(*totals, F.sum("wins").alias("wins"))
        .withColumn("roc_auc", try_divide("wins", positives.cast("double") * negatives))
        .drop("wins")
    )


def compute_operating_points(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the confusion counts of ``score >= threshold`` for each distinct score per group.

    ``tp`` and ``fp`` count the predicted positives, ``positives`` and ``negatives`` count the rows
    exactly at the threshold, and the ``next_`` columns describe the next lower score. Each group
    also has an origin row with a null threshold and no predicted positives. The result is the
    input to the curve and threshold operators.
    """
    class_cols = ["positives", "negatives"]
    counts_df = _count_by_score(filter_valid_scores(scored), groups, {})
    points_df = ordering.with_running_totals(
        counts_df, groups, -col("score"), class_cols, ["score", *class_cols]
    )
    is_first = "running_positives + running_negatives = positives + negatives"
    origin_expr = (
        f"explode(if({is_first}, array(true, false), array(false))) AS is_origin"
    )
    return points_df.selectExpr("*", origin_expr).selectExpr(
        *groups,
        "if(is_origin, NULL, score) AS threshold",
        "if(is_origin, 0, running_positives) AS tp",
        "if(is_origin, 0, running_negatives) AS fp",
        *[f"if(is_origin, 0, {name}) AS {name}" for name in class_cols],
        *[
            f"if(is_origin, {name}, next_{name}) AS next_{name}"
            for name in ("score", *class_cols)
        ],
        *[f"total_{name}" for name in class_cols],
    )


def pr_curve(points_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return precision and recall per operating point. The origin has precision 1, recall 0."""
    predicted_positives = col("tp") + col("fp")
    one = lit(1.0)
    recall = coalesce(try_divide("tp", "total_positives"), one)
    return points_df.select(
        *groups,
        predicted_positives.alias("flagged"),
        "threshold",
        coalesce(try_divide("tp", predicted_positives), one).alias("precision"),
        when(predicted_positives == 0, 0.0).otherwise(recall).alias("recall"),
    )


def roc_curve(points_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the ROC curve, dropping intermediate points with equal steps before and after."""
    is_origin_or_first = expr("tp + fp = positives + negatives")
    is_same_step = expr("next_positives <=> positives AND next_negatives <=> negatives")
    return points_df.filter(is_origin_or_first | ~is_same_step).select(
        *groups,
        "fp",
        "tp",
        "threshold",
        try_divide("fp", "total_negatives").alias("fpr"),
        try_divide("tp", "total_positives").alias("tpr"),
    )


def select_best_f1_point(points_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Select the operating point with the highest ``f1``, breaking ties by lowest threshold."""
    value_cols = [name for name in points_df.columns if name not in groups]
    predicted_positives = col("tp") + col("fp")
    return (
        points_df.filter(predicted_positives > 0)
        .withColumn(
            "f1", 2 * col("tp") / (predicted_positives + col("total_positives"))
        )
        .groupBy(*groups)
        .agg(
            max_by(struct(*value_cols, "f1"), struct("f1", predicted_positives)).alias(
                "best"
            )
        )
        .select(*groups, "best.*")
    )


def find_best_f1_threshold(points_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return the best F1 threshold, its metrics, and the next lower score as a cautious option."""
    tp = col("tp")
    return select_best_f1_point(points_df, groups).select(
        *groups,
        "threshold",
        ratio_or_zero(tp, tp + col("fp")).alias("precision"),
        ratio_or_zero(tp, col("total_positives")).alias("recall"),
        "f1",
        coalesce("next_score", "threshold").alias("threshold_below"),
    )


def find_min_cost_threshold(
    points_df: DataFrame,
    groups: Sequence[str],
    false_positive_cost: float = FALSE_POSITIVE_COST,
    false_negative_cost: float = FALSE_NEGATIVE_COST,
) -> DataFrame:
    """Return the lowest-cost operating point, which may flag no rows. Ties flag fewer rows."""
    fp = col("fp")
    fn = col("total_positives") - col("tp")
    predicted_positives = (col("tp") + fp).alias("flagged")
    cost = (false_positive_cost * fp + false_negative_cost * fn).alias("total_cost")
    point = struct("threshold", predicted_positives, fp, fn.alias("fn"), cost)
    return (
        points_df.groupBy(*groups)
        .agg(min_by(point, struct(cost, predicted_positives)).alias("cheapest"))
        .select(*groups, "cheapest.*")
    )


def apply_validation_threshold(scored: DataFrame) -> DataFrame:
    """Add each model's best validation ``threshold`` and the resulting ``tuned_prediction``.

    The same threshold is applied to all splits of a model, so test labels never influence it.
    """
    model_key = ["model_name"]
    points_df = compute_operating_points(
        scored.filter(col("split") == VALIDATION), model_key
    )
    thresholds_df = select_best_f1_point(points_df, model_key).select(
        *model_key, "threshold"
    )
    return (
        join_group_summary(scored.filter(is_finite("score")), thresholds_df, model_key)
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("tuned_prediction", (col("score") >= col("threshold")).cast("int"))
    )


def calibration_curve(
    points_df: DataFrame, groups: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute mean score and observed churn rate per exact quantile bin. Ties share a bin.

    For ``n`` sorted scores, bin edge ``k`` is at position ``floor(k * (n - 1) / bins)``. It is
    below a score if and only if ``k * (n - 1) < bins * rows_below``, so the bin can be derived
    from the running count without looking up the edges.
    """
    total = col("total_positives") + col("total_negatives")
    rows_below = total - col("tp") - col("fp")
    edges_below = least(floor_div(bins * rows_below - 1, total - 1), lit(bins - 1))
    row_count = col("positives") + col("negatives")
    return (
        points_df.filter(row_count > 0)
        .groupBy(
            *groups,
            when(rows_below > 0, edges_below).otherwise(0).cast("int").alias("bin"),
        )
        .agg(
            F.sum(row_count).alias("samples"),
            (F.sum(row_count * col("threshold")) / F.sum(row_count)).alias(
                "mean_score"
            ),
            (F.sum("positives") / F.sum(row_count)).alias("positive_rate"),
        )
    )


def _count_by_score(
    scored: DataFrame, groups: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    has_score = col("score").isNotNull()
    all_conditions = {
        "positives": has_score & (col("label") == 1),
        "negatives": has_score & (col("label") == 0),
        **conditions,
    }
    return (
        scored.withColumn("score", finite_or_null(col("score")))
        .groupBy(*groups, "score")
        .agg(
            *named(
                {
                    name: count_if(condition)
                    for name, condition in all_conditions.items()
                }
            )
        )
    )
