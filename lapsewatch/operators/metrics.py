"""Classification metrics for a scored table.

A scored table has the true class in ``label``, the predicted class in ``prediction`` and the
probability of class 1 in ``score``. Every operator works per group, such as per model and
split, and ignores rows whose label or prediction is not 0 or 1.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, try_divide, when

from lapsewatch.functions.numeric import is_binary, ratio_or_zero
from lapsewatch.operators.curves import roc_auc_with_counts
from lapsewatch.operators.reshape import explode_records, named
from lapsewatch.schema import LABEL_COL

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
CLASS_METRICS = ("precision", "recall", "f1")
WEIGHTED_METRICS = ("weighted_precision", "weighted_recall", "weighted_f1")

type Ranking = Callable[[DataFrame, Sequence[str], Mapping[str, Column]], DataFrame]


def to_scored_table(predictions: DataFrame) -> DataFrame:
    """Rename the columns of labelled predictions to match the scored table schema."""
    return predictions.withColumnsRenamed({LABEL_COL: "label", "probability": "score"})


def has_label_and_prediction() -> Column:
    """Return a condition that is true when both the label and the prediction are 0 or 1."""
    return is_binary("label") & is_binary("prediction")


def confusion_cell_conditions() -> dict[str, Column]:
    """Return the row condition for each confusion matrix cell."""
    return {
        cell: (col("label") == label) & (col("prediction") == prediction)
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    }


def compute_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    count_aggs = {
        cell: count_if(condition)
        for cell, condition in confusion_cell_conditions().items()
    }
    return _drop_empty_groups(
        scored_df.groupBy(*group_cols).agg(*named(count_aggs)), group_cols
    )


def with_binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add ``samples``, ``accuracy`` and the positive-class metrics to confusion counts."""
    return counts_df.withColumns(
        {"samples": _sample_count(), "accuracy": _accuracy(), **_class_metrics(1)}
    )


def binary_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy and churn-class precision, recall and F1. A zero denominator yields 0."""
    return with_binary_metrics(compute_confusion_counts(scored_df, group_cols)).drop(
        *CONFUSION_CELLS
    )


def compute_model_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    extra_conditions: Mapping[str, Column] | None = None,
    rank: Ranking = roc_auc_with_counts,
) -> DataFrame:
    """Compute confusion counts, class-1 and support-weighted metrics and ROC AUC in one pass.

    ``extra_conditions`` maps output column names to additional conditions to count in the same
    pass. ``rank`` is the function that computes the AUC and the counts.
    """
    conditions = {**confusion_cell_conditions(), **(extra_conditions or {})}
    averages = _average_class_metrics(_support(0), _support(1))
    weighted_cols = {f"weighted_{name}": average for name, average in averages.items()}
    masked_df = scored_df.withColumn(
        "score", when(has_label_and_prediction(), col("score"))
    )
    counts_df = _drop_empty_groups(rank(masked_df, group_cols, conditions), group_cols)
    return with_binary_metrics(counts_df).withColumns(weighted_cols)


def weighted_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy, support-weighted metrics and ROC AUC for a model report.

    For a group with no finite scores, AUC is computed from the predicted classes. A group with
    only one class gets an AUC of 0.
    """
    return select_report_metrics(
        compute_model_metrics(scored_df, group_cols), group_cols
    )


def select_report_metrics(
    metrics_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Select the :func:`weighted_metrics` columns from :func:`compute_model_metrics` output."""
    # With binary predictions as scores, ROC AUC equals the mean of the two classes' recalls.
    fallback_auc = (try_divide("tp", _support(1)) + try_divide("tn", _support(0))) / 2
    has_scores = col("positives") + col("negatives") > 0
    auc = coalesce(when(has_scores, col("roc_auc")).otherwise(fallback_auc), lit(0.0))
    return metrics_df.select(
        *group_cols, "samples", "accuracy", *WEIGHTED_METRICS, auc.alias("roc_auc")
    )


def confusion_matrix(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return four rows per group, one per (label, prediction) pair, including zero counts."""
    cells = explode_records(
        {"label": lit(label), "prediction": lit(prediction), "samples": col(cell)}
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    )
    return compute_confusion_counts(scored_df, group_cols).select(*group_cols, cells)


def classification_report(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, plus accuracy and averages."""
    return classification_report_from_counts(
        compute_confusion_counts(scored_df, group_cols), group_cols
    )


def classification_report_from_counts(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build a :func:`classification_report` from precomputed confusion counts.

    The output of :func:`compute_model_metrics` is a valid input.
    """
    class_present = [_sample_count() > col("tp"), _sample_count() > col("tn")]
    null_metric = lit(None).cast("double")
    always_include = lit(True)
    report_rows = [
        ("0", _class_metrics(0), _support(0), class_present[0]),
        ("1", _class_metrics(1), _support(1), class_present[1]),
        (
            "accuracy",
            {"precision": null_metric, "recall": null_metric, "f1": _accuracy()},
            _sample_count(),
            always_include,
        ),
        (
            "macro avg",
            _average_class_metrics(*[flag.cast("int") for flag in class_present]),
            _sample_count(),
            always_include,
        ),
        (
            "weighted avg",
            _average_class_metrics(_support(0), _support(1)),
            _sample_count(),
            always_include,
        ),
    ]
    entries = explode_records(
        {"entry": lit(entry), **metrics, "support": support, "listed": is_included}
        for entry, metrics, support, is_included in report_rows
    )
    return counts_df.select(*group_cols, entries).filter("listed").drop("listed")


def _drop_empty_groups(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    # Filter after aggregating: a filter on the input rows would be pushed down below the scoring
    # step and evaluate the model a second time.
    return counts_df.filter(_sample_count() > 0) if group_cols else counts_df


def _sample_count() -> Column:
    return expr("tp + fp + fn + tn")


def _accuracy() -> Column:
    return ratio_or_zero(expr("tp + tn"), _sample_count())


def _support(label: int) -> Column:
    return expr("tp + fn" if label else "tn + fp")


def _class_metrics(label: int) -> dict[str, Column]:
    tp, fp, fn = map(col, ("tp", "fp", "fn") if label else ("tn", "fn", "fp"))
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def _average_class_metrics(weight_0: Column, weight_1: Column) -> dict[str, Column]:
    metrics_0 = _class_metrics(0)
    metrics_1 = _class_metrics(1)
    return {
        name: ratio_or_zero(
            metrics_0[name] * weight_0 + metrics_1[name] * weight_1, weight_0 + weight_1
        )
        for name in CLASS_METRICS
    }
