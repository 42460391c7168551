"""Jobs that evaluate packaged models on held-out users and run error analysis."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from lapsewatch.functions.numeric import is_binary
from lapsewatch.models.package import ModelPackage
from lapsewatch.operators import curves, diagnostics, leakage, metrics, splitting
from lapsewatch.operators.preparation import TrainingData
from lapsewatch.operators.reshape import (
    columns_to_report_section,
    rows_to_report_section,
    union_all,
)
from lapsewatch.operators.scoring import score_users
from lapsewatch.plans.reporting import publish_report, collect_report_rows
from lapsewatch.schema import LABEL_COL, SPLITS, TEST, USER_COL
from lapsewatch.session import materialize, create_small_df
from lapsewatch.sources.tables import ManifestTable, write_tables

_MODEL_KEYS = ["model_name"]
_DATASET_STATS_SCHEMA = (
    "model_name string, total_users bigint, training_samples bigint, validation_samples bigint, "
    "test_samples bigint, features_count int, churn_rate double"
)


def evaluate_packages(
    data: TrainingData, packages: Sequence[ModelPackage], output: str
) -> DataFrame:
    """Evaluate each package on the test split.

    Writes the ``evaluation`` and ``class_metrics`` tables, plus one JSON report per model under
    ``model_reports``. Returns ``evaluation``, which has one row per package.
    """
    spark = data.rows.sparkSession
    valid_label = when(is_binary(LABEL_COL), col(LABEL_COL))
    total_users, churn_rate = data.assigned.agg(count("*"), avg(valid_label)).first()
    split_sizes = [data.counts[split].users for split in SPLITS]
    dataset_stats = create_small_df(
        spark,
        [
            (pkg.name, total_users, *split_sizes, len(pkg.features), churn_rate)
            for pkg in packages
        ],
        _DATASET_STATS_SCHEMA,
    )
    scored = metrics.to_scored_table(
        score_users(data.split(TEST), packages, keep=[LABEL_COL])
    )
    model_metrics = materialize(metrics.compute_model_metrics(scored, _MODEL_KEYS))
    report_metrics = metrics.select_report_metrics(model_metrics, _MODEL_KEYS).drop(
        "samples"
    )
    tables = {
        "evaluation": dataset_stats.join(report_metrics, _MODEL_KEYS, "left"),
        "class_metrics": metrics.classification_report_from_counts(
            model_metrics, _MODEL_KEYS
        ),
    }
    evaluation = write_tables(spark, output, tables)["evaluation"]

    results_by_model = {
        row.pop("model_name"): row for row in collect_report_rows(evaluation)
    }
    for package in packages:
        model_results = results_by_model[package.name]
        report = {
            "model_name": package.name,
            "model_type": package.model.model_type,
            "training_timestamp": package.trained_at.isoformat(),
            "data": {
                name: model_results.pop(name) for name in dataset_stats.columns[1:]
            },
            "test_metrics": model_results,
            "features": package.features,
        }
        publish_report(
            spark, f"{output}/model_reports/{package.folder_name('report')}", report
        )
    return evaluation


def analyse_errors(data: TrainingData, package: ModelPackage, output: str) -> DataFrame:
    """Run error analysis for one package on the test split.

    Writes tables for the PR, ROC and calibration curves, per-class metrics at the default and
    best-F1 thresholds, feature means by prediction outcome, and permutation importances. Returns
    the ``summary`` table of key metrics as ``(section, item, figure)``.
    """
    spark = data.rows.sparkSession
    test_df = data.split(TEST)
    scored = materialize(
        metrics.to_scored_table(
            score_users(test_df, [package], keep=[USER_COL, LABEL_COL])
        )
    )
    operating_points = materialize(curves.compute_operating_points(scored, _MODEL_KEYS))
    best_point = curves.select_best_f1_point(operating_points, _MODEL_KEYS).select(
        col("threshold").alias("best_threshold"), col("f1").alias("best_f1")
    )
    meets_threshold = col("score") >= best_point.agg(F.max("best_threshold")).scalar()
    scored_at_best = scored.withColumn("prediction", meets_threshold.cast("int"))
    tables = {
        "importances": partial(
            diagnostics.permutation_importance, package.model, test_df
        ),
        "quality": metrics.compute_model_metrics(scored, _MODEL_KEYS),
        "pr_curve": curves.pr_curve(operating_points, _MODEL_KEYS),
        "roc_curve": curves.roc_curve(operating_points, _MODEL_KEYS),
        "calibration": curves.calibration_curve(operating_points, _MODEL_KEYS),
        "class_metrics": metrics.classification_report(scored, _MODEL_KEYS),
        "class_metrics_at_best": metrics.classification_report(
            scored_at_best, _MODEL_KEYS
        ),
        "error_means": diagnostics.error_means(
            scored, test_df, data.features, _MODEL_KEYS
        ),
    }
    stored = write_tables(spark, output, tables)

    error_slices = diagnostics.error_slices(stored["error_means"], _MODEL_KEYS)
    sections = [
        columns_to_report_section(
            "confusion", stored["quality"].select(*metrics.CONFUSION_CELLS)
        ),
        columns_to_report_section("ranking", stored["quality"].select("roc_auc")),
        columns_to_report_section("ranking", best_point),
        rows_to_report_section(
            "bin_probability", stored["calibration"], col("bin"), "mean_score"
        ),
        rows_to_report_section(
            "bin_churn_rate", stored["calibration"], col("bin"), "positive_rate"
        ),
        rows_to_report_section(
            "error_mean", error_slices, col("feature"), "mean_wrong"
        ),
    ]
    return ManifestTable(spark, f"{output}/summary").replace(union_all(sections))


def audit_scores(scored: DataFrame, output: str) -> dict[str, DataFrame]:
    """Evaluate labelled scores from any model, per model and split.

    Writes and returns one table per analysis. Scores are ranked once and reused for all curves
    and thresholds.
    """
    group_cols = [*_MODEL_KEYS, "split"]
    operating_points = materialize(curves.compute_operating_points(scored, group_cols))
    tables = {
        "quality": metrics.compute_model_metrics(scored, group_cols),
        "class_metrics": metrics.classification_report(scored, group_cols),
        "pr_curve": curves.pr_curve(operating_points, group_cols),
        "roc_curve": curves.roc_curve(operating_points, group_cols),
        "calibration": curves.calibration_curve(operating_points, group_cols),
        "best_f1_thresholds": curves.find_best_f1_threshold(
            operating_points, group_cols
        ),
        "cost_thresholds": curves.find_min_cost_threshold(operating_points, group_cols),
        "leakage_flags": leakage.score_leakage_flags(scored),
        "split_overlap": splitting.split_overlap(scored, _MODEL_KEYS),
    }
    return write_tables(scored.sparkSession, output, tables)


def retune_thresholds(scored: DataFrame, output: str) -> DataFrame:
    """Recompute predictions using each model's best validation threshold.

    Writes the ``predictions`` table and its classification report, ``class_metrics``. Returns
    ``predictions``.
    """
    retuned = curves.apply_validation_threshold(scored)
    tuned_predictions = retuned.withColumn("prediction", col("tuned_prediction"))
    tables = {
        "predictions": retuned,
        "class_metrics": metrics.classification_report(
            tuned_predictions, [*_MODEL_KEYS, "split"]
        ),
    }
    return write_tables(scored.sparkSession, output, tables)["predictions"]
