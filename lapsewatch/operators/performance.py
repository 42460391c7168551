"""Performance drift detection: compare model metrics against their packaged baselines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    map_from_arrays,
    to_date,
    when,
)

from lapsewatch.functions.numeric import null_as_false, is_finite
from lapsewatch.functions.risk import HIGH_RISK
from lapsewatch.models.package import ModelPackage
from lapsewatch.models.scorers import Scorer
from lapsewatch.operators.curves import roc_auc
from lapsewatch.operators.metrics import to_scored_table, compute_model_metrics
from lapsewatch.operators.sanitizing import get_known_outcomes
from lapsewatch.operators.scoring import deduplicate_scores, score_users
from lapsewatch.schema import LABEL_COL, METRICS, USER_COL
from lapsewatch.session import create_small_df

# A model has degraded if a metric falls below its baseline by more than this absolute amount.
MAX_METRIC_DROP = 0.05


def performance_drift(
    labelled_users: DataFrame,
    packages: Sequence[ModelPackage],
    max_drop: float = MAX_METRIC_DROP,
) -> DataFrame:
    """Compare metrics on the given users with their baselines, one row per package and metric.

    Users that a package cannot score are excluded for that package. A metric whose current or
    baseline value is undefined is never flagged as a drop.
    """
    baselines_df = create_small_df(
        labelled_users.sparkSession,
        [
            (
                package.name,
                metric,
                package.performance.get(metric),
                metric != "roc_auc" or package.model.gives_probabilities,
            )
            for package in packages
            for metric in METRICS
        ],
        "model_name string, metric string, baseline_value double, measurable boolean",
    )
    scored_df = to_scored_table(score_users(labelled_users, packages, keep=[LABEL_COL]))
    metric_map = map_from_arrays(lit(list(METRICS)), array(*METRICS))
    current_value = when(col("measurable"), metric_map[col("metric")])
    metric_drop = col("baseline_value") - current_value
    return baselines_df.join(
        compute_model_metrics(scored_df, ["model_name"]), "model_name", "left"
    ).select(
        "model_name",
        "metric",
        coalesce("samples", lit(0)).alias("labelled_users"),
        "baseline_value",
        current_value.alias("current_value"),
        metric_drop.alias("metric_drop"),
        null_as_false(metric_drop > max_drop).alias("significant"),
    )


def daily_performance(
    served_scores: DataFrame,
    outcomes: DataFrame,
    packages: Sequence[ModelPackage],
    max_drop: float = MAX_METRIC_DROP,
) -> DataFrame:
    """Compute each model's AUC per serving day from later outcomes and compare it to baseline."""
    baselines_df = create_small_df(
        served_scores.sparkSession,
        [(package.name, package.performance.get("roc_auc")) for package in packages],
        "model_name string, baseline_auc double",
    )
    valid_df = deduplicate_scores(
        served_scores.filter(col(USER_COL).isNotNull() & is_finite("score"))
    )
    scored_df = to_scored_table(valid_df.join(get_known_outcomes(outcomes), USER_COL))
    group_cols = ["model_name", "served_date"]
    return (
        roc_auc(scored_df.withColumn("served_date", to_date("served_at")), group_cols)
        .join(baselines_df, "model_name", "left")
        .select(
            *group_cols,
            (col("positives") + col("negatives")).alias("labelled"),
            col("positives").alias("churned"),
            "roc_auc",
            "baseline_auc",
            null_as_false(col("roc_auc") < col("baseline_auc") - max_drop).alias(
                "degraded"
            ),
        )
    )


def backtest(snapshots: DataFrame, model: Scorer) -> DataFrame:
    """A model's quality at each ``cutoff_ts`` of labelled point-in-time snapshots."""
    extra_conditions = {"high_risk": col("score") >= HIGH_RISK}
    return compute_model_metrics(
        to_scored_table(model.score(snapshots)), ["cutoff_ts"], extra_conditions
    ).select(
        "cutoff_ts",
        col("samples").alias("users"),
        (col("tp") + col("fn")).alias("churned"),
        "high_risk",
        *METRICS,
    )
