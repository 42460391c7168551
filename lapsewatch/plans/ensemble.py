"""Ensemble training job that blends one model from each family into a single package."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.blending import fit_blend
from lapsewatch.models.candidates import CANDIDATES
from lapsewatch.models.package import ModelPackage, load_package, save_package
from lapsewatch.models.scorers import BlendedModel
from lapsewatch.models.training_set import WEIGHTED, training_set
from lapsewatch.operators.metrics import to_scored_table, compute_model_metrics
from lapsewatch.operators.preparation import TrainingData
from lapsewatch.operators.scoring import score_users
from lapsewatch.plans.reporting import publish_report, collect_report_rows
from lapsewatch.plans.training import evaluate_model, package_model
from lapsewatch.schema import LABEL_COL, METRICS, TEST, TRAIN, USER_COL, VALIDATION
from lapsewatch.session import materialize, create_small_df
from lapsewatch.sources.tables import ManifestTable

ENSEMBLE_NAME = "ensemble"

_SCORES_SCHEMA = (
    "model_name string, user_id string, split string, churn int, weight double, "
    "probability double, prediction int"
)


def fit_ensemble(data: TrainingData) -> BlendedModel:
    """Fit class-weighted candidates on the train split and blend weights on the validation split."""
    train_set = training_set(data, WEIGHTED)
    fit_tasks = {
        spec.name: partial(spec.fit, train_set)
        for spec in CANDIDATES
        if spec.variant == WEIGHTED
    }
    models = run_concurrently(train_set.rows.sparkSession, fit_tasks.values())
    return fit_blend(dict(zip(fit_tasks, models, strict=True)), data.split(VALIDATION))


def train_ensemble(data: TrainingData, output: str) -> DataFrame:
    """Fit and package an ensemble, then score held-out users with it and with each member.

    Writes the package to ``packages`` and the metrics of all seven models to ``ensemble_report``.
    Also writes and returns the ``ensemble_scores`` table, computed from the reloaded package.
    If the train split lacks either class, writes nothing and returns an empty DataFrame.
    """
    spark = data.rows.sparkSession
    if not data.trainable:
        return create_small_df(spark, [], _SCORES_SCHEMA)
    model = fit_ensemble(data)
    test_metrics = evaluate_model(model, data.split(TEST))
    package = package_model(ENSEMBLE_NAME, model, None, test_metrics, data.split(TRAIN))
    package = load_package(spark, save_package(spark, package, f"{output}/packages"))

    members = package.model.members
    packages = [
        package,
        *[ModelPackage(member.name, member.model) for member in members],
    ]
    weight_exprs = [
        when(col("model_name") == member.name, member.weight) for member in members
    ]
    passthrough_cols = [USER_COL, "split", LABEL_COL]
    scores = ManifestTable(spark, f"{output}/ensemble_scores").replace(
        score_users(
            materialize(data.split(VALIDATION, TEST)), packages, passthrough_cols
        )
        .withColumn("weight", coalesce(*weight_exprs, lit(1.0)))
        .select("model_name", *passthrough_cols, "weight", "probability", "prediction")
    )
    group_cols = ["model_name", "split"]
    model_metrics = compute_model_metrics(to_scored_table(scores), group_cols).select(
        *group_cols, *METRICS
    )
    publish_report(
        spark,
        f"{output}/ensemble_report",
        {"models": collect_report_rows(model_metrics)},
    )
    return scores
