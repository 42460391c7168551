"""Jobs that compare, tune and package churn models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.candidates import (
    CANDIDATES,
    Candidate,
    Leaderboard,
    CandidateResult,
    compare_candidates,
    score_held_out,
)
from lapsewatch.models.package import (
    ModelPackage,
    filter_finite_metrics,
    load_package,
    save_package,
)
from lapsewatch.models.scorers import Scorer
from lapsewatch.models.tracking import RunTracker
from lapsewatch.models.tuning import TRIAL_BUDGET, SearchResult, Tuner
from lapsewatch.operators.cleaning import clean_events
from lapsewatch.operators.features import (
    FEATURE_VIEWS,
    FeatureView,
    forecast_features,
    labelled_features,
)
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule, latest_ts
from lapsewatch.operators.metrics import to_scored_table, compute_model_metrics
from lapsewatch.operators.preparation import TrainingData, prepare_training_data
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.splitting import split_by_cohort, split_by_id
from lapsewatch.plans.evaluation import evaluate_packages
from lapsewatch.plans.events import process_event_log
from lapsewatch.plans.preparation import prepare_training_sets
from lapsewatch.schema import LABEL_COL, METRICS, TEST, TRAIN, USER_COL
from lapsewatch.session import materialize, create_small_df
from lapsewatch.sources.tables import ManifestTable

logger = logging.getLogger(__name__)

MODEL_NAME = "churn_predictor"

_TEST_SCORES_SCHEMA = "user_id string, churn int, probability double, prediction int, candidate string, trials int"


def evaluate_model(model: Scorer, users: DataFrame) -> dict:
    """Return a model's counts and metrics on one split, or an empty dict if it has no users."""
    metrics_row = compute_model_metrics(
        to_scored_table(model.score(users)), ["split"]
    ).first()
    return metrics_row.asDict() if metrics_row else {}


def package_model(
    name: str,
    model: Scorer,
    candidate: Candidate | None,
    metrics: Mapping[str, float | None],
    baseline: DataFrame | None = None,
) -> ModelPackage:
    """Package a newly fitted model with the finite metrics that monitoring compares against."""
    finite_metrics = filter_finite_metrics(
        {metric: metrics.get(metric) for metric in METRICS}
    )
    candidate_name = candidate and candidate.name
    return ModelPackage(
        name, model, finite_metrics, candidate=candidate_name, baseline=baseline
    )


def compare_models(
    data: TrainingData, output: str, candidates: Sequence[Candidate] = CANDIDATES
) -> Leaderboard:
    """Fit all candidates and select the one with the best validation F1.

    Writes the ``leaderboard`` table, logs every candidate to ``run_log``, and saves the best
    model in ``models``.
    """
    spark = data.rows.sparkSession
    leaderboard = compare_candidates(data, candidates)
    ManifestTable(spark, f"{output}/leaderboard").replace(leaderboard.table(spark))
    with RunTracker(spark, f"{output}/run_log") as tracker:
        tracker.log_leaderboard(leaderboard)
    if best := leaderboard.best:
        metrics = {
            name.removeprefix("val_"): value for name, value in best.metrics.items()
        }
        package = package_model(
            best.candidate.name, best.model, best.candidate, metrics
        )
        save_package(spark, package, f"{output}/models", stage="untuned")
    return leaderboard


def compare_feature_views(
    events: DataFrame,
    candidate: Candidate,
    output: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Evaluate one candidate on every feature view to measure how much leakage inflates its metrics.

    All views are restricted to the forecast view's users, so they share splits and labels. Writes
    and returns the ``feature_views`` table, which is empty if the train split has only one class.
    """
    spark = events.sparkSession
    cleaned = clean_events(events)
    rule = replace(rule, cutoff_ts=rule.cutoff_for(latest_ts(cleaned)))
    forecast_df = materialize(forecast_features(cleaned, rule))

    def score_test_split(name: str, view: FeatureView) -> DataFrame:
        users = forecast_df
        if view is not forecast_features:
            users = materialize(
                view(cleaned, rule).join(forecast_df, USER_COL, "left_semi")
            )
        data = prepare_training_data(users)
        scores = score_held_out(data, candidate.family, [candidate.variant])
        return scores.filter(col("split") == TEST).withColumn("view", lit(name))

    tasks = [
        partial(score_test_split, name, view) for name, view in FEATURE_VIEWS.items()
    ]
    metrics_df = compute_model_metrics(
        to_scored_table(union_all(run_concurrently(spark, tasks))), ["view"]
    )
    comparison = metrics_df.selectExpr(
        "view", "samples AS test_users", "tp + fn AS churned", *METRICS
    )
    return ManifestTable(spark, f"{output}/feature_views").replace(comparison)


def save_search_results(
    spark: SparkSession, search: SearchResult, output: str
) -> SearchResult:
    """Log the trials to ``run_log``, save the best model in ``models``, and return ``search``."""
    with RunTracker(spark, f"{output}/run_log") as tracker:
        tracker.log_search(search)
    if search.best:
        candidate = search.candidate
        package = package_model(
            candidate.name, search.model, candidate, search.best.metrics
        )
        save_package(spark, package, f"{output}/models", stage="tuned")
    return search


def tune_model(
    data: TrainingData,
    candidate: Candidate,
    output: str,
    trials: int = TRIAL_BUDGET,
    use_ranges: bool = True,
) -> SearchResult:
    """Tune one candidate by range search, falling back to grid search and then to its defaults."""
    search = Tuner(data, candidate, trials).tune(use_ranges)
    return save_search_results(data.rows.sparkSession, search, output)


def train_churn_model(
    events: DataFrame,
    output: str,
    trials: int = TRIAL_BUDGET,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    candidates: Sequence[Candidate] = CANDIDATES,
    view: FeatureView = labelled_features,
    by_cohort: bool = False,
) -> DataFrame:
    """Train, tune, evaluate and package a churn model from a raw event log.

    Users are split by id or, with ``by_cohort``, so that the newest users form the test split.
    The best candidate is tuned over ``trials`` hyperparameter configurations.

    In addition to each step's outputs, this writes the package to ``packages`` and its report to
    ``model_reports``. Returns the test users scored by the reloaded package, or an empty
    DataFrame if the train split has only one class.
    """
    spark = events.sparkSession
    splitter = (
        partial(split_by_cohort, events=clean_events(events))
        if by_cohort
        else split_by_id
    )
    data = prepare_training_sets(
        process_event_log(events, output, rule, view), output, splitter
    )
    if not data.trainable:
        logger.warning(
            "The train users do not hold both classes, so no model is trained"
        )
        return create_small_df(spark, [], _TEST_SCORES_SCHEMA)
    best = compare_models(data, output, candidates).best
    if best is None:
        raise RuntimeError(f"Every candidate failed; see {output}/leaderboard")
    model, trial_count = _tune_if_supported(data, best, output, trials)

    test_df = data.split(TEST)
    test_metrics = evaluate_model(model, test_df)
    package = package_model(
        MODEL_NAME, model, best.candidate, test_metrics, data.split(TRAIN)
    )
    package = load_package(spark, save_package(spark, package, f"{output}/packages"))
    evaluate_packages(data, [package], output)
    test_scores = package.model.score(test_df).select(
        USER_COL,
        LABEL_COL,
        "probability",
        "prediction",
        lit(best.candidate.name).alias("candidate"),
        lit(trial_count).alias("trials"),
    )
    return ManifestTable(spark, f"{output}/test_scores").replace(test_scores)


def _tune_if_supported(
    data: TrainingData, best: CandidateResult, output: str, trials: int
) -> tuple[Scorer, int]:
    """Return the tuned model and its trial count, falling back to the untuned model on failure."""
    try:
        search = tune_model(data, best.candidate, output, trials)
        if search.model:
            return search.model, len(search.trials)
    except Exception:
        logger.exception("Tuning %s failed", best.candidate.name)
    logger.warning(
        "Tuning gave no model, so the untuned %s is kept", best.candidate.name
    )
    return best.model, 1
