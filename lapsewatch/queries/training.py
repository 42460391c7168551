"""Queries for training, comparing and tuning models, and for the training run log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models import families
from lapsewatch.models.candidates import (
    Candidate,
    score_held_out,
    fit_logistic_coefficients,
)
from lapsewatch.models.training_set import WEIGHTED
from lapsewatch.models.tuning import Tuner
from lapsewatch.operators.features import forecast_features
from lapsewatch.operators.preparation import prepare_training_data
from lapsewatch.operators.runs import select_best_runs
from lapsewatch.plans import training as jobs
from lapsewatch.plans.ensemble import train_ensemble
from lapsewatch.plans.upserts import upsert_run_log
from lapsewatch.queries.inputs import cleaned_events, raw_events, table, training_data
from lapsewatch.session import materialize, new_work_dir_path, create_small_df


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weighted and balanced random forests and score the held-out users."""
    return score_held_out(training_data(spark, data_dir), families.RANDOM_FOREST)


def train_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weighted and balanced logistic regressions and return their coefficients."""
    return fit_logistic_coefficients(training_data(spark, data_dir))


def train_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weighted and balanced gradient boosting models and score the held-out users."""
    return score_held_out(training_data(spark, data_dir), families.GRADIENT_BOOSTING)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weighted and balanced decision trees and score the held-out users."""
    return score_held_out(training_data(spark, data_dir), families.DECISION_TREE)


def train_scaled_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train deeper boosted trees with an upweighted churn class and score the held-out users."""
    return score_held_out(training_data(spark, data_dir), families.SCALED_BOOSTING)


def train_neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weighted and balanced neural networks and score the held-out users."""
    return score_held_out(training_data(spark, data_dir), families.NEURAL_CLASSIFIER)


def train_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on features from before the inactivity window; score held-out users."""
    features_df = materialize(forecast_features(cleaned_events(spark, data_dir)))
    scores_df = score_held_out(
        prepare_training_data(features_df), families.RANDOM_FOREST, [WEIGHTED]
    )
    return scores_df.drop("variant")


def feature_view_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forest's test metrics on lifetime, point-in-time and forecast features."""
    candidate = Candidate(families.RANDOM_FOREST, WEIGHTED)
    output_dir = new_work_dir_path(spark, "views")
    return jobs.compare_feature_views(
        raw_events(spark, data_dir), candidate, output_dir
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all twelve candidate models on the validation set."""
    output_dir = new_work_dir_path(spark, "leaderboard")
    return jobs.compare_models(training_data(spark, data_dir), output_dir).table(spark)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a decision tree grid search and return the validation metrics of each trial."""
    tuner = Tuner(
        training_data(spark, data_dir), Candidate(families.DECISION_TREE, WEIGHTED)
    )
    search = jobs.save_search_results(
        spark, tuner.search_grid(), new_work_dir_path(spark, "grid-search")
    )
    rows = [
        {**record, "place": record["trial"] + 1} for record in search.trial_records()
    ]
    schema = (
        "max_depth int, min_leaf int, criterion string, place int, "
        "tp bigint, fp bigint, fn bigint, tn bigint, val_f1 double, is_best boolean"
    )
    return create_small_df(spark, rows, schema)


def range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics for 50 logistic regression trials across the parameter ranges."""
    tuner = Tuner(
        training_data(spark, data_dir),
        Candidate(families.LOGISTIC_REGRESSION, WEIGHTED),
    )
    search = jobs.save_search_results(
        spark, tuner.search_ranges(), new_work_dir_path(spark, "range-search")
    )
    schema = "trial int, c double, max_iterations int, val_f1 double, val_auc double, is_best boolean"
    return create_small_df(spark, search.trial_records(), schema)


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest (range search), decision tree (grid) and neural network (defaults)."""
    data = training_data(spark, data_dir)
    tuning_tasks = [
        partial(
            jobs.tune_model,
            data,
            Candidate(family, WEIGHTED),
            new_work_dir_path(spark, "tune"),
        )
        for family in (
            families.RANDOM_FOREST,
            families.DECISION_TREE,
            families.NEURAL_CLASSIFIER,
        )
    ]
    rows = [search.summary() for search in run_concurrently(spark, tuning_tasks)]
    schema = "candidate string, method string, trials int, params string, val_f1 double"
    return create_small_df(spark, rows, schema)


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end training job and score the test users with the packaged model."""
    events_df = raw_events(spark, data_dir)
    output_dir = new_work_dir_path(spark, "training")
    return jobs.train_churn_model(events_df, output_dir)


def train_ensemble_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out users with an ensemble of the six model families and each base model."""
    return train_ensemble(
        training_data(spark, data_dir), new_work_dir_path(spark, "ensemble")
    )


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches of run records and return each run's latest parameters and metrics."""
    return upsert_run_log(
        table(spark, data_dir, "run_records"), new_work_dir_path(spark, "runs")
    )


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best candidate or trial of each logged training run."""
    return select_best_runs(table(spark, data_dir, "run_records"))
