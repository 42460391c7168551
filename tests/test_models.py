"""Tests for model fitting, comparison, tuning and packaging on synthetic users."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from lapsewatch.models import families, tuning
from lapsewatch.models.blending import minimise_on_simplex
from lapsewatch.models.candidates import (
    Candidate,
    score_held_out,
    fit_logistic_coefficients,
)
from lapsewatch.models.families import (
    DECISION_TREE,
    FAMILIES,
    LOGISTIC_REGRESSION,
    ParamRange,
)
from lapsewatch.models.package import (
    ModelPackage,
    PackageError,
    find_package,
    load_package,
    load_packages,
    save_package,
)
from lapsewatch.models.scorers import LinearModel
from lapsewatch.models.training_set import (
    BALANCED,
    MAX_FIT_ROWS_KEY,
    WEIGHTED,
    repeat_rows,
    training_set,
)
from lapsewatch.operators.features import labelled_features
from lapsewatch.operators.preparation import prepare_training_data
from lapsewatch.operators.runs import select_best_runs
from lapsewatch.operators.scoring import score_users
from lapsewatch.plans import training
from lapsewatch.plans.ensemble import train_ensemble
from lapsewatch.queries.inputs import baseline_users, cleaned_events
from lapsewatch.session import materialize, create_small_df
from lapsewatch.stores.runs import RunStore
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    index_rows_by,
    make_labelled_users,
)

LINEAR_MODEL = LinearModel(("signal", "absent"), (2.0, 9.0), -1.0)
ENSEMBLE_FAMILIES = [families.RANDOM_FOREST, *families.BOOSTING_FAMILIES]


@pytest.fixture(scope="module")
def users(spark):
    return make_labelled_users(spark)


@pytest.fixture(scope="module")
def data(users):
    return prepare_training_data(users)


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_each_family_learns_signal_and_round_trips_through_package(
    spark, data, output, family
):
    model = Candidate(family, WEIGHTED).fit(training_set(data, WEIGHTED))
    package = ModelPackage("a model", model, {"f1": 0.5})
    loaded = load_package(spark, save_package(spark, package, output))
    assert replace(loaded, model=model) == package

    test_df = data.split("test")
    scores_df = model.score(test_df)
    assert_same_rows(loaded.model.score(test_df), scores_df)
    assert_same_rows(model.score(scores_df), scores_df)
    scores_pdf = scores_df.toPandas()
    assert pairwise_auc(scores_pdf.churn, scores_pdf.probability) > 0.8
    assert (scores_pdf.prediction == (scores_pdf.probability > 0.5)).all()

    invalid_df = test_df.withColumn("signal", when(col("churn") == 1, float("inf")))
    predictions_df = score_users(invalid_df, [loaded]).select(
        "prediction", "probability", "risk_level"
    )
    assert predictions_df.distinct().collect() == [(None, None, None)]


def test_fit_is_independent_of_row_order_and_held_out_labels(users, data):
    held_out_ids = [row.user_id for row in data.split("validation", "test").collect()]
    flipped_label = when(col("user_id").isin(held_out_ids), 1 - col("churn")).otherwise(
        col("churn")
    )
    perturbed_data = prepare_training_data(
        users.withColumn("churn", flipped_label).orderBy("noise")
    )
    original_df, perturbed_df = (
        score_held_out(dataset, families.RANDOM_FOREST)
        for dataset in (data, perturbed_data)
    )
    assert_same_rows(original_df.drop("churn"), perturbed_df.drop("churn"))


@pytest.mark.parametrize("source", ["feature table", "log with a very busy user"])
def test_logistic_regression_converges_to_optimum(spark, small_tables, source):
    if source == "feature table":
        data = prepare_training_data(baseline_users(spark, small_tables))
    else:
        events_df = cleaned_events(spark, small_tables)
        data = prepare_training_data(materialize(labelled_features(events_df)))
    train_pdf = data.split("train").toPandas().assign(intercept=1.0)
    terms = [*data.features, "intercept"]
    x = train_pdf[terms].to_numpy()
    y = train_pdf.churn.to_numpy()
    weight = train_pdf.weight.to_numpy()
    penalty = np.diag([1.0] * len(data.features) + [0.0])

    def objective(beta):
        return (
            weight @ (np.logaddexp(0, x @ beta) - y * (x @ beta))
            + beta @ penalty @ beta / 2
        )

    optimal_beta = np.zeros(len(terms))
    for _ in range(100):
        p = (1 + np.tanh(x @ optimal_beta / 2)) / 2
        hessian = x.T * (weight * p * (1 - p)) @ x + penalty
        optimal_beta -= (
            np.linalg.solve(hessian, x.T @ (weight * (p - y)) + penalty @ optimal_beta)
            / 2
        )

    coefficients = index_rows_by(fit_logistic_coefficients(data), "variant", "term")
    fitted_loss = objective(
        np.array([coefficients[WEIGHTED, term].coefficient for term in terms])
    )
    assert fitted_loss == pytest.approx(objective(optimal_beta), rel=1e-4)
    assert coefficients[BALANCED, "intercept"].training_samples == 2 * y.sum()


def test_single_class_data_produces_no_model(users, output):
    data = prepare_training_data(users.withColumn("churn", lit(0)))
    assert (
        score_held_out(data, DECISION_TREE).isEmpty()
        and fit_logistic_coefficients(data).isEmpty()
    )
    assert training.compare_models(data, output).best is None


def test_comparison_continues_after_candidate_failure(spark, data, output):
    def failing_fit(train):
        raise ArithmeticError("made-up failure")

    duplicate_family = replace(LOGISTIC_REGRESSION, name="twin")
    model_families = [
        families.ModelFamily("broken", failing_fit),
        LOGISTIC_REGRESSION,
        duplicate_family,
    ]
    leaderboard = training.compare_models(
        data, output, [Candidate(f, WEIGHTED) for f in model_families]
    )
    failed, first, second = leaderboard.table(spark).collect()
    assert (failed.status, failed.val_f1) == (
        "Failed: ArithmeticError: made-up failure",
        None,
    )
    assert first.val_f1 == second.val_f1 and (first.is_best, second.is_best) == (
        True,
        False,
    )

    run_summary = select_best_runs(
        RunStore(spark, f"{output}/run_log").records()
    ).first()
    assert (run_summary.children, run_summary.successes, run_summary.best_run_name) == (
        3,
        2,
        first.candidate,
    )
    assert find_package(spark, f"{output}/models").performance["f1"] == first.val_f1


def test_large_grid_is_sampled_deterministically():
    param_sets = tuning.expand_grid(families.SCALED_BOOSTING.grid, 50)
    assert len({json.dumps(params) for params in param_sets}) == 50
    assert param_sets == tuning.expand_grid(families.SCALED_BOOSTING.grid, 50)


def test_latin_hypercube_samples_every_stratum():
    param_sets = families.sample_latin_hypercube(
        {"n": ParamRange(1, 4), "c": ParamRange(0.01, 100.0, True)}, 4
    )
    assert sorted(params["n"] for params in param_sets) == [1, 2, 3, 4]
    assert sorted(np.floor(np.log10(params["c"])) for params in param_sets) == [
        -2,
        -1,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("depth_range", "depth_grid", "use_ranges", "method"),
    [
        (ParamRange(1, 4), (1, 2), True, "range"),
        (ParamRange(1, 4), (1, 2), False, "grid"),
        (ParamRange(40, 50), (40, 2), True, "grid"),
        (ParamRange(40, 50), (40,), True, "default"),
    ],
)
def test_tuning_falls_back_from_range_to_grid_to_default(
    spark, data, output, depth_range, depth_grid, use_ranges, method
):
    # MLlib rejects depths above 30, so those trials fail.
    tree_family = replace(
        DECISION_TREE, ranges={"max_depth": depth_range}, grid={"max_depth": depth_grid}
    )
    search = training.tune_model(
        data, Candidate(tree_family, BALANCED), output, 3, use_ranges
    )
    f1_scores = [trial.metrics.get("f1", -1) for trial in search.trials]
    assert (search.method, search.best.number) == (
        method,
        f1_scores.index(max(f1_scores)),
    )

    scores_pdf = (
        find_package(spark, f"{output}/models")
        .model.score(data.split("validation"))
        .toPandas()
    )
    f1 = (
        2
        * (scores_pdf.prediction * scores_pdf.churn).sum()
        / (scores_pdf.prediction + scores_pdf.churn).sum()
    )
    reported_metrics = [search.best.metrics[name] for name in ("f1", "roc_auc")]
    assert reported_metrics == pytest.approx(
        [f1, pairwise_auc(scores_pdf.churn, scores_pdf.probability)]
    )


@pytest.mark.parametrize("budget", [5, 50])
@pytest.mark.parametrize("family", ENSEMBLE_FAMILIES, ids=lambda family: family.name)
def test_sampled_tree_counts_cover_full_range(family, budget):
    tree_range = family.ranges["trees"]
    tree_counts = sorted(
        params["trees"] for params in family.spread_over(family.ranges, budget)
    )
    assert len(tree_counts) == budget
    for stratum, num_trees in enumerate(tree_counts):
        assert (
            tree_range.at(stratum / budget)
            <= num_trees
            <= tree_range.at((stratum + 1) / budget)
        )


@pytest.mark.parametrize(
    ("family", "settings"),
    [
        (families.SCALED_BOOSTING, [{"trees": n, "row_share": 0.8} for n in (2, 5)]),
        (LOGISTIC_REGRESSION, [{"c": 0.01}, {"c": 50.0}]),
    ],
)
def test_shared_fit_matches_separate_fits(data, family, settings):
    train_set = training_set(data, WEIGHTED)
    test_df = data.split("test")
    for params, shared_model in zip(
        settings, family.fit_together(train_set, settings), strict=True
    ):
        assert_same_rows(
            shared_model.score(test_df), family.fit(train_set, **params).score(test_df)
        )


@pytest.mark.parametrize(
    "family", ENSEMBLE_FAMILIES[:2], ids=lambda family: family.name
)
def test_truncated_ensemble_round_trips_through_package(spark, data, output, family):
    truncated = family.fit(
        training_set(data, WEIGHTED), trees=4, max_depth=2
    ).first_trees(2)
    loaded = load_package(
        spark, save_package(spark, ModelPackage("part", truncated), output)
    ).model
    assert len(loaded.pipeline.stages[0].trees) == 2
    assert_same_rows(loaded.score(data.rows), truncated.score(data.rows))


def test_max_fit_rows_limits_training_but_not_scoring(spark, data):
    train_counts = data.counts["train"]
    spark.conf.set(MAX_FIT_ROWS_KEY, "100")
    try:
        first_df, second_df = (training_set(data, WEIGHTED).rows for _ in range(2))
        scores_df = score_held_out(data, DECISION_TREE, [WEIGHTED])
    finally:
        spark.conf.unset(MAX_FIT_ROWS_KEY)
    assert_same_rows(first_df, second_df)
    row_count, churn_count = first_df.agg(F.count("*"), F.sum("churn")).first()
    assert (
        row_count == 100
        and abs(churn_count - 100 * train_counts.churned / train_counts.users) < 1
    )
    assert scores_df.count() == data.split("validation", "test").count()


def test_blend_weights_minimise_squared_error():
    rng = np.random.default_rng(1)
    errors = rng.normal(size=(50, 1)) + rng.normal(size=(50, 5)) * [0.2, 0.5, 1, 3, 0.4]
    errors = np.column_stack([errors, errors[:, 0]])
    weights = minimise_on_simplex(errors.T @ errors)
    random_weights = rng.dirichlet([0.3] * 6, 20_000)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (
        np.square(errors @ weights).sum()
        <= np.square(errors @ random_weights.T).sum(axis=0).min()
    )


@pytest.mark.slow
def test_ensemble_is_weighted_mean_of_members(data, output):
    scores_pdf = train_ensemble(data, output).toPandas().set_index("user_id")
    blended = scores_pdf[scores_pdf.model_name == "ensemble"]
    members = scores_pdf[scores_pdf.model_name != "ensemble"]
    weighted_mean = (members.weight * members.probability).groupby("user_id").sum()
    assert len(members) == 6 * len(blended) and members.weight.sum() == pytest.approx(
        len(blended)
    )
    assert np.allclose(blended.probability, weighted_mean[blended.index])
    assert pairwise_auc(blended.churn, blended.probability) > 0.9


def test_boosting_trial_fits_configured_number_of_trees(data):
    tuner = tuning.Tuner(data, Candidate(families.SCALED_BOOSTING, WEIGHTED))
    search = tuner.search_grid(
        {"trees": (12,), "row_share": (0.8,), "feature_share": (0.8,)}
    )
    assert search.model.pipeline.stages[0].getNumTrees == 12
    assert search.best.metrics["roc_auc"] > 0.8


def test_linear_model_types_and_risk_levels(spark):
    rows = [("low", -400.0), ("even", 0.5), ("gap", None)]
    users = create_small_df(spark, rows, "id string, signal double")
    model_types = ["logistic", "margin", "one_class"]
    packages = [
        ModelPackage(name, replace(LINEAR_MODEL, model_type=name))
        for name in model_types
    ]
    scores = index_rows_by(
        score_users(users, packages, keep=["id"]), "model_name", "id"
    )
    assert [scores[name, "even"][2:5] for name in model_types] == [
        (0, 0.5, "Medium"),
        (0, 0.0, "Low"),
        (0, 0.5, "Medium"),
    ]
    assert scores["logistic", "low"].probability == 0
    assert {scores[name, "gap"][2:] for name in model_types} == {(None, None, None, 2)}


@pytest.mark.parametrize("count", [0, 20])
def test_scoring_supports_any_number_of_packages(users, count):
    packages = [ModelPackage(f"model {index}", LINEAR_MODEL) for index in range(count)]
    assert score_users(users, packages).count() == count * users.count()


def test_saving_existing_name_overwrites_only_that_package(spark, output):
    names = ["../a/b", "a b", "a_b"]
    for name, f1 in [*zip(names, (0.1, 0.2, 0.3), strict=True), ("a b", 0.9)]:
        path = save_package(spark, ModelPackage(name, LINEAR_MODEL, {"f1": f1}), output)
        assert Path(path).parent == Path(output)
    f1_by_name = {
        package.name: package.performance["f1"]
        for package in load_packages(spark, output)
    }
    assert f1_by_name == {"../a/b": 0.1, "a b": 0.9, "a_b": 0.3}


def test_find_package_returns_latest_complete_package(spark, output):
    for stage, day in (("newest", 9), ("older", 2)):
        package = ModelPackage("model", LINEAR_MODEL, trained_at=datetime(2025, 1, day))
        save_package(spark, package, output, stage)
    Path(output, "model_stopped_midway", "pipeline-0").mkdir(parents=True)
    assert find_package(spark, output).trained_at.day == 9


def test_missing_and_incomplete_packages_raise_package_error(
    spark, output, tiny_tables
):
    with pytest.raises(PackageError, match="no model package at"):
        load_packages(spark, output)
    with pytest.raises(PackageError, match="no model package named 'Prod_V3'"):
        find_package(spark, f"{tiny_tables}/model_packages.parquet", "Prod_V3")

    path = save_package(spark, ModelPackage("model", LINEAR_MODEL), output)
    Path(path, "metadata", "v00000002.json").write_text('{"model_name": "model"}')
    with pytest.raises(PackageError, match="incomplete"):
        load_package(spark, path)


def test_repeat_rows_is_exact_across_block_boundaries(spark):
    repeat_counts = [0, 1, 2, 1023, 1024, 1025, 2048, 5000]
    df = spark.range(1).select(explode(lit(repeat_counts)).alias("times"))
    repeated_df = repeat_rows(df, col("times"))
    assert repeated_df.columns == ["times"]
    assert dict(repeated_df.groupBy("times").count().collect()) == {
        n: n for n in repeat_counts if n
    }
