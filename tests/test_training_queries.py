"""Tests that the built-in training queries reach acceptable performance on held-out data."""

import json

import pytest

from lapsewatch.models.candidates import CANDIDATES
from lapsewatch.queries import training
from lapsewatch.queries.inputs import training_data
from tests.support import pairwise_auc, index_rows_by

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def counts(spark, small_tables):
    return training_data(spark, small_tables).counts


@pytest.fixture(scope="module")
def f1_of_flagging_everyone(counts):
    validation_counts = counts["validation"]
    return (
        2
        * validation_counts.churned
        / (validation_counts.users + validation_counts.churned)
    )


def select_best(rows):
    (best,) = [row for row in rows if row.is_best]
    assert best is max(rows, key=lambda row: row.val_f1)
    return best


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [
        (training.train_random_forest, 0.75),
        (training.train_gradient_boosting, 0.7),
        (training.train_decision_tree, 0.65),
        (training.train_scaled_boosting, 0.7),
        (training.train_neural_classifier, 0.7),
    ],
)
def test_both_variants_meet_minimum_test_auc(
    spark, small_tables, counts, query, least_auc
):
    variants = dict(list(query(spark, small_tables).toPandas().groupby("variant")))
    assert list(variants) == ["balanced", "weighted"]
    for variant_pdf in variants.values():
        test_pdf = variant_pdf[variant_pdf.split == "test"]
        assert (
            len(set(variant_pdf.user_id))
            == len(variant_pdf)
            == len(test_pdf) + counts["validation"].users
        )
        assert pairwise_auc(test_pdf.churn, test_pdf.probability) >= least_auc


def test_forecast_model_meets_minimum_holdout_auc(spark, small_tables):
    predictions_pdf = training.train_forecast_model(spark, small_tables).toPandas()
    assert pairwise_auc(predictions_pdf.churn, predictions_pdf.probability) >= 0.7


def test_future_data_leakage_inflates_auc(spark, small_tables):
    views = index_rows_by(training.feature_view_comparison(spark, small_tables), "view")
    test_pdf = (
        training.train_forecast_model(spark, small_tables)
        .where("split = 'test'")
        .toPandas()
    )
    assert [view[1:3] for view in views.values()] == [
        (len(test_pdf), test_pdf.churn.sum())
    ] * 3
    assert views["forecast"].roc_auc == pytest.approx(
        pairwise_auc(test_pdf.churn, test_pdf.probability)
    )
    assert views["point-in-time"].roc_auc > views["forecast"].roc_auc


def test_leaderboard(spark, small_tables, counts, f1_of_flagging_everyone):
    rows = training.model_leaderboard(spark, small_tables).collect()
    assert [row.candidate for row in rows] == [
        candidate.name for candidate in CANDIDATES
    ]
    assert {row.status for row in rows} == {"Success"}
    sample_sizes = [counts["train"].users, 2 * counts["train"].churned]
    assert [row.training_samples for row in rows] == sample_sizes * 6
    assert select_best(rows).val_f1 > f1_of_flagging_everyone


def test_grid_search(spark, small_tables, counts, f1_of_flagging_everyone):
    rows = training.grid_search(spark, small_tables).collect()
    assert (rows[1][:4], rows[-1][:4]) == ((3, 1, "entropy", 2), (30, 4, "entropy", 24))
    class_counts = (counts["validation"].churned, counts["validation"].active)
    assert {(row.tp + row.fn, row.fp + row.tn) for row in rows} == {class_counts}
    assert select_best(rows).val_f1 > f1_of_flagging_everyone


def test_range_search(spark, small_tables):
    rows = training.range_search(spark, small_tables).collect()
    c_values = sorted(row.c for row in rows)
    assert [row.trial for row in rows] == list(range(50))
    assert 0.01 <= c_values[0] < 0.1 and 10 < c_values[-1] <= 100
    assert select_best(rows).val_auc >= 0.75


def test_each_candidate_uses_its_own_tuning_method(spark, tiny_tables):
    rows = training.tune_model(spark, tiny_tables).collect()
    assert [row[1:3] for row in rows] == [("range", 50), ("grid", 24), ("default", 1)]
    assert 50 <= json.loads(rows[0].params)["trees"] <= 400


def test_end_to_end_training_meets_minimum_test_auc(spark, small_tables):
    predictions_pdf = training.train_churn_model(spark, small_tables).toPandas()
    ((candidate, trials),) = set(
        zip(predictions_pdf.candidate, predictions_pdf.trials, strict=True)
    )
    assert trials == {"decision_tree": 24, "neural_classifier": 1}.get(
        candidate.split()[0], 50
    )
    assert pairwise_auc(predictions_pdf.churn, predictions_pdf.probability) >= 0.7
