"""Tests for metrics, curves and feature importances against hand-computed and brute-force results."""

import random
from collections import Counter

import numpy as np
import pytest

from lapsewatch.models.scorers import LinearModel
from lapsewatch.operators import curves, diagnostics, metrics, sketches
from lapsewatch.session import create_small_df
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    index_rows_by,
    make_labelled_users,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

MODEL_KEYS = ["model_name"]


def make_scored_df(spark, rows):
    """Build a scored DataFrame from (model, label, score) rows, predicting 1 when score > 0.5."""
    schema = "model_name string, label int, score double, prediction int"
    return create_small_df(
        spark, [(*row, int((row[2] or 0) > 0.5)) for row in rows], schema
    )


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(5)
    transforms = {
        "smooth": lambda x: x,
        "tied": lambda x: int(x * 4) / 4,
        "crowded": lambda x: 1 - (1 - x) * 1e-9,
        "constant": lambda x: 0.5,
    }
    labels = [int(rng.random() < 0.3) for _ in range(1_501)]
    raw_scores = [rng.betavariate(2 + 2 * label, 3) for label in labels]
    return {
        name: (labels, [transform(x) for x in raw_scores])
        for name, transform in transforms.items()
    }


@pytest.fixture(scope="module")
def scored(spark, samples):
    rows = [
        (name, *pair)
        for name, sample in samples.items()
        for pair in zip(*sample, strict=True)
    ]
    invalid_rows = [
        ("smooth", None, 0.9),
        ("smooth", 2, 0.9),
        ("smooth", 1, float("nan")),
    ]
    return make_scored_df(spark, rows + invalid_rows)


def test_binary_and_weighted_metrics_match_known_confusion_matrix(spark):
    cell_counts = {(1, 0.9): 3, (0, 0.9): 3, (1, 0.1): 5, (0, 0.1): 78}
    scored_df = make_scored_df(
        spark, [("m", *cell) for cell in Counter(cell_counts).elements()]
    )
    binary = metrics.binary_metrics(scored_df, MODEL_KEYS).first()
    weighted = metrics.weighted_metrics(scored_df, MODEL_KEYS).first()
    assert binary[1:] == pytest.approx((89, 81 / 89, 0.5, 0.375, 3 / 7))
    assert weighted[3:6] == pytest.approx((0.900230134, 0.910112360, 0.904239909))


def test_auc_and_thresholds_match_hand_computed_values(spark):
    scored_df = make_scored_df(
        spark, [("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)]
    )
    points_df = curves.compute_operating_points(scored_df, MODEL_KEYS)
    best = curves.find_best_f1_threshold(points_df, MODEL_KEYS).first()
    assert curves.roc_auc(scored_df, MODEL_KEYS).first().roc_auc == 0.75
    assert (best.threshold, best.f1, best.threshold_below) == (0.35, 0.8, 0.1)
    assert curves.find_min_cost_threshold(points_df, MODEL_KEYS).first()[1:] == (
        0.35,
        3,
        1,
        0,
        10,
    )
    assert curves.find_min_cost_threshold(points_df, MODEL_KEYS, 1, 0).first()[1:] == (
        None,
        0,
        0,
        2,
        0,
    )


def test_exact_and_approximate_auc_match_pairwise_auc(scored, samples):
    expected = {name: pairwise_auc(*sample) for name, sample in samples.items()}
    exact, approximate = (
        dict(auc_fn(scored, MODEL_KEYS).select("model_name", "roc_auc").collect())
        for auc_fn in (curves.roc_auc, sketches.roc_auc_approx)
    )
    assert exact == pytest.approx(expected, rel=1e-12)
    assert approximate == pytest.approx(expected, abs=0.0025)


@pytest.mark.parametrize("area", [curves.roc_auc, sketches.roc_auc_approx])
def test_auc_is_null_for_single_class(spark, area):
    scored_df = make_scored_df(
        spark, [("ones", 1, 0.2), ("ones", 1, 0.7), ("zeros", 0, 0.3)]
    )
    assert sorted(area(scored_df, MODEL_KEYS).collect()) == [
        ("ones", 2, 0, None),
        ("zeros", 0, 1, None),
    ]


def test_roc_curve_drops_intermediate_points_and_preserves_auc(scored, samples):
    curve_pdf = curves.roc_curve(
        curves.compute_operating_points(scored, MODEL_KEYS), MODEL_KEYS
    ).toPandas()
    for name, points in curve_pdf.sort_values(["fp", "tp"]).groupby("model_name"):
        assert np.trapezoid(points.tpr, points.fpr) == pytest.approx(
            pairwise_auc(*samples[name])
        )
    assert (curve_pdf.model_name == "smooth").sum() < 1_000


def test_calibration_bins_match_interpolated_deciles(scored, samples):
    bins_df = curves.calibration_curve(
        curves.compute_operating_points(scored, MODEL_KEYS), MODEL_KEYS
    )
    expected = Counter(
        (name, int(index))
        for name, (_, scores) in samples.items()
        for index in np.searchsorted(np.sort(scores)[150:1500:150], scores)
    )
    assert {
        key: row.samples
        for key, row in index_rows_by(bins_df, "model_name", "bin").items()
    } == expected


def test_permutation_importance_is_close_to_expected_value_and_deterministic(spark):
    users_df = make_labelled_users(spark, 800)
    model = LinearModel(
        ("signal", "noise", "constant", "absent"), (2.0, 0.01, -1.0, 5.0), 0.0
    )
    importances_df = diagnostics.permutation_importance(model, users_df)
    by_feature = index_rows_by(importances_df, "feature")

    users_pdf = users_df.toPandas()
    churn = users_pdf.churn.to_numpy()
    other_terms = (0.01 * users_pdf.noise - 3).to_numpy()
    positive_rate = (other_terms[:, None] + 2 * users_pdf.signal.to_numpy() > 0).mean(
        axis=1
    )
    permuted_f1 = (
        2 * (positive_rate * churn).sum() / (positive_rate.sum() + churn.sum())
    )
    signal = by_feature["signal"]
    assert signal.place == 1 and signal.importance_std > 0
    assert signal.importance_mean == pytest.approx(
        signal.baseline_f1 - permuted_f1, abs=0.03
    )
    assert by_feature["constant"][2:4] == by_feature["absent"][2:4] == (0.0, 0.0)
    assert_same_rows(
        diagnostics.permutation_importance(model, users_df.repartition(3)),
        importances_df,
    )


def test_permutation_importance_is_zero_for_empty_input(spark):
    model = LinearModel(("signal", "noise"), (2.0, 0.01), 0.0)
    importances_df = diagnostics.permutation_importance(
        model, make_labelled_users(spark, 0), "recall"
    )
    assert importances_df.collect() == [("noise", 0, 0, 0, 1), ("signal", 0, 0, 0, 2)]
