"""Tests against hand-computed results for small inputs, covering ties, nulls and boundaries."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql.functions import col, explode, expr, inline, lit, sequence

from lapsewatch.functions.event_time import DAY_MS
from lapsewatch.models.package import ModelPackage
from lapsewatch.models.scorers import LinearModel
from lapsewatch.operators import (
    correlation,
    curves,
    diagnostics,
    drift,
    experiments,
    labels,
    leakage,
    metrics,
    performance,
    profiling,
    sanitizing,
    scoring,
    splitting,
    survival,
)
from lapsewatch.operators.preparation import prepare_training_data
from lapsewatch.plans import evaluation, exploration
from lapsewatch.session import create_small_df
from tests.support import to_epoch_millis

# Scores 0.5 at x = 0, about 0.73 at x = 1 and about 0.88 at x = 2.
MODEL = LinearModel(("x",), (1.0,), 0.0)


def assert_rows_approx_equal(table, expected: list[tuple]) -> None:
    rows = table.orderBy(*table.columns).collect()
    assert list(map(tuple, rows)) == [pytest.approx(row) for row in expected]


@pytest.fixture
def table(spark):
    return lambda schema, *rows: create_small_df(spark, rows, schema)


@pytest.fixture
def events(table):
    """Events ending on day 107: the cutoff is day 100, and users seen since day 70 are active."""
    return table(
        "user_id string, ts bigint, level string",
        ("gone", 70 * DAY_MS - 1, "paid"),
        ("gone", 70 * DAY_MS - 1, "free"),
        ("back", 10 * DAY_MS, "free"),
        ("back", 100 * DAY_MS + 1, "paid"),
        ("edge", 70 * DAY_MS, None),
        ("", 100 * DAY_MS, "Paid"),
        ("new", 107 * DAY_MS, "free"),
        ("untimed", None, "free"),
    )


@pytest.fixture
def raw(table):
    return table(
        "user_id string, ts bigint, page string, level string, seconds double",
        ("a", 0, "Home", "free", nan),
        ("a", 0, "Home", "paid", None),
        ("b", 50 * DAY_MS, "", "paid", inf),
        ("b", 50 * DAY_MS, None, None, 1.0),
        (None, 1, "home", "Paid", 2.0),
    )


@pytest.fixture
def scored(table):
    """Two true positives, one false positive, one false negative, and two invalid rows."""
    rows = [
        (1, 1, 0.9),
        (1, 1, 0.6),
        (0, 1, 0.6),
        (1, 0, 0.2),
        (None, 1, 0.1),
        (0, None, nan),
    ]
    return table("label int, prediction int, score double", *rows)


@pytest.fixture
def users(table):
    """Under ``MODEL``, a is a TP, b an FP, c an FN and d a TN; e cannot be scored."""
    rows = [("a", 2.0, 1), ("b", 1.0, 0), ("c", 0.0, 1), ("d", 0.0, 0), ("e", None, 1)]
    return table("user_id string, x double, churn int", *rows)


def test_unlabelled_users_default_to_active(events):
    all_users_df = events.select("user_id").distinct()
    labelled_df = labels.attach_labels(all_users_df, labels.churn_labels(events))
    expected = [
        ("", 0),
        ("back", 1),
        ("edge", 0),
        ("gone", 1),
        ("new", 0),
        ("untimed", 0),
    ]
    assert_rows_approx_equal(labelled_df, expected)


def test_class_distribution_and_label_reversals(events):
    assert_rows_approx_equal(
        labels.class_distribution(events, [20, 30, 90]),
        [
            (20, 6, 2, 3, 3, 0.5, 1.0, True, True),
            (30, 6, 2, 2, 4, 1 / 3, 2.0, True, True),
            (90, 6, 2, 0, 6, 0.0, 6.0, False, False),
        ],
    )
    assert_rows_approx_equal(
        labels.label_reversals(events, [30, 90]), [(30, 2, 1, 0.5), (90, 0, 0, None)]
    )


def test_survival_curves(events):
    std_error = (2 / 3) ** 0.5 / 3
    assert_rows_approx_equal(
        survival.survival_curves(survival.compute_user_lifetimes(events)),
        [
            ("all", 0, 4, 0, 1, 1, 0, 1, 1),
            ("all", 30, 3, 2, 1, 1 / 3, std_error, 0, 1 / 3 + 1.96 * std_error),
            ("other", 0, 3, 0, 1, 1, 0, 1, 1),
            ("other", 30, 2, 1, 1, 0.5, 0.5**1.5, 0, 1),
            ("paid", 30, 1, 1, 0, 0, 0, 0, 0),
        ],
    )


def test_offer_effects(table, events):
    accounts_df = table(
        "user_id string, campaign string, arm string",
        *[
            ("gone", "gift", "control"),
            ("back", "gift", "treatment"),
            ("", "gift", "treatment"),
        ],
        *[
            ("new", "gift", "control"),
            ("edge", "call", "control"),
            ("absent", "mail", "control"),
        ],
    )
    assert_rows_approx_equal(
        experiments.offer_effects(accounts_df, labels.churn_labels(events)),
        [("call", 0, 1, None, 0, None, None), ("gift", 2, 1, 0.5, 1, -0.5, 0.125**0.5)],
    )


def test_raw_log_profiling(raw):
    counts_df = profiling.count_events_by(raw, ["user_id", "page", "level"])
    assert_rows_approx_equal(profiling.dataset_overview(counts_df, 5), [(5, 5, 2, 3)])
    expected_missing = [("level", 1), ("page", 1), ("seconds", 2), ("user_id", 1)]
    assert_rows_approx_equal(profiling.missing_values(raw), expected_missing)
    assert_rows_approx_equal(
        profiling.top_pages(counts_df, 2), [("", 2, 1, 3), ("Home", 1, 2, 3)]
    )
    expected_levels = [("Paid", 1, 0.25), ("free", 1, 0.25), ("paid", 2, 0.5)]
    assert_rows_approx_equal(profiling.level_distribution(counts_df), expected_levels)
    assert_rows_approx_equal(profiling.level_changers(counts_df), [(1, 50)])


def test_exploratory_report(raw, output):
    stats = {
        row[:2]: row.figure
        for row in exploration.explore_event_log(raw, output).collect()
    }
    assert [
        stats["overview", item] for item in ("rows", "users", "level_changers")
    ] == [5, 2, 1]
    assert [stats["churn", item] for item in ("users", "churned", "churn_rate")] == [
        2,
        1,
        0.5,
    ]
    # home_visits is the only feature that differs between the two users.
    assert {
        key: value for key, value in stats.items() if "co" in key[0]
    } == pytest.approx(
        {("churn_correlation", "home_visits"): 1, ("collinear", "home_visits|churn"): 1}
    )


def test_label_correlations_are_absolute_and_break_ties_by_name(table):
    rows = [(-1.0, 1.0, 5.0, 0.0, 0), (1.0, -1.0, 5.0, 1.0, 1), (nan, inf, 5.0, 0.0, 1)]
    features_df = table(
        "b double, a double, constant double, weak double, churn int", *rows
    )
    correlations_df = correlation.top_label_correlations(
        features_df, features_df.columns[:-1]
    )
    assert_rows_approx_equal(
        correlations_df, [("a", 1, 1), ("b", 2, 1), ("weak", 3, 0.5)]
    )


def test_split_overlap(table):
    rows = [
        ("a", "train"),
        ("a", "train"),
        ("a", "test"),
        ("A", "test"),
        ("a", "Validation"),
    ]
    assert_rows_approx_equal(
        splitting.split_overlap(table("user_id string, split string", *rows)),
        [
            ("train", "test", 1, 2, 1),
            ("train", "validation", 1, 0, 0),
            ("validation", "test", 0, 2, 0),
        ],
    )


def test_drops_incomplete_and_unlabelled_users(table):
    feature_rows = [
        ("a", inf),
        ("a", inf),
        ("b", nan),
        ("c", None),
        ("d", 1.0),
        ("e", 1.0),
    ]
    label_rows = [("a", 1), ("a", 1), ("b", 0), ("c", 0), ("d", None), ("f", 1)]
    users_df = table("user_id string, x double", *feature_rows)
    labels_df = table("user_id string, churn int", *label_rows)
    assert_rows_approx_equal(
        sanitizing.drop_incomplete_rows(users_df, labels_df, ["x"]), [("a", inf, 1)]
    )


def test_confusion_matrix_and_classification_report(scored):
    assert_rows_approx_equal(
        metrics.confusion_matrix(scored, []),
        [(0, 0, 0), (0, 1, 1), (1, 0, 1), (1, 1, 2)],
    )
    assert_rows_approx_equal(
        metrics.classification_report(scored, []),
        [
            ("0", 0, 0, 0, 1),
            ("1", 2 / 3, 2 / 3, 2 / 3, 3),
            ("accuracy", None, None, 0.5, 4),
            ("macro avg", 1 / 3, 1 / 3, 1 / 3, 4),
            ("weighted avg", 0.5, 0.5, 0.5, 4),
        ],
    )


def test_tied_scores_share_one_pr_curve_point(scored):
    assert_rows_approx_equal(
        curves.pr_curve(curves.compute_operating_points(scored, []), []),
        [
            (0, None, 1, 0),
            (1, 0.9, 1, 1 / 3),
            (3, 0.6, 2 / 3, 2 / 3),
            (4, 0.2, 0.75, 1),
        ],
    )


def test_best_validation_threshold_is_applied(scored, output):
    model_splits = inline(expr("array(('tuned', 'validation'), ('unseen', 'test'))"))
    scored_df = scored.select(model_splits.alias("model_name", "split"), "*").filter(
        "score < 0.5"
    )
    assert_rows_approx_equal(
        evaluation.retune_thresholds(scored_df, output).select(
            "threshold", "score", "tuned_prediction"
        ),
        [(0.2, 0.1, 0), (0.2, 0.2, 1), (0.5, 0.1, 0), (0.5, 0.2, 0)],
    )


def test_each_group_uses_best_available_score_source(table):
    scored_df = table(
        "model string, score double, margin double, prediction int",
        *[("p", 0.4, 9.0, 0), ("p", nan, 9.0, 0), ("c", None, inf, 1)],
        *[("m", None, -1.0, 0), ("m", nan, 0.0, 0), ("m", None, 3.0, 1)],
    )
    assert_rows_approx_equal(
        diagnostics.positive_score(scored_df, ["model"]).select(
            "source", "positive_score"
        ),
        [
            *[("class", 1), ("margin", 0), ("margin", 0.25), ("margin", 1)],
            *[("probability", None), ("probability", 0.4)],
        ],
    )


def test_leakage_flags_at_threshold_boundaries(table):
    correct_out_of_50 = {
        "at limit": (49, 40),
        "better": (30, 35),
        "plain": (40, 40),
        "same": (41, 41),
    }
    rows = [
        (model, split, 0, int(i >= num_correct))
        for model, counts in correct_out_of_50.items()
        for split, num_correct in zip(("train", "validation"), counts, strict=True)
        for i in range(50)
    ]
    scored_df = table(
        "model_name string, split string, label int, prediction int", *rows
    )
    assert_rows_approx_equal(
        leakage.score_leakage_flags(scored_df),
        [
            ("at limit", 0.98, 0.8, 0, 0, True, False, False, False, True),
            ("better", 0.6, 0.7, 0, 0, False, False, True, False, True),
            ("plain", 0.8, 0.8, 0, 0, False, False, False, False, False),
            ("same", 0.82, 0.82, 0, 0, False, False, False, True, True),
        ],
    )


def test_error_slices_count_duplicate_rows(table, users):
    rows = [
        ("a", 1, 0),
        ("a", 1, 0),
        ("c", 0, 1),
        ("b", 0, 0),
        ("e", 1, 0),
        ("unknown", 1, 0),
    ]
    scored_df = table("user_id string, label int, prediction int", *rows)
    users = users.withColumns({"twin": col("x"), "blank": lit(nan)})
    means_df = diagnostics.error_means(scored_df, users, ["x", "twin", "blank"], [])
    expected = [("twin", 1, 4 / 3, 1, 1 / 3), ("x", 2, 4 / 3, 1, 1 / 3)]
    assert_rows_approx_equal(diagnostics.error_slices(means_df, []), expected)


def test_error_analysis(users, output):
    data = prepare_training_data(users, lambda df: df.withColumn("split", lit("test")))
    report_df = evaluation.analyse_errors(data, ModelPackage("model", MODEL), output)
    # Predicting churn for all users or only for user a ties at F1 = 2/3; the lower threshold wins.
    assert_rows_approx_equal(
        report_df.filter("section NOT LIKE 'bin%'"),
        [
            *[("confusion", cell, 1) for cell in ("fn", "fp", "tn", "tp")],
            ("error_mean", "x", 0.5),
            *[("ranking", "best_f1", 2 / 3), ("ranking", "best_threshold", 0.5)],
            ("ranking", "roc_auc", 0.625),
        ],
    )


def test_performance_drift_and_backtest(users):
    package = ModelPackage(
        "model", MODEL, {"accuracy": 0.54, "f1": 0.56, "roc_auc": 0.5}
    )
    assert_rows_approx_equal(
        performance.performance_drift(users, [package]).drop("model_name"),
        [
            ("accuracy", 4, 0.54, 0.5, 0.04, False),
            ("f1", 4, 0.56, 0.5, 0.06, True),
            ("precision", 4, None, 0.5, None, False),
            ("recall", 4, None, 0.5, None, False),
            ("roc_auc", 4, 0.5, 0.625, -0.125, False),
        ],
    )
    snapshots_df = users.withColumn("cutoff_ts", explode(sequence("churn", lit(1))))
    assert_rows_approx_equal(
        performance.backtest(snapshots_df, MODEL),
        [(0, 2, 0, 1, 0.5, 0, 0, 0, None), (1, 4, 2, 2, 0.5, 0.5, 0.5, 0.5, 0.625)],
    )


def test_weekly_drift_compares_only_consecutive_weeks(table):
    page_by_day = {"2025-03-03": "Home", "2025-03-10": "Help", "2025-03-24": "Home"}
    rows = [
        (str(user_id), to_epoch_millis(day), page)
        for day, page in page_by_day.items()
        for user_id in range(4)
    ]
    summary_df = drift.weekly_drift_summary(
        table("user_id string, ts bigint, page string", *rows)
    )
    assert_rows_approx_equal(
        summary_df,
        [(date(2025, 3, 10), 4, 4, "home_visits,help_visits", 2, 2 / 19, False)],
    )


def test_risk_level_boundaries(table):
    scores_df = table(
        "score double", *zip([None, 0.29999, 0.3, 0.69999, 0.7, inf, nan])
    )
    risk_levels = [
        row.risk_level for row in scoring.with_risk_level(scores_df).collect()
    ]
    assert risk_levels == [None, "Low", "Medium", "Medium", "High", None, None]
