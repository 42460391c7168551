"""Tests for drift detection against hand-computed and brute-force results."""

import math

import numpy as np
import pytest

from lapsewatch.operators import drift
from lapsewatch.plans import monitoring
from lapsewatch.schema import FEATURES
from lapsewatch.session import create_small_df
from tests.support import index_rows_by

pytestmark = pytest.mark.usefixtures("many_tasks")


def sample(spark, values):
    return create_small_df(spark, [(value,) for value in values], "x double")


def distance(a, b) -> float:
    a, b = (np.sort([x for x in values if not math.isnan(x)]) for values in (a, b))
    pooled = np.concatenate([a, b])
    ecdfs = [
        np.searchsorted(values, pooled, "right") / len(values) for values in (a, b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


@pytest.mark.parametrize("size", [50, 20_000])
def test_ks_uses_asymptotic_p_value_for_all_sample_sizes(spark, size):
    # The shift makes the scaled KS statistic 1, for which the Kolmogorov series gives p = 0.27.
    shift = round(math.sqrt(2 * size))
    samples = sample(spark, range(size)), sample(spark, range(shift, size + shift))
    result_df = drift.ks_drift(*samples, ["x"])
    assert result_df.first()[3:5] == pytest.approx((shift / size, 0.26999967))


def test_identical_or_empty_samples_show_no_drift(spark):
    values_df = sample(spark, [1, 1, 2, math.inf, math.nan, None])
    assert drift.ks_drift(values_df, values_df, ["x", "absent"]).collect() == [
        ("x", 4, 4, 0, 1, False)
    ]
    null_df = sample(spark, [None])
    assert drift.ks_drift(values_df, null_df, ["x"]).collect() == [
        ("x", 4, 0, None, None, False)
    ]


def test_exact_and_profile_based_ks_statistics_match_numpy(spark, output):
    rng = np.random.default_rng(6)

    def make_users(size: int, shift: float):
        with_non_finite = rng.normal(size=size)
        with_non_finite[:: int(9 + 40 * shift)], with_non_finite[1::17] = np.inf, np.nan
        columns = {
            "total_events": rng.normal(shift, 1, size),
            "peak_hour": rng.binomial(3, 0.5 + shift / 4, size).astype(float),
            "add_friend": np.zeros(size),
            "thumbs_up": with_non_finite,
        }
        schema = "user_id int, " + ", ".join(f"{name} double" for name in columns)
        return columns, create_small_df(
            spark, zip(range(size), *columns.values(), strict=True), schema
        )

    (baseline_columns, baseline_df), (fresh_columns, fresh_df) = make_users(
        20_000, 0.0
    ), make_users(7_001, 0.2)
    expected = {
        name: distance(baseline_columns[name], fresh_columns[name])
        for name in baseline_columns
    }
    profile = monitoring.profile_baseline(baseline_df, output)
    exact, estimated = (
        dict(result_df.select("feature", "ks_stat").collect())
        for result_df in (
            drift.ks_drift(baseline_df, fresh_df),
            monitoring.compare_with_profile(profile, fresh_df, output),
        )
    )
    assert exact == pytest.approx(expected, abs=1e-12)
    assert estimated == pytest.approx(expected, abs=0.0025)
    assert {len(row.quantiles) for row in profile.collect()} == {500}


@pytest.mark.parametrize(
    ("baseline", "fresh", "expected"),
    [
        ([5, 5, 5], [7, 7], (2.0, False)),
        ([5, 5], [7.5], (2.5, True)),
        ([5], [99], (None, False)),
    ],
)
def test_mean_shift_with_zero_variance_baseline(spark, baseline, fresh, expected):
    result_df = drift.mean_shift_drift(
        sample(spark, baseline), sample(spark, fresh), ["x"]
    )
    assert result_df.first()[-2:] == expected


def test_drift_is_significant_when_four_of_nineteen_features_drift(spark):
    rows = [
        (n, name, name in FEATURES[:n]) for n in (3, 4) for name in sorted(FEATURES)
    ]
    drift_flags_df = create_small_df(
        spark, rows, "n int, feature string, drift boolean"
    )
    summary = index_rows_by(drift.drift_summary(drift_flags_df, ["n"]), "n")
    assert (summary[3].significant, summary[4].significant) == (False, True)
    assert summary[4].drifted_features == ",".join(FEATURES[:4])
