"""Tests that compare statistics, correlations and estimates with NumPy and plain Python."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lapsewatch.functions.event_time import DAY_MS
from lapsewatch.operators import correlation, profiling, sketches
from lapsewatch.session import create_small_df
from tests.support import index_rows_by

pytestmark = pytest.mark.usefixtures("many_tasks")

QUARTILE_PROBABILITIES = list(profiling.QUARTILES.values())


@pytest.fixture(scope="module")
def columns():
    rng, size = np.random.default_rng(3), 30_002
    with_missing = rng.normal(size=size)
    with_missing[::5], with_missing[1::50] = np.nan, np.inf
    return {
        "skewed": rng.lognormal(0, 3, size),
        "tied": np.where(rng.random(size) < 0.4, 7.0, rng.integers(0, 20, size)),
        "two_halves": np.repeat([0.0, 10.0], size // 2),
        "gappy": with_missing,
        "empty": np.full(size, np.nan),
    }


@pytest.fixture(scope="module")
def table(spark, columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_small_df(
        spark, zip(*columns.values(), strict=True), schema
    ).repartition(6)


def test_exact_statistics_match_numpy(table, columns):
    stats_by_column = index_rows_by(profiling.describe_numeric(table), "column_name")
    assert tuple(stats_by_column.pop("empty")) == ("empty", 0, *[None] * 7)
    for name, row in stats_by_column.items():
        values = columns[name][np.isfinite(columns[name])]
        quantiles = np.quantile(values, [0, *QUARTILE_PROBABILITIES, 1])
        expected = [len(values), values.mean(), values.std(ddof=1), *quantiles]
        assert list(row[1:]) == pytest.approx(expected, rel=1e-10)


def test_approximate_quartiles_are_within_rank_error_bound(table, columns):
    stats_by_column = index_rows_by(
        profiling.describe_numeric_approx(table), "column_name"
    )
    assert stats_by_column.pop("empty").p50 is None
    for name, row in stats_by_column.items():
        values = np.sort(columns[name][np.isfinite(columns[name])])
        for quartile, probability in profiling.QUARTILES.items():
            ranks = np.flatnonzero(values == row[quartile]) + 1
            assert (
                np.abs(ranks - probability * len(values)).min()
                <= 0.001 * len(values) + 1
            )


def test_correlations_use_pairwise_deletion(table, columns):
    matrix = index_rows_by(
        correlation.correlation_matrix(table, list(columns)), "column_a", "column_b"
    )
    finite_mask = np.isfinite(columns["gappy"])
    expected = np.corrcoef(columns["gappy"][finite_mask], columns["tied"][finite_mask])[
        0, 1
    ]
    assert (
        matrix["gappy", "tied"].r
        == matrix["tied", "gappy"].r
        == pytest.approx(expected)
    )
    assert matrix["gappy", "tied"].pair_rows == finite_mask.sum()
    assert matrix["skewed", "tied"].pair_rows == len(finite_mask)
    assert matrix["empty", "empty"][2:] == (0, None)


def test_constant_column_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 147, numPartitions=7).withColumn("constant", lit(0.1))
    assert correlation.pair_correlations(df, [("id", "constant")]).first().r is None


def test_level_history_orders_by_event_time_then_arrival_time(spark):
    rows = [
        ("a", 5, 2, "free"),
        ("a", 5, 1, "paid"),
        ("a", 9, 3, None),
        ("a", None, 0, "trial"),
    ]
    events_df = create_small_df(
        spark, rows, "user_id string, ts long, received_at int, level string"
    )
    assert tuple(profiling.user_level_history(events_df).first()) == (
        "a",
        "paid",
        "free",
        3,
        True,
    )


def test_active_user_estimates_are_within_five_percent(spark):
    rng = np.random.default_rng(4)
    days = rng.choice(
        [0, 1, 29, 30, 75], 60_000, p=[0.5, 0.2, 0.2, 0.0999, 0.0001]
    ).tolist()
    rows = [
        (str(rng.integers(40_000)), day * DAY_MS, n // 3) for n, day in enumerate(days)
    ]
    rows.append(("", 200 * DAY_MS, None))
    users_by_day = defaultdict(set)
    sessions_by_day = defaultdict(set)
    for user_id, ts, session_id in rows:
        users_by_day[ts // DAY_MS].add(user_id)
        sessions_by_day[ts // DAY_MS] |= {session_id} - {None}

    events_df = create_small_df(
        spark, rows, "user_id string, ts bigint, session_id bigint"
    )
    estimates = index_rows_by(sketches.active_users(events_df), "event_date")
    assert len(estimates) == len(users_by_day)
    for day in users_by_day:
        window_users = set().union(
            *[
                ids
                for other_day, ids in users_by_day.items()
                if 0 <= day - other_day < 30
            ]
        )
        expected = [
            len(users_by_day[day]),
            len(sessions_by_day[day]),
            len(window_users),
        ]
        assert estimates[date(1970, 1, 1) + timedelta(day)][2:] == pytest.approx(
            expected, rel=0.05
        )
