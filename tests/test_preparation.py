"""Tests for dataset splitting, feature sanitizing, class balancing and scaling."""

import math
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop

from lapsewatch.operators import leakage, preparation, sanitizing, splitting
from lapsewatch.operators.preparation import ClassCounts, prepare_training_data
from lapsewatch.operators.scaling import ScalerStats
from lapsewatch.plans import preparation as jobs
from lapsewatch.queries import preparation as queries
from lapsewatch.queries.preparation_sql import PREPARED_USERS_SQL
from lapsewatch.session import create_small_df
from lapsewatch.sources.files import VersionedDocument
from tests.support import assert_same_rows, run_duckdb_query, make_labelled_users

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize(
    ("users", "sizes"),
    [(449, [288, 72, 89]), (99, [64, 16, 19]), (5, [4, 0, 1]), (4, [4, 0, 0])],
)
def test_split_sizes(spark, users, sizes):
    df = spark.range(users).select(col("id").cast("string").alias("user_id"))
    ordered_split_df = splitting.ordered_split(df).drop("place")
    counts = Counter(row.split for row in ordered_split_df.collect())
    assert [counts["train"], counts["validation"], counts["test"]] == sizes
    assert_same_rows(splitting.split_by_id(df), ordered_split_df)


def test_split_ratios_use_decimal_arithmetic():
    assert splitting.SplitRatios(test=0.29, validation=0).last_places(100) == (71, 71)


def test_sanitizing_replaces_non_numeric_and_non_finite_values(spark):
    cases = {
        " 42 ": 42,
        "+.5": 0.5,
        "1e2": 100,
        "1d": 0,
        "12,5": 0,
        "inf": 0,
        "٣": 0,
        "1e999": 0,
    }
    rows = [(text, text, -math.inf, datetime(2025, 1, 1)) for text in cases]
    schema = "user_id string, `fee.text` string, x double, at timestamp_ntz"
    df = create_small_df(spark, rows, schema)
    sanitized_df = sanitizing.sanitize_features(df)
    assert {row[0]: row[1:] for row in sanitized_df.collect()} == {
        t: (n, 0) for t, n in cases.items()
    }
    assert_same_rows(sanitizing.sanitize_features(sanitized_df), sanitized_df)
    assert sanitizing.sanitizing_report(df) == {
        "removed_columns": ["at"],
        "missing_replaced": 4,
        "infinite_replaced": 9,
    }


def test_reserved_feature_names_are_rejected(spark):
    with pytest.raises(ValueError, match="weight"):
        prepare_training_data(
            make_labelled_users(spark).withColumnRenamed("noise", "weight")
        )


def test_class_weights_balance_classes():
    counts = ClassCounts(active=8, churned=2)
    assert (counts.weights, counts.positive_scale, counts.balanced_users) == (
        (0.625, 2.5),
        4,
        4,
    )


@pytest.mark.parametrize(
    "labels", [[0, 1] * 6, [0] * 40], ids=["too few rows", "one class"]
)
def test_balancing_is_skipped_for_insufficient_data(spark, output, labels):
    rows = [(f"u{index}", float(index), label) for index, label in enumerate(labels)]
    users_df = create_small_df(spark, rows, "user_id string, x double, churn int")
    train_df = jobs.prepare_training_sets(users_df, output).split("train")
    assert {(row.weight, row.in_balanced) for row in train_df.collect()} == {
        (1.0, True)
    }
    assert VersionedDocument(spark, f"{output}/training_sets_report").read()[
        "balancing_refused"
    ]


def test_prepared_sets_match_sql_and_are_balanced(spark, odd_tables):
    prepared_df = queries.prepare_training_data(spark, odd_tables)
    expected = run_duckdb_query(PREPARED_USERS_SQL, odd_tables)
    assert_same_rows(prepared_df.drop("weight", "in_balanced"), expected)

    rows = prepared_df.collect()
    train_rows = [row for row in rows if row.split == "train"]
    class_counts = Counter(row.churn for row in train_rows)
    assert all(
        row.weight == len(train_rows) / (2 * class_counts[row.churn])
        for row in train_rows
    )
    assert Counter(row.churn for row in train_rows if row.in_balanced) == {
        0: class_counts[1],
        1: class_counts[1],
    }
    assert {row[-2:] for row in rows if row.split != "train"} == {(None, False)}


@pytest.mark.parametrize("majority", [0, 1])
def test_balanced_sample_is_exact_shuffled_and_deterministic(spark, majority):
    users_df = make_labelled_users(spark, 3_000).withColumn(
        "churn", F.abs(col("churn") - majority)
    )
    data = prepare_training_data(users_df)
    sample_df = preparation.balanced_sample(data)
    rows = sample_df.orderBy("place").collect()
    class_size = data.counts["train"].balanced_users // 2
    assert [row.place for row in rows] == list(range(1, 2 * class_size + 1))
    assert Counter(row.churn for row in rows) == {0: class_size, 1: class_size}

    majority_ids = sorted(
        row.user_id for row in data.split("train").collect() if row.churn == majority
    )
    from_first_half = len(
        {row.user_id for row in rows} & set(majority_ids[: len(majority_ids) // 2])
    )
    churned_in_first_half = sum(row.churn for row in rows[:class_size])
    assert [from_first_half, churned_in_first_half] == pytest.approx(
        [class_size / 2] * 2, abs=3 * class_size**0.5
    )

    reordered_data = prepare_training_data(users_df.orderBy("noise").repartition(3))
    assert_same_rows(preparation.balanced_sample(reordered_data), sample_df)


def test_saved_scaler_is_fitted_on_train_split_and_reusable(spark, output):
    users_df = make_labelled_users(spark)
    scaled_df = jobs.standardize_features(users_df, output)
    train_df = scaled_df.filter("split = 'train'")
    moments = train_df.agg(
        avg("noise"), stddev_pop("noise"), F.max(F.abs("constant"))
    ).first()
    assert list(moments) == pytest.approx([0, 1, 0], abs=1e-12)

    scaler = ScalerStats(**VersionedDocument(spark, f"{output}/scaling").read())
    assert_same_rows(scaler.apply(users_df).drop("churn"), scaled_df.drop("split"))


def test_leakage_audit_flags_suspicious_names_and_correlated_features(spark):
    users_df = make_labelled_users(spark).withColumns(
        {"Last_Update": -2 * col("signal"), "that": col("constant")}
    )
    audit_df = leakage.feature_leakage_audit(
        users_df, ["signal", "noise", "that", "Last_Update"]
    )
    assert sorted(map(tuple, audit_df.collect())) == [
        ("correlation", "signal", "Last_Update", pytest.approx(1.0)),
        ("name", "Last_Update", "date", None),
    ]
