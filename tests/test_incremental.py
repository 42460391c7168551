"""Tests that incremental merges match the batch result for any delivery order or failure point."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from lapsewatch.functions.event_time import DAY_MS, HOUR_MS
from lapsewatch.operators.features import user_features
from lapsewatch.operators.labels import LabelRule, churn_labels, latest_ts
from lapsewatch.operators.reshape import union_all
from lapsewatch.plans import upserts
from lapsewatch.queries import features_sql, inputs, serving_sql, training_sql
from lapsewatch.sources.inputs import read_table
from lapsewatch.stores.features import FeatureStore, RecentFeatureStore
from lapsewatch.stores.labels import LabelStore
from lapsewatch.stores.performance import PerformanceStore
from lapsewatch.stores.runs import RunStore
from tests.support import assert_same_rows, run_duckdb_query, stop_before_commit


@pytest.fixture
def scattered_events(spark, odd_tables):
    """Events hashed into three deliveries, so sessions and time ranges span deliveries."""
    events_df = inputs.cleaned_events(spark, odd_tables)
    return events_df.withColumn("delivery", pmod(xxhash64("ts", "received_at"), lit(3)))


@pytest.mark.parametrize(
    ("table", "version"), [("tallies", 2), ("users", 2), ("users", 3)]
)
def test_feature_store_resumes_after_failure(
    spark, scattered_events, odd_tables, output, table, version
):
    FeatureStore(spark, output).merge(scattered_events.filter("delivery = 0"))
    with stop_before_commit(table, version):
        FeatureStore(spark, output).merge(scattered_events)
    for _ in range(2):
        FeatureStore(spark, output).merge(scattered_events)
    stored_df = FeatureStore(spark, output).read().drop("last_delivery")
    assert_same_rows(
        stored_df, run_duckdb_query(features_sql.USER_FEATURES_SQL, odd_tables)
    )


def test_feature_store_rejects_merged_delivery_with_new_rows(
    spark, scattered_events, output
):
    FeatureStore(spark, output).merge(
        scattered_events.filter("delivery = 0 AND level = 'paid'")
    )
    with pytest.raises(ValueError, match="Delivery 0 was merged with"):
        FeatureStore(spark, output).merge(scattered_events)


def test_feature_store_accepts_out_of_order_deliveries(
    spark, scattered_events, odd_tables, output
):
    for predicate in ("delivery = 2", "delivery < 2"):
        FeatureStore(spark, output).merge(scattered_events.filter(predicate))
    stored_df = FeatureStore(spark, output).read().drop("last_delivery")
    assert_same_rows(
        stored_df, run_duckdb_query(features_sql.USER_FEATURES_SQL, odd_tables)
    )


@pytest.mark.parametrize(
    "rule", [LabelRule(), LabelRule(horizon_days=0, threshold_days=5)]
)
def test_label_store_matches_batch_labels_after_each_delivery(
    spark, tiny_tables, output, rule
):
    # One delivery per month, followed by a final delivery containing only late-arriving events.
    delivery = expr("if(month(received_at) < 5 AND ts % 5 = 0, 7, month(received_at))")
    events_df = inputs.cleaned_events(spark, tiny_tables)
    for delivery_id in range(3, 8):
        LabelStore(spark, output, rule).merge(
            events_df.filter(delivery == delivery_id), delivery_id
        )
        expected_df = churn_labels(
            events_df.filter(delivery <= delivery_id), rule
        ).drop("cutoff_ts")
        assert_same_rows(LabelStore(spark, output).read(), expected_df)


def test_run_store_handles_overlapping_deliveries_and_resumes_after_failure(
    spark, odd_tables, output
):
    records_df = inputs.table(spark, odd_tables, "run_records")
    with stop_before_commit("entries", version=1):
        RunStore(spark, output).merge(records_df.filter("record_id % 3 > 0"))
    for predicate in ("record_id % 3 < 2", "record_id % 3 = 0"):
        RunStore(spark, output).merge(records_df.filter(predicate))
    expected = run_duckdb_query(training_sql.RUN_LOG_SQL, odd_tables)
    assert_same_rows(RunStore(spark, output).read(), expected)


def test_upsert_does_not_overwrite_newer_score_with_older(spark, odd_tables, output):
    served_df = inputs.table(spark, odd_tables, "served_scores")
    for predicate in ("score_id % 2 = 0", "score_id % 2 = 1", "score_id % 2 = 0"):
        latest_df = upserts.upsert_latest_risk(served_df.filter(predicate), output)
    assert_same_rows(
        latest_df, run_duckdb_query(serving_sql.UPSERT_LATEST_RISK_SQL, odd_tables)
    )


def count_rows_written(base_dir: str, action) -> dict[str, int]:
    """Run `action` and count the rows in new Parquet files for each table under `base_dir`."""
    existing_files = set(Path(base_dir).rglob("*.parquet"))
    row_counts = Counter()
    action()
    for file in set(Path(base_dir).rglob("*.parquet")) - existing_files:
        row_counts[file.relative_to(base_dir).parts[0]] += pq.read_metadata(
            file
        ).num_rows
    return dict(+row_counts)


def make_user_events(spark, num_users: int, ts_expr):
    """Build one event for each user ID from 0 to `num_users` - 1."""
    columns = (
        "string(id) AS user_id",
        f"bigint({ts_expr}) AS ts",
        "'Home' AS page",
        "id AS session_id",
    )
    return spark.range(num_users, numPartitions=1).selectExpr(*columns)


def test_upsert_into_large_tables_writes_only_changed_rows(spark, output):
    def merge_delivery(num_keys: int, delivery_id: int) -> None:
        ids_df = spark.range(num_keys)
        ts_literal = f"timestamp_ntz'2025-03-0{delivery_id} 00:00:00'"
        events_df = make_user_events(spark, num_keys, "id").withColumn(
            "delivery", lit(delivery_id)
        )
        FeatureStore(spark, output).merge(events_df)
        score_cols = (
            "'m' model_name",
            "string(id) user_id",
            "id score_id",
            f"{ts_literal} served_at",
        )
        upserts.upsert_latest_risk(ids_df.selectExpr(*score_cols, "0.5D score"), output)
        run_cols = (
            f"id * 9 + {delivery_id} record_id",
            "id run_id",
            "0L parent_run_id",
            "'r' run_name",
        )
        entry_cols = "'metric' kind", "'f1' item", "'' param_value", "1D metric_value"
        RunStore(spark, output).merge(
            ids_df.selectExpr(*run_cols, *entry_cols, f"{ts_literal} logged_at")
        )

    merge_delivery(20_000, 1)
    tables = ["tallies", "users", "latest_risk", "records", "entries"]
    assert count_rows_written(output, lambda: merge_delivery(10, 2)) == dict.fromkeys(
        tables, 10
    )


@pytest.mark.slow
def test_small_late_batch_after_many_batches_writes_only_changed_rows(spark, output):
    rule = LabelRule(horizon_days=1, threshold_days=1)
    interval_ms = 7 * HOUR_MS
    recent_store = RecentFeatureStore(spark, f"{output}/recent")
    label_store = LabelStore(spark, f"{output}/labels", rule)
    # Each batch has fewer returning users, with timestamps spread over its seven-hour interval.
    batches = [
        make_user_events(
            spark, 9000 - 800 * n, f"{n * interval_ms} + id * 7919 % {interval_ms}"
        )
        for n in range(10)
    ]
    late_df = make_user_events(
        spark, 2, f"if(id = 0, {8 * interval_ms}, {interval_ms})"
    )

    def merge_batch(events_df, batch_id: int) -> None:
        recent_store.merge(events_df, batch_id)
        label_store.merge(events_df, batch_id)

    for batch_id, batch_df in enumerate(batches):
        merge_batch(batch_df, batch_id)
    # The newer event writes an event row, two `tallies` rows, a user row and a pending timestamp.
    # The older event writes only a label.
    assert count_rows_written(output, lambda: merge_batch(late_df, 10)) == {
        "recent": 4,
        "labels": 2,
    }

    all_events_df = union_all([*batches, late_df])
    in_window_df = all_events_df.filter(col("ts") > latest_ts(all_events_df) - DAY_MS)
    assert_same_rows(recent_store.read().drop("as_of_ts"), user_features(in_window_df))
    assert_same_rows(
        label_store.read(), churn_labels(all_events_df, rule).drop("cutoff_ts")
    )
    assert (
        read_table(spark, f"{output}/recent/events").count() < 2 * in_window_df.count()
    )


def test_late_outcome_rewrites_only_metrics_for_its_prediction_date(spark, output):
    store = PerformanceStore(spark, output)
    users_df = spark.range(20_000, numPartitions=1)
    served_at_expr = "timestamp_ntz'2025-03-01 00:00:00' + make_dt_interval(int(id % 20)) AS served_at"
    served_df = users_df.selectExpr(
        "'m' AS model_name", "string(id) AS user_id", served_at_expr, "1 AS prediction"
    )
    outcomes_df = users_df.selectExpr("string(id) AS user_id", "1 AS churn")
    store.merge(served_df, outcomes_df.filter("user_id % 3 = 0"), 0)
    late_batch = served_df.limit(0), outcomes_df.filter("user_id = 1"), 1
    assert count_rows_written(output, lambda: store.merge(*late_batch)) == {
        "outcomes": 1,
        "metrics": 1,
    }
    assert store.read().groupBy().sum("tp").first()[0] == 6668
