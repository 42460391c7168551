"""Tests that physical plans use scans, shuffles and joins that scale to large inputs."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from lapsewatch.models.scorers import LinearModel
from lapsewatch.operators import diagnostics, history, ordering, tallies
from lapsewatch.operators.copies import deduplicate_within_batches
from lapsewatch.operators.performance import backtest, daily_performance
from lapsewatch.operators.reshape import join_group_summary
from lapsewatch.operators.scoring import score_users
from lapsewatch.operators.tallies import aggregate_events
from lapsewatch.queries import evaluation, events, inputs, monitoring
from lapsewatch.queries import features as feature_queries
from tests.support import make_labelled_users

AUTO_BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def plans_up_to(monkeypatch):
    """Return a variant of ``get_query_plan`` that includes plans checkpointed during ranking."""
    materialize_spy = Mock(wraps=ordering.materialize)
    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    return lambda df: get_query_plan(df) + "".join(
        get_query_plan(*c.args) for c in materialize_spy.call_args_list
    )


def test_features_use_single_pruned_scan_without_collect_aggregates(
    spark, tiny_tables, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(feature_queries.point_in_time_features(spark, tiny_tables))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(ts,\d+\)", plan)
    assert (
        "struct<user_id:string,ts:bigint,page:string,session_id:bigint,level:string>"
        in plan
    )
    assert not re.search("collect_|ObjectHashAggregate|SortAggregate", plan)


def test_skewed_user_aggregates_are_spread_across_partitions(spark, many_tasks):
    events_df = spark.range(40_000).selectExpr(
        "'shop' user_id", "id ts", "'Home' page", "id session_id"
    )
    partition_counts = (
        aggregate_events(events_df).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) == 8
        and max(row["count"] for row in partition_counts) < 6_000
    )


def test_batch_deduplication_does_not_shuffle(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "if(id % 3 = 0, NULL, id) key", "'same' text"
    )
    deduplicated_df = deduplicate_within_batches(df, ["key"])
    assert "Exchange" not in get_query_plan(deduplicated_df)
    assert (deduplicated_df.count(), deduplicated_df.filter("key IS NULL").count()) == (
        20_003,
        3,
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_auc,
        evaluation.roc_curve,
        evaluation.positive_score,
        monitoring.performance_drift,
        monitoring.weekly_drift_summary,
        monitoring.backtest_packaged_model,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, tiny_tables, plans_up_to, query
):
    plan = plans_up_to(query(spark, tiny_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition", plan
    )


def test_ranking_shuffles_once_and_splits_skewed_group(spark):
    df = spark.range(20_000).selectExpr(
        "'hot' AS group", "1 - exp(-id / 1000) AS score"
    )
    bucketed_df = ordering.assign_range_buckets(df, ["group"], col("score"))
    ranked_df = bucketed_df.select(
        count("*").over(ordering.cumulative_bucket_window(col("score"))).alias("n")
    )
    assert get_query_plan(ranked_df).count("Exchange") == 1
    assert ranked_df.agg(F.max("n")).first()[0] < 1_000


def test_each_line_is_parsed_once(spark, tiny_tables):
    assert (
        get_query_plan(events.quarantined_lines(spark, tiny_tables)).count("from_json")
        == 1
    )


def test_scoring_all_packages_uses_single_scan_without_shuffle(spark, tiny_tables):
    users_df = inputs.baseline_users(spark, tiny_tables)
    plan = get_query_plan(
        score_users(users_df, inputs.load_all_packages(spark, tiny_tables))
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_group_summary_is_broadcast_only_within_row_limit(
    spark, configure, limit, join
):
    configure(AUTO_BROADCAST_DISABLED_CONF)
    df = spark.range(100).withColumn("group", col("id") % 10)
    joined_df = join_group_summary(df, df.groupBy("group").count(), ["group"], limit)
    assert join in get_query_plan(joined_df)
    assert [row["count"] for row in joined_df.collect()] == [10] * 100


def test_outcomes_join_uses_adaptive_skew_join(spark, configure, plans_up_to):
    configure(
        {
            **AUTO_BROADCAST_DISABLED_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    served_df = spark.range(100_000).selectExpr(
        "id score_id",
        "string(if(id > 999, 0, id)) user_id",
        "'model' model_name",
        "timestamp_ntz'2025-01-01' served_at",
        "sin(id) score",
    )
    outcomes_df = spark.range(1_000).selectExpr(
        "string(id) user_id", "int(id % 2) churn"
    )
    daily_df = daily_performance(served_df, outcomes_df, [])
    assert [row.labelled for row in daily_df.collect()] == [100_000]
    assert "skew=true" in plans_up_to(daily_df)


def test_permutation_importance_does_not_broadcast_users(spark):
    model = LinearModel(("signal", "noise"), (2.0, 0.01), 0.0)
    importances_df = diagnostics.permutation_importance(
        model, make_labelled_users(spark, 100)
    )
    assert [row.feature for row in importances_df.collect()] == ["signal", "noise"]
    assert set(
        re.findall(r"BroadcastHashJoin \[(\w+)", get_query_plan(importances_df))
    ) <= {"feature"}


def test_error_means_does_not_broadcast_users_or_predictions(spark):
    users_df = make_labelled_users(spark, 100)
    scored_df = users_df.selectExpr(
        "user_id", "'model' model_name", "churn label", "1 prediction"
    )
    means_df = diagnostics.error_means(
        scored_df, users_df, ["constant"], ["model_name"]
    )
    assert means_df.collect() == [("model", "constant", 3.0, 3.0, 0.0)]
    assert "Broadcast" not in get_query_plan(means_df)


@pytest.fixture
def long_log(spark, monkeypatch):
    """Return ten weeks of daily events for 50 users, with the per-task limit set to 100 events."""
    monkeypatch.setattr(tallies, "_EVENTS_PER_TASK", (10, 100))
    return spark.range(3_500).selectExpr(
        "string(id % 50) user_id",
        "id div 50 * 86400000 ts",
        "'About' page",
        "id div 500 session_id",
        "id div 350 week",
    )


def test_snapshot_partition_count_scales_with_log_size(long_log):
    snapshots_df = history.build_weekly_snapshots(long_log)
    assert snapshots_df.rdd.getNumPartitions() == 32
    rows = snapshots_df.filter("user_id = '7'").orderBy("cutoff_ts").collect()
    assert [
        (row.total_events, row.unique_sessions, row.session_variety) for row in rows
    ] == [(days, (days + 9) // 10, 1) for days in range(7, 64, 7)]


def test_backtest_repartitions_by_user_before_expanding_aggregates(
    long_log, plans_up_to
):
    model = LinearModel(("total_events",), (1.0,), 0.0)
    metrics_df = backtest(history.build_weekly_snapshots(long_log), model)
    assert [row.users for row in metrics_df.collect()] == [50] * 9
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(user_id#\d+, (\d+)\)", plans_up_to(metrics_df)
    )
    assert set(partition_counts) == {"32"}


def test_period_aggregate_partition_count_scales_with_log_size(long_log):
    aggregates_df = tallies.aggregate_events_by_period(long_log, "week")
    assert aggregates_df.rdd.getNumPartitions() == 35
    assert aggregates_df.agg(F.sum("total_events"), count("page")).first() == (
        3_500,
        50,
    )
    sessions_df = aggregates_df.filter("user_id = '7' AND session_id IS NOT NULL")
    first_weeks = sorted(
        sessions_df.select("session_id", "week", "total_events").collect()
    )
    assert first_weeks == [(session, 10 * session // 7, 0) for session in range(7)]
