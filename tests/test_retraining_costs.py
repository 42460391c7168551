"""Performance and correctness tests for the steps that run in every weekly retraining."""

import io
import math
import re
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from lapsewatch.models.package import ModelPackage
from lapsewatch.models.scorers import LinearModel
from lapsewatch.operators import score_runs
from lapsewatch.operators.features import user_features
from lapsewatch.operators.metrics import to_scored_table, compute_model_metrics
from lapsewatch.operators.ordering import SLICE
from lapsewatch.operators.scoring import score_users
from lapsewatch.schema import FEATURES, LABEL_COL
from lapsewatch.session import materialize
from lapsewatch.sources.tables import ManifestTable
from lapsewatch.stores import features
from tests.support import assert_same_rows

# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(score_runs, "_MARKS_PER_SLICE", 2)


def test_trial_scoring_codegen_stays_below_jit_limit(spark, monkeypatch):
    feature_exprs = [
        f"if(id = 0, NULL, sin(id + {n})) AS {name}" for n, name in enumerate(FEATURES)
    ]
    users_df = materialize(
        spark.range(0, 10, 1, 1).selectExpr(*feature_exprs, "int(id % 2) AS churn")
    )
    weights = [
        tuple(math.cos(n + 20 * trial) for n in range(len(FEATURES)))
        for trial in range(8)
    ]
    packages = [
        ModelPackage(str(n), LinearModel(FEATURES, w, 0.1))
        for n, w in enumerate(weights)
    ]
    materialize_spy = Mock(wraps=materialize)
    monkeypatch.setattr(score_runs, "materialize", materialize_spy)

    scored_df = to_scored_table(score_users(users_df, packages, keep=[LABEL_COL]))
    metrics_df = compute_model_metrics(
        scored_df, ["model_name"], rank=score_runs.roc_auc_from_runs
    )
    assert [row.samples for row in metrics_df.collect()] == [9] * 8
    for df in (scored_df, *materialize_spy.call_args.args):
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", buffer.getvalue())
        assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize("size", [0, 3, 40_000])
def test_metrics_from_score_runs_match_row_based_metrics(spark, small_slices, size):
    edge_case_expr = "array(NULL, double('nan'), double('inf'), 0D, -0D)[id % 5]"
    scored_df = spark.range(0, size, 1, 3).selectExpr(
        "array('distinct', 'tied', 'odd', 'unscored')[id % 4] AS model_name",
        "array(0, 1, 0, 1, 0, 2, NULL)[id % 7] AS label",
        "array(0, 1, NULL)[id % 3] AS prediction",
        f"array(sin(id), round(sin(id), 3), {edge_case_expr}, NULL)[id % 4] AS score",
    )
    metrics_df = compute_model_metrics(
        scored_df, ["model_name"], rank=score_runs.roc_auc_from_runs
    )
    assert sorted(metrics_df.collect()) == sorted(
        compute_model_metrics(scored_df, ["model_name"]).collect()
    )


def test_scores_are_packed_into_few_rows_and_bucketed_per_model(spark, small_slices):
    scored_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "id % 2 AS model",
        "int(id % 3 = 0) AS label",
        "if(id % 2 = 0, 1, 1e-6) * sin(id) AS score",
    )
    runs_df = score_runs.build_bucketed_runs(scored_df, ["model"], {})
    entry_count = F.sum(length("_run")) / score_runs._ENTRY.itemsize
    bucket_sizes = [
        row[-1] for row in runs_df.groupBy("model", SLICE).agg(entry_count).collect()
    ]
    assert sum(bucket_sizes) == 40_000 and max(bucket_sizes) <= 2_048
    assert runs_df.count() < 100


def test_merging_large_batch_avoids_join_with_all_stored_aggregates(
    spark, output, monkeypatch
):
    monkeypatch.setattr(features, "BROADCAST_ROWS", 10)
    read_paths = []
    original_read_matching = ManifestTable.read_matching

    def spy_read_matching(table, keys):
        read_paths.append(table.path)
        return original_read_matching(table, keys)

    monkeypatch.setattr(ManifestTable, "read_matching", spy_read_matching)
    events_df = spark.range(600).selectExpr(
        "string(id % 50) AS user_id",
        "id * 3600000 AS ts",
        "array('Home', 'About', 'Error', NULL)[id % 7 % 4] AS page",
        "nullif(id div 200, 0) AS session_id",
        "id div 300 AS delivery",
    )
    store = features.FeatureStore(spark, output)
    for delivery in (0, 1):
        store.merge(events_df.filter(col("delivery") == delivery))
    assert read_paths == [f"{output}/users"]
    assert_same_rows(store.read().drop("last_delivery"), user_features(events_df))
