"""End-to-end CLI tests for the batch jobs, covering outputs, reruns and failure recovery."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, to_date

from lapsewatch.cli import main
from lapsewatch.functions.event_time import DAY_MS
from lapsewatch.models import tuning
from lapsewatch.models.candidates import get_candidate
from lapsewatch.models.package import (
    ModelPackage,
    PackageError,
    find_package,
    load_packages,
    save_package,
)
from lapsewatch.models.scorers import LinearModel
from lapsewatch.operators.features import forecast_features
from lapsewatch.plans import retraining, training
from lapsewatch.plans.weekly import WeeklyRetrainingPipeline
from lapsewatch.queries import (
    evaluation_sql,
    events_sql,
    features_sql,
    inputs,
    monitoring_sql,
    serving_sql,
)
from lapsewatch.session import create_small_df
from lapsewatch.sources.event_log import accepted_events, get_rejected_lines
from lapsewatch.sources.files import VersionedDocument
from lapsewatch.sources.inputs import read_table
from lapsewatch.stores.runs import RunStore
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    pairwise_auc,
    index_rows_by,
    stop_before_commit,
)

TABLE_BY_OPTION = {
    "events": "listen_events",
    "baseline": "baseline_users",
    "outcomes": "churn_outcomes",
    "packages": "model_packages",
    "served": "served_scores",
    "requests": "score_requests",
    "scores": "holdout_scores",
    "records": "run_records",
    "accounts": "user_accounts",
}
QUICK_CANDIDATES = [
    get_candidate("decision_tree balanced"),
    get_candidate("random_forest weighted"),
]


@pytest.fixture
def run(spark, small_tables, output):
    """Return a CLI runner. Positional options use their default table; keywords set a value."""

    def run_command(command: str, *table_options: str, **overrides) -> None:
        options = {
            name: f"{small_tables}/{TABLE_BY_OPTION[name]}.parquet"
            for name in table_options
        }
        options |= {"output": output, **overrides}
        main(
            [
                command,
                *[
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ],
            ],
            spark,
        )

    return run_command


@pytest.fixture
def table(spark, output):
    return lambda name: read_table(spark, f"{output}/{name}")


@pytest.fixture
def report(spark, output):
    return lambda name: VersionedDocument(spark, f"{output}/{name}").read()


@pytest.fixture(scope="module")
def json_folder(tiny_tables, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("json")
    lines_pdf = pq.read_table(f"{tiny_tables}/event_lines.parquet").to_pandas()
    for file_name, group in lines_pdf.groupby("file_name"):
        (folder / file_name).write_text(
            "".join(f"{line}\n" for line in group.raw_line), "utf-8"
        )
    return folder


def test_ingest_accounts_for_every_line_after_failure(
    run, table, report, json_folder, tiny_tables
):
    with stop_before_commit("lines", version=1):
        run("ingest", lines=json_folder)
    for _ in range(2):
        run("ingest", lines=json_folder)
    expected_events = run_duckdb_query(events_sql.INGEST_EVENT_LOG_SQL, tiny_tables)
    expected_rejected = run_duckdb_query(events_sql.QUARANTINED_LINES_SQL, tiny_tables)
    assert_same_rows(accepted_events(table("lines")), expected_events)
    assert_same_rows(get_rejected_lines(table("lines")), expected_rejected)
    counts = [
        report("ingest_report")[status]
        for status in ("accepted", "rejected", "skipped")
    ]
    assert (
        sum(counts) == pq.read_metadata(f"{tiny_tables}/event_lines.parquet").num_rows
    )


def test_rerun_overwrites_feature_table(
    run, table, report, output, json_folder, tiny_tables
):
    run("process", events=json_folder, threshold_days=2)
    short_threshold_churned = report("features_report")["classes"]["churned"]
    run("process", events=f"{output}/lines")
    expected = run_duckdb_query(features_sql.PROCESS_EVENT_LOG_SQL, tiny_tables)
    assert_same_rows(table("features"), expected)
    assert report("features_report")["classes"]["churned"] < short_threshold_churned


def test_point_in_time_features_can_be_stored_and_exported(
    spark, run, output, small_tables
):
    for view in ("lifetime", "point-in-time"):
        run("process", "events", view=view)
    run("export", table=f"{output}/features", output=f"{output}/plain")
    expected = run_duckdb_query(features_sql.POINT_IN_TIME_FEATURES_SQL, small_tables)
    assert_same_rows(spark.read.parquet(f"{output}/plain"), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        run("export", table=f"{output}/features", output=f"{output}/plain")


def test_audit_scores_outputs_match_reference_queries(run, table, small_tables):
    run("audit-scores", "scores")
    for name, sql in [
        ("roc_curve", evaluation_sql.ROC_CURVE_SQL),
        ("best_f1_thresholds", evaluation_sql.BEST_F1_THRESHOLD_SQL),
        ("leakage_flags", evaluation_sql.SCORE_LEAKAGE_FLAGS_SQL),
    ]:
        assert_same_rows(table(name), run_duckdb_query(sql, small_tables))


def test_explore_skips_outputs_for_missing_columns(
    spark, run, output, tiny_tables, tmp_path
):
    minimal_df = inputs.raw_events(spark, tiny_tables).select(
        col("user_id").alias("userId"), "ts"
    )
    minimal_df.write.parquet(str(tmp_path / "bare"))
    run("explore", events=tmp_path / "bare")
    written = {path.name for path in Path(output).iterdir()}
    assert written >= {
        "preview",
        "numeric_statistics",
        "missing_values",
        "correlations",
        "summary",
    }
    assert not written & {"page_counts", "level_counts"}


def test_backfill_overwrites_only_requested_cutoff(run, table):
    def count_churned_by_cutoff() -> dict:
        return dict(table("snapshots").groupBy("cutoff_ts").sum("churn").collect())

    run("backfill", "events")
    before = count_churned_by_cutoff()
    rebuilt_cutoff = sorted(before)[-2]
    run("backfill", "events", threshold_days=1, cutoffs=rebuilt_cutoff)
    after = count_churned_by_cutoff()
    assert after.pop(rebuilt_cutoff) > before.pop(rebuilt_cutoff) and after == before


def test_deployed_package_scores_match_source_packages(
    run, table, report, output, small_tables
):
    users_path = f"{small_tables}/fresh_users.parquet"
    for _ in range(2):
        run("deploy", "packages", users=users_path)
        run("score-users", packages=f"{output}/packages", users=users_path)
    expected = run_duckdb_query(serving_sql.SCORE_USER_BATCH_SQL, small_tables)
    assert_same_rows(table("predictions").drop("scored_at"), expected)
    legacy_report = report("scoring_report")["models"]["legacy v1"]
    assert (
        legacy_report["absent_features"] == ["advert_views", "help_visits"]
        and legacy_report["unscored_users"]
    )


def test_monitor_without_baseline_uses_performance_only(run, report, small_tables):
    def run_monitor(*table_options: str, **options) -> list[dict]:
        users_path = f"{small_tables}/fresh_users.parquet"
        run(
            "monitor",
            "packages",
            "outcomes",
            *table_options,
            users=users_path,
            **options,
        )
        return report("monitoring_report")["models"]

    assert all(
        model["retrain"] == model["degraded"] and not model["features"]
        for model in run_monitor()
    )
    production_report = run_monitor("baseline", drift_test="mean_shift")[-1]
    assert "drift_score" in production_report["features"]["total_events"]


def test_daily_check_rerun_overwrites_rows_for_that_day(run, table, small_tables):
    expected = run_duckdb_query(
        monitoring_sql.DAILY_PERFORMANCE_CHECK_SQL, small_tables
    )
    run("daily-check", "served", "outcomes", "packages")
    run(
        "daily-check", "served", "outcomes", "packages", days=expected["served_date"][0]
    )
    assert_same_rows(table("daily_performance"), expected)
    degraded_models = {
        row["model_name"] for row in expected.to_pylist() if row["degraded"]
    }
    assert (
        degraded_models
        and set(index_rows_by(table("retraining_requests"), "model_name"))
        == degraded_models
    )


@pytest.mark.parametrize(
    ("command", "usual", "named", "written"),
    [
        ("prepare", (), {}, "training_sets"),
        ("standardize", (), {}, "standardized"),
        ("sanitize", (), {}, "sanitized"),
        ("profile-baseline", (), {}, "baseline_profile"),
        (
            "tune",
            (),
            {"candidate": "decision_tree weighted", "trials": 2},
            "run_log/entries",
        ),
        ("evaluate", ("packages",), {}, "class_metrics"),
        ("analyse-errors", ("packages",), {"model": "lean v2"}, "importances"),
    ],
)
def test_feature_table_commands_write_output(
    run, table, small_tables, command, usual, named, written
):
    run(command, *usual, users=f"{small_tables}/baseline_users.parquet", **named)
    assert not table(written).isEmpty()


@pytest.mark.parametrize(
    ("command", "usual", "named", "written"),
    [
        ("compare-thresholds", ("events",), {}, "label_reversals"),
        (
            "compare-views",
            ("events",),
            {"candidate": "decision_tree weighted"},
            "feature_views",
        ),
        ("trends", ("events",), {}, "activity_trends"),
        ("active-users", ("events",), {}, "active_users"),
        ("weekly-drift", ("events",), {}, "weekly_drift"),
        ("offer-effects", ("accounts", "events"), {}, "offer_effects"),
        ("backtest", ("events", "packages"), {"model": "prod_v3"}, "backtest"),
        ("retune-thresholds", ("scores",), {}, "class_metrics"),
        ("score-log", ("events", "packages"), {"model": "prod_v3"}, "risk"),
        ("validate-requests", ("requests",), {}, "quarantine"),
        ("upsert-features", ("events",), {"open_week": "2025-03-17"}, "users"),
        ("upsert-risk", ("served",), {}, "latest_risk"),
        ("upsert-runs", ("records",), {}, "run_log/entries"),
    ],
)
def test_other_commands_write_output(run, table, command, usual, named, written):
    run(command, *usual, **named)
    assert not table(written).isEmpty()


def test_training_packages_tuned_model(spark, small_tables, output, report):
    events_df = inputs.raw_events(spark, small_tables)
    scores_pdf = training.train_churn_model(
        events_df, output, 2, candidates=QUICK_CANDIDATES
    ).toPandas()
    package = find_package(spark, f"{output}/packages")
    auc = pairwise_auc(scores_pdf.churn, scores_pdf.probability)
    assert auc > 0.7 and package.performance["roc_auc"] == pytest.approx(auc)
    assert set(zip(scores_pdf.candidate, scores_pdf.trials, strict=True)) == {
        (package.candidate, 2)
    }

    model_report = report(f"model_reports/{package.folder_name('report')}")
    assert model_report["data"]["test_samples"] == len(scores_pdf)
    assert tuple(model_report["features"]) == package.features
    run_names = {
        row.run_name for row in RunStore(spark, f"{output}/run_log").read().collect()
    }
    assert run_names >= {
        "decision_tree balanced",
        "random_forest weighted",
        "trial 0",
        "trial 1",
    }


def test_forecast_training_can_hold_out_latest_cohort(
    spark, small_tables, output, table
):
    events_df = inputs.raw_events(spark, small_tables)
    training.train_churn_model(
        events_df,
        output,
        1,
        candidates=QUICK_CANDIDATES[:1],
        view=forecast_features,
        by_cohort=True,
    )
    cleaned_df = inputs.cleaned_events(spark, small_tables)
    assert_same_rows(table("features"), forecast_features(cleaned_df))

    first_seen = dict(cleaned_df.groupBy("user_id").min("ts").collect())
    users = sorted(
        index_rows_by(table("features"), "user_id"),
        key=lambda user: (first_seen[user], user),
    )
    assert set(index_rows_by(table("test_scores"), "user_id")) == set(
        users[-(len(users) // 5) :]
    )


def test_training_falls_back_to_best_untuned_model_if_tuning_fails(
    spark, small_tables, output, monkeypatch
):
    def failing_tune(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(tuning.Tuner, "tune", failing_tune)
    events_df = inputs.raw_events(spark, small_tables)
    scores_df = training.train_churn_model(
        events_df, output, candidates=QUICK_CANDIDATES[:1]
    )
    assert scores_df.first()[-2:] == ("decision_tree balanced", 1)


def test_retrains_only_degraded_models(spark, small_tables, output):
    lean_package = inputs.package(spark, small_tables, "lean v2")
    packages = [
        ModelPackage("once perfect", lean_package.model, {"accuracy": 1.0}),
        ModelPackage("modest", lean_package.model, {"accuracy": 0.1}),
        inputs.package(spark, small_tables, "margin trial b"),
    ]
    events_df = inputs.raw_events(spark, small_tables)
    retrained, unchanged = retraining.retrain_on_drift(
        events_df, packages, output, trials=3
    ).collect()
    assert (unchanged.retrained, unchanged.new_f1, unchanged.new_package) == (
        False,
        None,
        None,
    )
    assert retrained.degraded and retrained.new_package.startswith(
        "once_perfect_retrained_2"
    )

    (new_package,) = load_packages(spark, f"{output}/packages")
    assert (new_package.features, new_package.performance["f1"]) == (
        lean_package.features,
        retrained.new_f1,
    )
    assert (
        RunStore(spark, f"{output}/run_log").read().where("item = 'val_f1'").count()
        == 3
    )


def test_exceeding_drift_threshold_triggers_retraining(
    spark, run, report, output, small_tables
):
    run("retrain", "events", "packages", "baseline", drift_threshold=0.0, trials=1)
    drifted_models = [
        model for model in report("monitoring_report")["models"] if model["drift_count"]
    ]
    assert drifted_models and all(
        model["data_drift"] and model["retrain"] for model in drifted_models
    )
    assert len(load_packages(spark, f"{output}/packages")) >= len(drifted_models)


@pytest.mark.slow
def test_weekly_cycles_resume_after_failure_and_process_new_events(
    spark, small_tables, tmp_path
):
    def run_cycles(end_date: str, folder: str):
        events_df = inputs.raw_events(spark, small_tables).where(
            to_date("received_at") <= end_date
        )
        pipeline_args = inputs.package(spark, small_tables), str(tmp_path / folder)
        baseline_df = inputs.baseline_users(spark, small_tables)
        return WeeklyRetrainingPipeline(
            *pipeline_args, baseline_df, trials=2
        ).follow_log(events_df)

    assert run_cycles("2025-03-20", "stopped").isEmpty()
    with stop_before_commit("cycles", version=3):
        run_cycles("2025-04-23", "stopped")
    resumed_df = run_cycles("2025-04-30", "stopped")
    assert_same_rows(resumed_df, run_cycles("2025-04-30", "unbroken"))

    cycles = resumed_df.orderBy("week").collect()
    assert [cycle.week for cycle in cycles] == [
        date(2025, 4, day) for day in (7, 14, 21)
    ]
    last_f1 = [cycle.new_f1 for cycle in cycles if cycle.new_package][-1]
    assert (
        find_package(spark, f"{tmp_path}/stopped/production").performance["f1"]
        == last_f1
    )


@pytest.fixture
def log_folder(tmp_path) -> Path:
    """A synthetic event log of 100 users: even IDs have one event and odd IDs stay active."""
    folder = tmp_path / "log"
    folder.mkdir()
    file_specs = {"03-08": (1, [0]), "03-09": (2, [50, 60]), "03-17": (2, [61])}
    for arrival_date, (user_step, days) in file_specs.items():
        fields = {
            "page": "Home",
            "seconds": 2.5 * user_step,
            "received_at": f"2025-{arrival_date}",
        }
        events = [
            {"userId": user, "ts": day * DAY_MS, **fields}
            for day in days
            for user in range(user_step - 1, 100, user_step)
        ]
        lines = "\n".join([*map(json.dumps, events), "cut off"])
        (folder / f"2025-02-30_2025-{arrival_date}.jsonl").write_text(lines)
    (folder / "undated.jsonl").write_text(
        '{"userId": "late", "received_at": "2025-03-17"}'
    )
    return folder


@pytest.fixture
def perfect_package(spark) -> ModelPackage:
    """A package that predicts churn only for single-event users, with a far more active baseline."""
    baseline_df = create_small_df(spark, [(500.0,)] * 50, "total_events double")
    model = LinearModel(("total_events",), (-1.0,), 2.0)
    return ModelPackage("perfect", model, baseline=baseline_df)


def test_explore_profiles_declared_extra_fields(run, table, log_folder):
    run("explore", events=log_folder, extra_fields="seconds double")
    seconds_stats = index_rows_by(table("numeric_statistics"), "column_name")["seconds"]
    assert (seconds_stats.value_count, seconds_stats.mean, seconds_stats.min_value) == (
        250,
        4.0,
        2.5,
    )


def test_drift_detection_uses_baseline_stored_in_package(
    spark, run, report, log_folder, perfect_package
):
    package_path = save_package(spark, perfect_package, f"{log_folder}-packages")
    for command, options in (("monitor-log", {}), ("retrain", {"trials": 1})):
        run(command, events=log_folder, packages=package_path, **options)
        [model_report] = report("monitoring_report")["models"]
        assert (
            model_report["retrain"]
            and model_report["features"]["total_events"]["ks_stat"] == 1
        )
    with pytest.raises(PackageError, match="no baseline"):
        run("monitor-log", "packages", events=log_folder)


@pytest.mark.slow
def test_weekly_files_does_not_deploy_worse_model(
    spark, run, table, log_folder, perfect_package
):
    def retrain_with_lower_f1(package, *_):
        return replace(package, performance={"f1": 0.9})

    package_path = save_package(spark, perfect_package, f"{log_folder}-packages")
    options = {"lines": log_folder, "packages": package_path}
    run("weekly-files", today="2025-03-09", **options)
    with patch.object(retraining, "_retrain", retrain_with_lower_f1):
        run("weekly-files", today="2025-03-22", **options)
    for _ in range(2):
        run("weekly-files", **options)
    columns = "week", "users", "events", "churned", "old_f1", "new_f1", "deployed"
    assert sorted(table("cycles").select(*columns).collect()) == [
        (date(2025, 3, 9), 100, 100, 0, 0.0, None, False),
        (date(2025, 3, 16), 100, 200, 50, 1.0, 0.9, False),
        (date(2025, 3, 23), 100, 250, 50, 1.0, 1.0, True),
    ]
    assert table("run_log/entries").where("item = 'val_f1'").count() == 50
    assert table("undated_files").collect() == [("undated.jsonl",)]
    assert get_rejected_lines(table("lines")).count() == 3


def test_weekly_reads_arrival_time_from_extra_json_field(run, table, log_folder):
    options = {
        "extra_fields": "received_at timestamp_ntz",
        "horizon_days": 1,
        "threshold_days": 0,
    }
    run("weekly", "packages", model="lean v2", events=log_folder, **options)
    assert [row[:3] for row in table("cycles").collect()] == [
        (date(2025, 3, 3), 100, 200)
    ]
