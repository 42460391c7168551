"""Tests that streaming output matches batch output across shuffled micro-batches and restarts."""

from operator import methodcaller
from pathlib import Path

import pytest

from lapsewatch.cli import main
from lapsewatch.queries import streams_sql
from lapsewatch.sources.event_log import accepted_events, get_rejected_lines
from lapsewatch.sources.inputs import read_table
from lapsewatch.stores.features import RecentFeatureStore
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    stop_before_commit,
    write_parquet_parts,
)


@pytest.fixture
def interrupted(spark, odd_tables, tmp_path, output):
    """Run a stream on two of three files, interrupt its second batch, then resume on all three."""

    def run(command: str, stop_at: str, *options: str, **sources: str) -> None:
        def ingest_parts(parts: range) -> None:
            source_args = [
                f"--{option}={write_parquet_parts(f'{odd_tables}/{table_name}.parquet', input_dir, parts, 3)}"
                for option, table_name in sources.items()
                for input_dir in [tmp_path / table_name]
            ]
            main(
                [
                    command,
                    *source_args,
                    *options,
                    "--files-per-batch=1",
                    f"--output={output}",
                ],
                spark,
            )

        with stop_before_commit(stop_at, version=2):
            ingest_parts(range(2))
        ingest_parts(range(2, 3))

    return run


@pytest.fixture
def assert_holds(spark, odd_tables, output):
    def assert_table_matches_sql(
        table_name: str, sql: str, transform=lambda df: df
    ) -> None:
        expected = run_duckdb_query(sql, odd_tables)
        actual_df = transform(read_table(spark, f"{output}/{table_name}"))
        assert_same_rows(actual_df.select(expected.column_names), expected)

    return assert_table_matches_sql


@pytest.fixture
def replayed(spark, odd_tables, tmp_path, output):
    """Run a file-sink stream on two of three files, then on all three, replaying one batch."""

    def run(command: str, source_option: str, table_name: str, *options: str) -> None:
        source_path = f"{odd_tables}/{table_name}.parquet"
        input_dir = tmp_path / "archive"
        args = [
            command,
            f"--{source_option}={input_dir}",
            "--files-per-batch=1",
            f"--output={output}",
        ]
        write_parquet_parts(source_path, input_dir, range(2), 3)
        main([*args, *options], spark)
        # Simulate a crash after the second batch is written but before it is committed.
        for commit_file in Path(output, "_progress", "commits").glob("*1*"):
            commit_file.unlink()
        write_parquet_parts(source_path, input_dir, range(2, 3), 3)
        main([*args, *options], spark)

    return run


def test_cleaning(replayed, assert_holds):
    replayed("stream-clean", "lines", "event_lines")
    assert_holds("lines", streams_sql.STREAM_CLEAN_EVENTS_SQL, accepted_events)


def test_cleaning_ingests_new_text_files_and_feeds_downstream_stream(
    spark, tmp_path, output
):
    input_dir = tmp_path / "json"
    input_dir.mkdir()
    for file_name in ("first.jsonl", "second.jsonl"):
        # Synthetic lines: a valid event, a label-leaking event, a blank line and truncated JSON.
        (input_dir / file_name).write_text(
            '{"userId": 1}\n{"userId": 1, "page": "Cancel"}\n\n{"ts":\n'
        )
        main(["stream-clean", f"--lines={input_dir}", f"--output={output}"], spark)
        main(
            ["stream-features", f"--events={output}/lines", f"--output={output}/next"],
            spark,
        )
    assert read_table(spark, f"{output}/next/users").first()[:2] == ("1", 2)
    lines_df = read_table(spark, f"{output}/lines")
    assert [row.user_id for row in accepted_events(lines_df).collect()] == ["1", "1"]
    assert sorted(row[:2] for row in get_rejected_lines(lines_df).collect()) == [
        ("first.jsonl", '{"ts":'),
        ("second.jsonl", '{"ts":'),
    ]


def test_user_features(interrupted, assert_holds):
    interrupted("stream-features", "users", events="listen_events")
    assert_holds("users", streams_sql.STREAM_USER_FEATURES_SQL)


def test_recent_features(spark, interrupted, odd_tables, output):
    interrupted("stream-recent", "users", events="listen_events")
    expected = run_duckdb_query(streams_sql.STREAM_RECENT_FEATURES_SQL, odd_tables)
    assert_same_rows(RecentFeatureStore(spark, output).read(), expected)


def test_churn_labels(interrupted, assert_holds):
    interrupted("stream-labels", "labels", events="listen_events")
    assert_holds("labels", streams_sql.STREAM_CHURN_LABELS_SQL)


def test_scoring(spark, replayed, assert_holds, odd_tables, output):
    model_args = f"--packages={odd_tables}/model_packages.parquet", "--model=prod_v3"
    replayed("stream-scores", "requests", "score_requests", *model_args)
    filter_answered = methodcaller("where", "verdict = 'answered'")
    assert_holds("requests", streams_sql.SCORE_REQUEST_STREAM_SQL, filter_answered)
    processed_df = read_table(spark, f"{output}/requests")
    quarantined_df = processed_df.filter(
        "verdict = 'quarantined' AND reason != 'ok' AND prediction IS NULL"
    )
    expected_count = run_duckdb_query(
        "SELECT DISTINCT * FROM score_requests", odd_tables
    ).num_rows
    assert (
        filter_answered(processed_df).count() + quarantined_df.count() == expected_count
    )


@pytest.mark.parametrize("stop_at", ["outcomes", "metrics", "waiting"])
def test_model_performance(interrupted, assert_holds, stop_at):
    interrupted(
        "stream-performance", stop_at, served="served_scores", outcomes="churn_outcomes"
    )
    assert_holds("metrics", streams_sql.STREAM_MODEL_PERFORMANCE_SQL)


def test_payload_drift(interrupted, assert_holds, odd_tables):
    baseline_arg = f"--users={odd_tables}/baseline_users.parquet"
    interrupted(
        "stream-payload-drift", "drift", baseline_arg, requests="score_requests"
    )
    assert_holds("drift", streams_sql.STREAM_PAYLOAD_DRIFT_SQL)
