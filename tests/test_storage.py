"""Tests for manifest tables, input format detection and the shared directory."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from lapsewatch.session import (
    materialize,
    new_work_dir_path,
    configure_shared_dir,
    create_small_df,
)
from lapsewatch.sources import tables
from lapsewatch.sources.deliveries import deliveries
from lapsewatch.sources.files import VersionedDocument
from lapsewatch.sources.inputs import is_table, read_table, stream_table
from lapsewatch.sources.tables import KEPT_REPLACEMENTS, ManifestTable
from tests.support import stop_before_commit


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, "key int, value string")


def read_sorted_rows(spark, path) -> list:
    return sorted(read_table(spark, path).collect())


def test_reading_missing_table_raises(spark, output):
    with pytest.raises(FileNotFoundError, match="No table"):
        ManifestTable(spark, output).read()


def test_append_is_idempotent_per_batch_id(spark, output, rows):
    for batch_id in (0, 1, 0):
        ManifestTable(spark, output).append(rows((batch_id, "a")), batch_id)
    assert read_sorted_rows(spark, output) == [(0, "a"), (1, "a")]


def test_upsert_inserts_and_updates(spark, output, rows):
    table = ManifestTable(spark, output)
    table.upsert(rows((1, "old"), (2, "old")), ["key"])
    table.upsert(rows((2, "new"), (3, "new")), ["key"])
    assert read_sorted_rows(spark, output) == [(1, "old"), (2, "new"), (3, "new")]


def test_small_upsert_writes_incrementally_until_compaction(
    spark, output, rows, monkeypatch
):
    def count_data_dirs() -> int:
        return len(VersionedDocument(spark, f"{output}/_manifest").read()["folders"])

    monkeypatch.setattr(tables, "MOST_FOLDERS", 3)
    table = ManifestTable(spark, output)
    expected = {key: f"value {key}" for key in range(5_000)}
    table.upsert(rows(*expected.items()), ["key"], 0)
    for batch_id, expected_dir_count in enumerate([2, 3, 1, 2], start=1):
        changes = {7: f"batch {batch_id}", -batch_id: "inserted"}
        table.upsert(rows(*changes.items()), ["key"], batch_id)
        expected |= changes
        assert (count_data_dirs(), read_sorted_rows(spark, output)) == (
            expected_dir_count,
            sorted(expected.items()),
        )


def test_compaction_drops_filtered_rows_but_retains_batch_ids(spark, output, rows):
    table = ManifestTable(spark, output)
    table.append(rows((0, "shed")), "first")
    table.append(rows(*[(key, "kept") for key in range(1, 100)]), "second")
    table.compact_if_due(lambda df: df.filter("key > 0"))
    ManifestTable(spark, output).append(rows((0, "shed")), "first")
    assert read_sorted_rows(spark, output) == [(key, "kept") for key in range(1, 100)]


def test_only_written_partitions_are_overwritten(spark, output, rows):
    table = ManifestTable(spark, output, partition_by="key")
    assert table.replace_partitions(rows()).columns == ["key", "value"]
    table.replace_partitions(rows((1, "old"), (2, "old"), (2, "older")))
    table.replace_partitions(rows((2, "new")))
    assert read_sorted_rows(spark, output) == [(1, "old"), (2, "new")]


def test_interrupted_write_preserves_previous_version(spark, output, rows):
    ManifestTable(spark, output).replace(rows((1, "old")))
    with stop_before_commit("output", version=2):
        ManifestTable(spark, output).replace(rows((1, "new")))
    assert read_sorted_rows(spark, output) == [(1, "old")]
    ManifestTable(spark, output).replace(rows((1, "new")))
    assert read_sorted_rows(spark, output) == [(1, "new")]


def test_direct_parquet_read_after_rerun_fails_instead_of_returning_duplicates(
    spark, output, rows
):
    for _ in range(2):
        ManifestTable(spark, output).replace(rows((1, "a")))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(output)


def test_splitting_into_batches_cleans_up_staging_files(spark):
    input_df = create_small_df(
        spark, [(date(2025, 3, day),) for day in (3, 9, 10)], "day date"
    )
    assert [
        batch_df.count() for _, batch_df in deliveries(input_df, "day", "week")
    ] == [2, 1]
    assert not list(Path(configure_shared_dir(spark)).glob("deliveries-*/*"))


def test_second_concurrent_writer_fails(spark, output, rows):
    first_writer = ManifestTable(spark, output)
    second_writer = ManifestTable(spark, output)
    first_writer.append(rows((1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.append(rows((2, "second")))
    assert read_sorted_rows(spark, output) == [(1, "first")]


def test_writer_deletes_only_its_own_stale_directories(spark, output, rows):
    previous_run_df = ManifestTable(spark, output).replace(rows((0, "earlier run")))
    table = ManifestTable(spark, output)
    for key in range(KEPT_REPLACEMENTS + 4):
        table.replace(rows((key, "this run")))
    assert len(list(Path(output).glob("*/write_id=*"))) == KEPT_REPLACEMENTS + 2
    assert previous_run_df.collect() == [(0, "earlier run")]


def test_is_table_distinguishes_parquet_from_text_directories(spark, tmp_path, rows):
    rows((1, "a")).write.parquet(str(tmp_path / "nested"), partitionBy="key")
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "events.json").write_text("{}")
    assert [is_table(spark, tmp_path / name) for name in ("nested", "text")] == [
        True,
        False,
    ]


def test_stream_table_rejects_missing_path_and_manifest_table(spark, output, rows):
    with pytest.raises(AnalysisException, match="does not exist"):
        stream_table(spark, f"{output}/absent.parquet", "key int")
    ManifestTable(spark, output).replace(rows((1, "a")))
    with pytest.raises(ValueError, match="export it"):
        stream_table(spark, output, "key int")


def test_checkpoints_and_work_dirs_use_configured_directory(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(rows((1, "a"))).collect() == [(1, "a")]
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))
    assert new_work_dir_path(spark, "job").startswith(checkpoint_dir)


def test_cluster_never_falls_back_to_local_directory():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        configure_shared_dir(cluster_session)
