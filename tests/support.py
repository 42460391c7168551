"""Helpers for building small inputs and comparing results."""

import math
import random
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import create_small_df
from lapsewatch.sources.files import VersionedDocument


def to_epoch_millis(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def make_labelled_users(
    spark: SparkSession, count: int = 600, seed: int = 1
) -> DataFrame:
    """Generate labelled users whose churn correlates with ``signal``, not ``noise`` or ``constant``."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        churn = int(rng.random() < 0.25)
        rows.append(
            (f"u{index}", rng.gauss(2.5 * churn, 1), rng.gauss(50, 20), 3.0, churn)
        )
    schema = "user_id string, signal double, noise double, constant double, churn int"
    return create_small_df(spark, rows, schema)


def write_parquet_parts(
    source_path: str, target_dir: Path, parts: range, num_parts: int
) -> str:
    """Split a Parquet file into ``num_parts`` contiguous parts and write the selected ``parts``."""
    table = pq.read_table(source_path)
    part_size = math.ceil(table.num_rows / num_parts)
    target_dir.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(
            table.slice(part * part_size, part_size),
            target_dir / f"part-{part}.parquet",
        )
    return str(target_dir)


@contextmanager
def stop_before_commit(table_name: str, version: int):
    """Inject a failure just before the given table version is committed, and expect it to be raised."""
    original_publish = VersionedDocument.publish

    def failing_publish(document, content, target_version=None):
        if (
            document.path.endswith(f"/{table_name}/_manifest")
            and target_version == version
        ):
            raise InterruptedError("made-up stop")
        original_publish(document, content, target_version)

    with patch.object(VersionedDocument, "publish", failing_publish), pytest.raises(
        Exception, match="made-up stop"
    ):
        yield


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view of that name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sort_rows(actual), _sort_rows(expected), strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def index_rows_by(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by ``key_columns``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive with every negative."""
    positives = [
        score for label, score in zip(labels, scores, strict=True) if label == 1
    ]
    negatives = [
        score for label, score in zip(labels, scores, strict=True) if label == 0
    ]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def _sort_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_column_indices = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*[column.to_pylist() for column in columns], strict=True)
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_column_indices]
    )


def _sort_key(value) -> str:
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right
