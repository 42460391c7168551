"""Corrupted copies of the input tables: shuffled, with extra nulls, NaNs, infinities and duplicates."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

# Per table: the deduplication key, whether duplicate rows are allowed, and the non-nullable
# columns.
_CORRUPTION_RULES = {
    "listen_events": (None, True, ["received_at"]),
    "event_lines": (None, True, ["file_name", "raw_line"]),
    "user_accounts": ("user_id", False, []),
    "baseline_users": ("user_id", False, []),
    "fresh_users": ("user_id", True, ["exported_at"]),
    "churn_outcomes": ("user_id", True, ["recorded_at"]),
    "score_requests": ("request_id", True, ["requested_at"]),
    "served_scores": ("score_id", True, ["model_name", "served_at"]),
    "holdout_scores": (None, True, ["model_name", "split", "user_id"]),
    "run_records": ("record_id", True, ["item", "kind", "logged_at", "run_id"]),
}


def write_corrupted_tables(source_dir: str, target_dir: Path) -> str:
    """Write copies of the tables with synthetic corruption and return the output directory."""
    rng = np.random.default_rng(7)
    for name, (
        dedup_key,
        allow_duplicates,
        non_null_columns,
    ) in _CORRUPTION_RULES.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if dedup_key:
            table = table.take(
                np.unique(table[dedup_key].to_pylist(), return_index=True)[1]
            )
        for index, field in enumerate(table.schema):
            if field.name not in (dedup_key, *non_null_columns):
                table = table.set_column(
                    index, field, _corrupt_column(table[index], rng)
                )
        row_indices = np.arange(table.num_rows)
        duplicate_indices = rng.choice(
            row_indices, len(row_indices) // 20 if allow_duplicates else 0
        )
        shuffled = table.take(
            rng.permutation(np.concatenate([row_indices, duplicate_indices]))
        )
        pq.write_table(shuffled, target_dir / f"{name}.parquet")
    packages_file = "model_packages.parquet"
    pq.write_table(
        pq.read_table(f"{source_dir}/{packages_file}"), target_dir / packages_file
    )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write empty tables, copying ``model_packages`` unchanged, and return the output directory."""
    for name in (*_CORRUPTION_RULES, "model_packages"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if name in _CORRUPTION_RULES else table,
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _corrupt_column(
    column: pa.ChunkedArray, rng: np.random.Generator
) -> pa.ChunkedArray:
    invalid_values = (
        [None, np.nan, np.inf, -np.inf] if pa.types.is_floating(column.type) else [None]
    )
    for value in invalid_values:
        mask = rng.random(len(column)) < 0.02 / len(invalid_values)
        column = pc.if_else(mask, pa.scalar(value, column.type), column)
    return column
