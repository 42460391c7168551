"""Exact ROC AUC for many models that score the same users, as in a hyperparameter search.

The input has one row per model and user, and shuffling those rows individually costs far more
than computing them. Each task therefore packs a group's scores into *sorted runs*, which store
each distinct score once with its positive and negative counts. The runs are split into segments
by score-range bucket, and Spark shuffles the segments of each bucket to the same task.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import StructType

from lapsewatch.functions.numeric import finite_or_null, null_as_false
from lapsewatch.operators.curves import roc_auc_from_slices
from lapsewatch.operators.ordering import SLICE
from lapsewatch.operators.reshape import named
from lapsewatch.session import materialize, configure_worker_pythonpath

_ENTRY = np.dtype([("score", "<f8"), ("positives", "<i4"), ("negatives", "<i4")])
_BATCHES_PER_RUN = 100
# Bucket bounds come from evenly spaced samples (marks) of the runs, so each bucket holds about
# _ENTRIES_PER_MARK * _MARKS_PER_SLICE entries.
_ENTRIES_PER_MARK = 512
_MARKS_PER_SLICE = 128


def roc_auc_from_runs(
    scored: DataFrame, groups: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Like ``curves.roc_auc_with_counts``, for a few large groups with non-null keys."""
    segments_df = build_bucketed_runs(scored, groups, conditions)
    schema = _build_schema(
        segments_df.drop("_run"), "positives bigint, negatives bigint, wins double"
    )
    keys = [*groups, SLICE]
    count_cols = list(conditions)
    stats_df = segments_df.groupBy(*keys).applyInArrow(
        lambda table: _compute_bucket_rank_stats(keys, count_cols, table), schema
    )
    return roc_auc_from_slices(stats_df, groups, count_cols)


def build_bucketed_runs(
    scored: DataFrame, groups: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Build run segments by group and bucket. A run's first segment holds its condition counts."""
    configure_worker_pythonpath(scored.sparkSession)
    label = col("label")
    count_cols = list(conditions)
    input_df = scored.select(
        *groups,
        *named(
            {name: null_as_false(condition) for name, condition in conditions.items()}
        ),
        when(label.isin(0, 1), finite_or_null(col("score").cast("double"))).alias(
            "_score"
        ),
        null_as_false(label == 1).alias("_positive"),
    )
    run_schema_df = input_df.select(
        *groups, *[col(name).cast("bigint") for name in count_cols]
    )
    pack_runs = partial(_pack_sorted_runs, list(groups), count_cols)
    runs_df = materialize(
        input_df.mapInArrow(
            pack_runs, _build_schema(run_schema_df, "_run binary, _marks array<double>")
        )
    )
    sampled_scores = sort_array(flatten(collect_list("_marks")))
    bounds = F.filter(
        sampled_scores, lambda _, index: (index + 1) % _MARKS_PER_SLICE == 0
    )
    bounds_df = broadcast(runs_df.groupBy(*groups).agg(bounds.alias("_ends")))
    segment_schema_df = run_schema_df.select(*groups, lit(0).alias(SLICE), *count_cols)
    return (
        runs_df.drop("_marks")
        .join(bounds_df, list(groups))
        .mapInArrow(
            partial(_split_runs_by_bucket, list(groups), count_cols),
            _build_schema(segment_schema_df, "_run binary"),
        )
    )


def _build_schema(base_df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType(
        [*base_df.schema, *StructType.fromDDL(extra_fields_ddl)]
    ).toNullable()


def _pack_sorted_runs(
    groups: list[str], counts: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one sorted run per group for each chunk of a task's record batches."""
    aggregations = [
        *[(name, "sum") for name in counts],
        ("_score", "list"),
        ("_positive", "list"),
    ]
    for chunk in batched(batches, _BATCHES_PER_RUN):
        grouped = (
            pa.Table.from_batches(chunk)
            .group_by(groups, use_threads=False)
            .aggregate(aggregations)
        )
        runs = list(
            map(_to_sorted_run, grouped["_score_list"], grouped["_positive_list"])
        )
        sampled_scores = [
            run["score"][_ENTRIES_PER_MARK // 2 :: _ENTRIES_PER_MARK].tolist()
            for run in runs
        ]
        output_columns = {
            **{name: grouped[name] for name in groups},
            **{name: grouped[f"{name}_sum"].cast(pa.int64()) for name in counts},
            "_run": pa.array([run.tobytes() for run in runs], pa.binary()),
            "_marks": pa.array(sampled_scores, pa.list_(pa.float64())),
        }
        yield from pa.table(output_columns).to_batches()


def _to_sorted_run(scores: pa.ListScalar, classes: pa.ListScalar) -> np.ndarray:
    score_values, is_positive = (
        scalar.values.to_numpy(zero_copy_only=False) for scalar in (scores, classes)
    )
    is_valid = ~np.isnan(score_values)
    aggregated = _sum_by_score(
        score_values[is_valid], is_positive[is_valid], ~is_positive[is_valid]
    )
    return np.rec.fromarrays(aggregated, dtype=_ENTRY)


def _sum_by_score(scores: np.ndarray, *weight_arrays: np.ndarray) -> list[np.ndarray]:
    """Return the distinct scores in ascending order, and each weight array summed by score."""
    distinct_scores, inverse_indices = np.unique(scores, return_inverse=True)
    return [
        distinct_scores,
        *[np.bincount(inverse_indices, weights) for weights in weight_arrays],
    ]


def _split_runs_by_bucket(
    groups: list[str], counts: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each run into segments at its group's bucket bounds."""
    for batch in batches:
        row_indices, bucket_ids, segments = [], [], []
        for row_index, (packed_run, bounds) in enumerate(
            zip(batch["_run"], batch["_ends"], strict=True)
        ):
            run = np.frombuffer(packed_run.as_buffer(), _ENTRY)
            for bucket_id, segment in enumerate(
                np.split(run, run["score"].searchsorted(bounds.as_py()))
            ):
                if bucket_id == 0 or len(segment):
                    row_indices.append(row_index)
                    bucket_ids.append(bucket_id)
                    segments.append(segment.tobytes())
        source_rows = batch.select([*groups, *counts]).take(
            pa.array(row_indices, pa.int32())
        )
        yield pa.record_batch(
            {
                **{name: source_rows[name] for name in groups},
                SLICE: pa.array(bucket_ids, pa.int32()),
                **{
                    name: source_rows[name].to_numpy() * np.equal(bucket_ids, 0)
                    for name in counts
                },
                "_run": pa.array(segments, pa.binary()),
            }
        )


def _compute_bucket_rank_stats(
    keys: list[str], counts: list[str], pieces: pa.Table
) -> pa.Table:
    """Compute one bucket's totals and its within-bucket Mann-Whitney U statistic (``wins``)."""
    entries = np.frombuffer(b"".join(pieces["_run"].to_pylist()), _ENTRY)
    _, positives, negatives = _sum_by_score(*[entries[name] for name in _ENTRY.names])
    return pa.table(
        {
            **{name: pieces[name][:1] for name in keys},
            **{name: [pieces[name].to_numpy().sum()] for name in counts},
            "positives": [int(positives.sum())],
            "negatives": [int(negatives.sum())],
            "wins": [float(positives @ (negatives.cumsum() - negatives / 2))],
        }
    )
