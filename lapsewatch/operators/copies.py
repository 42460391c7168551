"""Skew-tolerant deduplication of rows that were delivered more than once."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with equal keys are duplicates.

    Spark deduplicates map-side in batch queries but not in streaming ones, where a client stuck
    in a retry loop would create a hot key. Streams are therefore deduplicated locally first.
    """
    input_df = deduplicate_within_batches(df, keys) if df.isStreaming else df
    return input_df.dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle or any state."""
    keys = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)
