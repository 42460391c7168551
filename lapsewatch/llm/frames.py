"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from lapsewatch.llm.arrays import run_offsets
from lapsewatch.session import materialize

# Broadcast up to this many ids (about 32 MB). Larger sets use a shuffle join.
MOST_BROADCAST_IDS = 1_000_000


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and clean up the upstream shuffle files.

    Spark otherwise keeps shuffle files until a later garbage collection, so a multi-stage job
    would need enough disk for all of its stages at once.
    """
    checkpointed_df = materialize(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(num_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a bucket in ``[0, num_buckets)`` that is stable across task retries."""
    return pmod(xxhash64(*cols), lit(num_buckets))


def find_duplicate_key_rows(rows: DataFrame, key: str, place: str) -> DataFrame:
    """Return rows whose ``key`` has multiple ``place`` values, adding the minimum as ``first``.

    The join is salted, so even a heavily skewed key is spread across all tasks.
    """
    salted_df = rows.withColumn(
        "_salt", hash_bucket(get_shuffle_partitions(rows.sparkSession), place)
    )
    key_window = Window.partitionBy(key)
    duplicate_keys_df = (
        salted_df.groupBy(key, "_salt")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .withColumns(
            {
                "first": F.min("first").over(key_window),
                "last": F.max("last").over(key_window),
            }
        )
        .filter(col("first") != col("last"))
    )
    return salted_df.join(duplicate_keys_df.drop("last"), [key, "_salt"]).drop("_salt")


def join_skewed_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed on ``key``, to an aggregate with one row per key.

    Adaptive query execution only splits a skewed partition if both sides come directly from a
    shuffle. An aggregate on the join key does not, so it is checkpointed first.
    """
    return rows.join(checkpoint_and_release(lookup_df), key, how)


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on the single column of ``ids``, which should be cheap to count."""
    should_broadcast = ids.count() <= MOST_BROADCAST_IDS
    return rows.join(
        broadcast(ids) if should_broadcast else ids, ids.columns, "left_semi"
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by numeric ``keys`` so that no group spans two batches.

    Intended for millions of small groups, where one Python call per group would be too slow.
    """
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
        last_group_start = run_offsets(*[table[key].to_numpy() for key in keys])[-2]
        pending_batches = table.slice(last_group_start).to_batches()
        if last_group_start:
            yield table.slice(0, last_group_start)
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
