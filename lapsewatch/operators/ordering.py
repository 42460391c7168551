"""Distributed ranks and running totals for groups too large for a single task.

A window function shuffles each whole group, or the whole table, to a single task. To avoid this,
rows are first split into contiguous buckets by sort key. Window functions then run within each
bucket, and the results are combined using one summary row per bucket.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lapsewatch.session import materialize

SLICE = "_slice"
# Buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
_SLICES_PER_TASK = 4


def assign_range_buckets(
    rows: DataFrame, group_cols: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add ``SLICE``, a task-sized bucket of each group that increases with a numeric ``sort_key``.

    Bucket boundaries are approximate quantiles of ``sort_key`` over all groups. They are computed
    before the shuffle, so a window over the buckets needs only one exchange.
    """
    materialized_df = materialize(rows.withColumn("_along", sort_key.cast("double")))
    num_buckets = _get_num_buckets(rows)
    quantiles = materialized_df.approxQuantile(
        "_along", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_along", outputCol="_range", handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(materialized_df).withMetadata("_range", {})
    return bucketed_df.withColumn(
        SLICE, struct(*group_cols, col("_range").cast("int"))
    ).drop("_along", "_range")


def assign_hash_buckets(
    rows: DataFrame, group_cols: Sequence[str], key: Column
) -> DataFrame:
    """Add ``SLICE`` like :func:`assign_range_buckets`, using the leading bits of a 64-bit hash.

    Hashes are uniformly distributed, so no quantiles are needed.
    """
    leading_bits = shiftright(key, 64 - _get_num_buckets(rows).bit_length())
    return rows.withColumn(SLICE, struct(*group_cols, leading_bits.alias("_range")))


def cumulative_bucket_window(sort_key: Column) -> WindowSpec:
    """Return a window from the start of the bucket up to and including the current row."""
    return (
        Window.partitionBy(SLICE)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def sum_preceding_buckets(value_col: str, group_cols: Sequence[str]) -> Column:
    """Sum ``value_col`` over the group's preceding buckets. Expects one row per bucket."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    value_cols: Sequence[str],
    lead_cols: Sequence[str] = (),
    by_hash: Column | None = None,
) -> DataFrame:
    """Add an inclusive ``running_<name>`` and a group-level ``total_<name>`` per value column.

    ``sort_key`` must be unique within a group, so aggregate tied rows first. Each column in
    ``lead_cols`` adds ``next_<name>``, its value in the group's next row. ``sort_key`` must be
    numeric unless it starts with a 64-bit hash, in which case pass that hash as ``by_hash``.
    """
    if by_hash is None:
        bucketed_df = assign_range_buckets(rows, group_cols, sort_key)
    else:
        bucketed_df = assign_hash_buckets(rows, group_cols, by_hash)
    group_window = Window.partitionBy(*group_cols)
    ordered_group_window = group_window.orderBy(SLICE)
    bucket_summary_df = (
        bucketed_df.groupBy(*group_cols, SLICE)
        .agg(
            *[F.sum(name).alias(name) for name in value_cols],
            *[min_by(name, sort_key).alias(f"_first_{name}") for name in lead_cols],
        )
        .select(
            SLICE,
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ],
            *[
                sum_preceding_buckets(name, group_cols).alias(f"running_{name}")
                for name in value_cols
            ],
            *[
                lead(f"_first_{name}").over(ordered_group_window).alias(f"next_{name}")
                for name in lead_cols
            ],
        )
    )

    # Combine the cross-bucket values from the summary with window results within each bucket.
    cumulative_window = cumulative_bucket_window(sort_key)
    bucket_window = Window.partitionBy(SLICE).orderBy(sort_key)
    is_last_in_bucket = lead(lit(True)).over(bucket_window).isNull()
    output_cols = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(cumulative_window)
        for name in value_cols
    }
    for name in lead_cols:
        next_bucket_value = col(f"next_{name}")
        next_row_value = lead(name).over(bucket_window)
        output_cols[f"next_{name}"] = when(
            is_last_in_bucket, next_bucket_value
        ).otherwise(next_row_value)
    return (
        bucketed_df.join(bucket_summary_df, SLICE).withColumns(output_cols).drop(SLICE)
    )


def with_row_number(
    rows: DataFrame, sort_cols: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the rows with a 1-based global row number in ``place``, and the total row count."""
    indexed_df = materialize(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {SLICE: spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition. IDs are consecutive within each partition.
    partition_stats = sorted(
        indexed_df.groupBy(SLICE)
        .agg(count("*").alias("size"), F.min("_serial").alias("first_serial"))
        .collect()
    )
    *preceding_counts, total_rows = accumulate(
        (stats.size for stats in partition_stats), initial=0
    )
    offsets = {
        stats[SLICE]: preceding_count + 1 - stats.first_serial
        for stats, preceding_count in zip(
            partition_stats, preceding_counts, strict=True
        )
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    row_number = col("_serial") + get(expr(f"array({offsets_sql})"), col(SLICE))
    return indexed_df.withColumn("place", row_number).drop(SLICE, "_serial"), total_rows


def get_top_n_rows(
    rows: DataFrame, n: int, sort_col: str, tiebreaker_col: str
) -> DataFrame:
    """Return the top ``n`` rows by a numeric column, descending, with their rank in ``place``."""
    entry = struct(
        -col(sort_col), col(tiebreaker_col), struct(*rows.columns).alias("row")
    )
    return (
        rows.orderBy(desc(sort_col), tiebreaker_col)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries").alias("index", "entry"))
        .select("entry.row.*", (col("index") + 1).alias("place"))
    )


def random_sort_key(seed: int, *id_cols: Column | str) -> Column:
    """Return a pseudorandom sort key that is stable across partitionings and task retries."""
    return xxhash64(lit(seed), *id_cols)


def _get_num_buckets(rows: DataFrame) -> int:
    return _SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
