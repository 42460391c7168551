"""Training sets that are materialized once and reused across model fits."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from lapsewatch.functions.numeric import column
from lapsewatch.models.scorers import VECTOR_COLUMN, feature_array
from lapsewatch.operators.ordering import random_sort_key, with_row_number
from lapsewatch.operators.preparation import ClassCounts, TrainingData
from lapsewatch.operators.scaling import ScalerStats
from lapsewatch.schema import LABEL_COL, SEED, TRAIN, USER_COL
from lapsewatch.session import materialize, compute_num_partitions

# Class imbalance strategies: weight all training rows, or train on the balanced subset.
WEIGHTED, BALANCED = VARIANTS = ("weighted", "balanced")

# Tree size grows with the number of training rows, and the whole model must fit on one machine.
MAX_FIT_ROWS_KEY = "spark.lapsewatch.maxFitRows"
DEFAULT_MAX_FIT_ROWS = 1_000_000

# A fit runs hundreds of short passes, so below this size task overhead outweighs the parallelism.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 1_000_000
# Tree tasks have a fixed overhead: each sends a histogram for every node being split, and loads
# every tree it scores with. This many rows are needed to amortise that cost.
TREE_ROWS_PER_TASK = 25_000
_COPIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class TrainingSet:
    """The training rows for one variant: ``user_id``, features, ``churn`` and ``weight``."""

    rows: DataFrame
    features: tuple[str, ...]
    counts: ClassCounts

    @cached_property
    def vectors(self) -> DataFrame:
        """The rows as feature vectors, partitioned for MLlib's tree estimators."""
        df = self.rows
        if self.counts.users > _MIN_ROWS_PER_TASK:
            df = materialize(
                repartition_users(df, self.counts.users, TREE_ROWS_PER_TASK)
            )
        return assemble_vectors(df, self.features)


def training_set(data: TrainingData, variant: str) -> TrainingSet:
    """Materialize a variant's training rows in a deterministic layout for reproducible seeded fits.

    Partitioning and row order do not depend on the input order. If the row count exceeds the
    session config ``spark.lapsewatch.maxFitRows``, a seeded stratified sample is taken.
    """
    if variant not in VARIANTS:
        raise ValueError(
            f"Unknown variant {variant!r}; choose from {', '.join(VARIANTS)}"
        )
    counts, df = data.counts[TRAIN], data.split(TRAIN)
    if variant == BALANCED and counts.can_balance:
        df = data.with_balanced_subset().rows.filter("in_balanced")
        df = df.withColumn("weight", lit(1.0))
        counts = ClassCounts(counts.balanced_users // 2, counts.balanced_users // 2)
    df = df.select(USER_COL, *map(column, data.features), LABEL_COL, "weight")
    max_rows = int(
        df.sparkSession.conf.get(MAX_FIT_ROWS_KEY, str(DEFAULT_MAX_FIT_ROWS))
    )
    if counts.users > max_rows:
        df, counts = _downsample(df, counts, max_rows)
    return TrainingSet(
        materialize(repartition_users(df, counts.users)), data.features, counts
    )


def _downsample(
    df: DataFrame, counts: ClassCounts, size: int
) -> tuple[DataFrame, ClassCounts]:
    num_churned = math.ceil(size * counts.churned / counts.users)
    sample_counts = ClassCounts(size - num_churned, num_churned)
    row_num = col("place")
    numbered_df, _ = with_row_number(
        df, [LABEL_COL, random_sort_key(SEED, lit("fit"), USER_COL), USER_COL]
    )
    in_sample = (row_num <= sample_counts.active) | (row_num - counts.active).between(
        1, sample_counts.churned
    )
    return numbered_df.filter(in_sample).drop("place"), sample_counts


def repartition_users(
    df: DataFrame, num_users: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> DataFrame:
    """Hash-partition by user id, sized for ``num_users``, and sort for a deterministic order."""
    num_partitions = compute_num_partitions(
        df.sparkSession, num_users, min_rows_per_task, _MAX_ROWS_PER_TASK
    )
    return df.repartition(num_partitions, USER_COL).sortWithinPartitions(USER_COL)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, in blocks to avoid huge arrays for a rare class."""
    copies_left = explode(sequence(num_copies, lit(1), lit(-_COPIES_PER_BLOCK)))
    block = sequence(lit(1), least("_copies_left", lit(_COPIES_PER_BLOCK)))
    return (
        df.filter(num_copies > 0)
        .withColumn("_copies_left", copies_left)
        .withColumn("_copy", explode(block))
        .drop("_copies_left", "_copy")
    )


def assemble_vectors(
    df: DataFrame, features: tuple[str, ...], scaling: ScalerStats | None = None
) -> DataFrame:
    """Select the feature vector, ``label`` and ``weight``. The metadata saves MLlib two passes."""
    vector = array_to_vector(feature_array(df, features, scaling))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return df.select(
        vector.alias(VECTOR_COLUMN, metadata={"ml_attr": {"num_attrs": len(features)}}),
        col(LABEL_COL).cast("double").alias("label", metadata=label_metadata),
        "weight",
    )
