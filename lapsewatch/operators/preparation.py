"""From a labelled feature table to the sets that models are fitted and tested on."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from lapsewatch.functions.numeric import is_binary
from lapsewatch.operators.ordering import random_sort_key, with_row_number
from lapsewatch.operators.reshape import require_columns
from lapsewatch.operators.sanitizing import (
    feature_columns,
    finite_feature_columns,
    is_complete,
)
from lapsewatch.operators.splitting import Splitter, split_by_id
from lapsewatch.schema import LABEL_COL, SEED, SPLITS, TRAIN, USER_COL
from lapsewatch.session import create_small_df

MIN_ROWS_TO_BALANCE = 10

# Columns added by preparation and scoring, which cannot be used as feature names.
_ADDED_COLUMNS = {
    "split",
    "weight",
    "in_balanced",
    "label",
    "prediction",
    "probability",
    "score",
}


@dataclass(frozen=True)
class ClassCounts:
    """Class counts for one split, and the class weights that balance them."""

    active: int
    churned: int

    @property
    def users(self) -> int:
        return self.active + self.churned

    @property
    def classes(self) -> int:
        return (self.active > 0) + (self.churned > 0)

    @property
    def can_balance(self) -> bool:
        return self.classes == 2 and self.users >= MIN_ROWS_TO_BALANCE

    @property
    def balanced_users(self) -> int:
        """The size of the balanced subset, or of the whole split if it cannot be balanced."""
        return 2 * min(self.active, self.churned) if self.can_balance else self.users

    @property
    def weights(self) -> tuple[float, float]:
        """The weights for class 0 and class 1 that give both classes equal total weight."""
        if not self.can_balance:
            return 1.0, 1.0
        return self.users / (2 * self.active), self.users / (2 * self.churned)

    @property
    def positive_scale(self) -> float:
        """The weight of a churned user relative to that of an active one."""
        return self.weights[1] / self.weights[0]


@dataclass(frozen=True)
class TrainingData:
    """A prepared dataset with its feature names and per-split class counts.

    ``rows`` holds ``user_id``, ``split``, the ``features``, ``churn`` and, on train rows,
    ``weight``. ``assigned`` is the input with its ``split``, before any row was dropped.
    """

    rows: DataFrame
    features: tuple[str, ...]
    counts: Mapping[str, ClassCounts]
    assigned: DataFrame

    @property
    def trainable(self) -> bool:
        """True if the train split contains both classes."""
        return self.counts[TRAIN].classes == 2

    def split(self, *names: str) -> DataFrame:
        """Return the rows in the given splits."""
        return self.rows.filter(col("split").isin(*names))

    def for_features(self, features: Sequence[str]) -> Self:
        """Return a copy with a different feature list, filling missing feature columns with 0."""
        defaults = {
            name: lit(0.0) for name in features if name not in self.rows.columns
        }
        return replace(
            self, rows=self.rows.withColumns(defaults), features=tuple(features)
        )

    def with_balanced_subset(self, seed: int = SEED) -> Self:
        """Add an ``in_balanced`` flag that undersamples the train majority class to minority size.

        The sample is the first users in a seeded random order. Only their ids are ranked, and
        the last sampled user serves as the cutoff for every row.
        """
        if "in_balanced" in self.rows.columns:
            return self
        train_counts = self.counts[TRAIN]
        in_sample = col("split") == TRAIN
        if train_counts.can_balance:
            in_majority = col(LABEL_COL) == int(
                train_counts.churned > train_counts.active
            )
            sort_key = random_sort_key(seed, USER_COL)
            keys_df = self.rows.filter(in_sample & in_majority).select(
                sort_key.alias("lot"), USER_COL
            )
            ranked_df, _ = with_row_number(keys_df, ["lot", USER_COL])
            cutoff = ranked_df.filter(
                col("place") == train_counts.balanced_users // 2
            ).collect()[0]
            within_cutoff = (sort_key < cutoff.lot) | (
                (sort_key == cutoff.lot) & (col(USER_COL) <= cutoff[USER_COL])
            )
            in_sample &= ~in_majority | within_cutoff
        return replace(self, rows=self.rows.withColumn("in_balanced", in_sample))


def prepare_training_data(
    users: DataFrame, splitter: Splitter = split_by_id
) -> TrainingData:
    """Split a per-user table, drop incomplete or unlabelled rows, and add class weights.

    Splitting comes first, so that missing data for one user cannot change another user's split.
    """
    require_columns(users, [USER_COL, LABEL_COL], "feature table")
    features = tuple(feature_columns(users))
    if conflicts := _ADDED_COLUMNS.intersection(features):
        raise ValueError(
            f"Rename these features, whose names are reserved: {sorted(conflicts)}"
        )
    assigned_df = splitter(users)
    valid_df = assigned_df.filter(
        is_binary(LABEL_COL) & is_complete(users, features)
    ).select(
        USER_COL,
        "split",
        *finite_feature_columns(users, features),
        col(LABEL_COL).cast("int").alias(LABEL_COL),
    )
    label_counts = Counter(
        {
            (split, label): n
            for split, label, n in valid_df.groupBy("split", LABEL_COL)
            .count()
            .collect()
        }
    )
    counts = {
        split: ClassCounts(label_counts[split, 0], label_counts[split, 1])
        for split in SPLITS
    }
    weight = when(col("split") == TRAIN, value_by_class(*counts[TRAIN].weights))
    return TrainingData(
        valid_df.withColumn("weight", weight), features, counts, assigned_df
    )


def value_by_class(active_value: float, churned_value: float) -> Column:
    """Return a column that selects one of two values based on the label."""
    return when(col(LABEL_COL) == 1, churned_value).otherwise(active_value)


def class_weights(data: TrainingData) -> DataFrame:
    """Return the user count and weight of each class present in the train split."""
    train_counts = data.counts[TRAIN]
    rows = [
        (
            label,
            user_count,
            train_counts.can_balance,
            train_counts.weights[label],
            train_counts.positive_scale,
        )
        for label, user_count in enumerate((train_counts.active, train_counts.churned))
        if user_count
    ]
    schema = "churn int, users bigint, can_balance boolean, weight double, positive_scale double"
    return create_small_df(data.rows.sparkSession, rows, schema)


def training_set_check(data: TrainingData) -> DataFrame:
    """Return the class counts of each split and whether it can be balanced."""
    rows = [
        (split, counts.users, counts.active, counts.churned, counts.can_balance)
        for split, counts in data.counts.items()
    ]
    schema = (
        "split string, users bigint, active bigint, churned bigint, can_balance boolean"
    )
    return create_small_df(data.rows.sparkSession, rows, schema)


def balanced_sample(data: TrainingData, seed: int = SEED) -> DataFrame:
    """Return the balanced subset, numbered by ``place`` in a random order across both classes."""
    sample_df = data.with_balanced_subset(seed).rows.filter("in_balanced")
    # Use a separate sort key: reusing the sampling key would put the majority class first.
    random_order = [random_sort_key(seed, lit("shuffle"), USER_COL), USER_COL]
    return with_row_number(sample_df.select(USER_COL, LABEL_COL), random_order)[0]
