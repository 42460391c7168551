"""Split an ordered table of users into train, validation and test sets of exact sizes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, count_if, lit, when

from lapsewatch.operators.ordering import with_row_number
from lapsewatch.operators.reshape import explode_records
from lapsewatch.schema import SPLITS, TEST, TRAIN, USER_COL, VALIDATION
from lapsewatch.session import materialize

# A function that adds the ``split`` column to a table with one row per user.
type Splitter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SplitRatios:
    """The test fraction of all users, and the validation fraction of the remaining users."""

    test: float = 0.2
    validation: float = 0.2

    def __post_init__(self):
        if not (0 <= self.test < 1 and 0 <= self.validation < 1):
            raise ValueError("Split shares must be at least 0 and below 1")

    def last_places(self, users: int) -> tuple[int, int]:
        """Return the last row numbers of the train set and the validation set."""
        train_val_count = users - int(users * Fraction(str(self.test)))
        return (
            train_val_count - int(train_val_count * Fraction(str(self.validation))),
            train_val_count,
        )


DEFAULT_SPLIT_RATIOS = SplitRatios()


def ordered_split(
    users: DataFrame,
    order_by: Sequence[Column | str] = (USER_COL,),
    shares: SplitRatios = DEFAULT_SPLIT_RATIOS,
) -> DataFrame:
    """Add each user's row number (``place``) in a unique ordering, and the resulting ``split``."""
    ranked_df, user_count = with_row_number(users, order_by)
    return ranked_df.withColumn(
        "split", _split(col("place"), *shares.last_places(user_count))
    )


def split_by_id(
    users: DataFrame, shares: SplitRatios = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Add the same ``split`` as :func:`ordered_split` without shuffling the non-id columns.

    Only the ids are ranked. The two boundary ids then determine every row's split.
    """
    ranked_df, user_count = with_row_number(users.select(USER_COL), [USER_COL])
    boundaries = shares.last_places(user_count)
    boundary_ids = dict(
        ranked_df.filter(col("place").isin(*boundaries))
        .select("place", USER_COL)
        .collect()
    )
    return users.withColumn(
        "split", _split(col(USER_COL), *map(boundary_ids.get, boundaries))
    )


def first_activity_split(
    events: DataFrame, shares: SplitRatios = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Split the users of a cleaned log by first event time, so that testing uses later cohorts."""
    return ordered_split(_first_activity(events), _cohort_order(), shares)


def split_by_cohort(
    users: DataFrame, events: DataFrame, shares: SplitRatios = DEFAULT_SPLIT_RATIOS
) -> DataFrame:
    """Add a ``split`` column based on each user's first event time in a cleaned log."""
    first_activity_df = users.select(USER_COL).join(
        _first_activity(events), USER_COL, "left"
    )
    splits_df = ordered_split(first_activity_df, _cohort_order(), shares).select(
        USER_COL, "split"
    )
    return materialize(users.join(splits_df, USER_COL))


def split_overlap(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """For each pair of splits, count the distinct users in each and the users in both."""
    pairs = list(combinations(SPLITS, 2))
    counts_df = (
        df.groupBy(*group_cols, USER_COL)
        .agg(*[bool_or(col("split") == split).alias(split) for split in SPLITS])
        .groupBy(*group_cols)
        .agg(
            *[count_if(split).alias(f"in_{split}") for split in SPLITS],
            *[count_if(col(a) & col(b)).alias(f"in_{a}_{b}") for a, b in pairs],
        )
    )
    pair_rows = explode_records(
        {
            "split_a": lit(a),
            "split_b": lit(b),
            "users_a": col(f"in_{a}"),
            "users_b": col(f"in_{b}"),
            "shared_users": col(f"in_{a}_{b}"),
        }
        for a, b in pairs
    )
    return counts_df.select(*group_cols, pair_rows)


def _first_activity(events: DataFrame) -> DataFrame:
    return events.groupBy(USER_COL).agg(F.min("ts").alias("first_ts"))


def _cohort_order() -> list[Column | str]:
    return [asc_nulls_last("first_ts"), USER_COL]


def _split(sort_key: Column, train_end, validation_end) -> Column:
    return (
        when(sort_key <= lit(train_end), TRAIN)
        .when(sort_key <= lit(validation_end), VALIDATION)
        .otherwise(TEST)
    )
