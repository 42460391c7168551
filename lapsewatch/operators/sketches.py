"""Approximate metrics with stated error bounds, computed in one scan by shuffling only sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    when,
    xxhash64,
)

from lapsewatch.functions.event_time import utc_date
from lapsewatch.operators.curves import filter_valid_scores
from lapsewatch.operators.drift import unpivot_non_missing_values
from lapsewatch.operators.reshape import (
    named,
    fill_missing_feature_rows,
    with_feature_names,
)
from lapsewatch.schema import USER_COL

# A distribution is approximated by the midpoint quantiles of this many equal-frequency bins. The
# CDF error is then at most 1 / (2 * _NUM_QUANTILES) + 1 / _SKETCH_ACCURACY, which is 0.00125.
_NUM_QUANTILES = 500
_SKETCH_ACCURACY = 4_000

# 2^15 HyperLogLog registers per distinct count give a standard error below 0.6%.
_REGISTER_BITS = 15


def active_users(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Count daily events and estimate distinct users, sessions and rolling-window users.

    Expects a cleaned log. The window merges daily sketches, so no event is read or counted twice.
    """
    event_date = col("event_date")
    # Hash the id because the sketch ignores empty strings, which are valid user ids.
    user_sketch = hll_sketch_agg(xxhash64(USER_COL), _REGISTER_BITS)
    session_count = hll_sketch_estimate(hll_sketch_agg("session_id", _REGISTER_BITS))
    is_same_day = col("days_later") == 0
    return (
        events.withColumn("event_date", utc_date(col("ts")))
        .filter(event_date.isNotNull())
        .groupBy(event_date)
        .agg(
            count("*").alias("events"),
            user_sketch.alias("sketch"),
            session_count.alias("sessions"),
        )
        .withColumn("users", hll_sketch_estimate("sketch"))
        .withColumn("days_later", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add(event_date, "days_later").alias("event_date"))
        .agg(
            *[
                F.max(when(is_same_day, col(n))).alias(n)
                for n in ("events", "users", "sessions")
            ],
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"users_{window_days}d"),
        )
        .filter(col("events").isNotNull())
    )


def roc_auc_approx(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.0025 as the exact AUC between the two classes' quantiles."""
    is_positive = col("label") == 1
    is_negative = col("label") == 0
    quantiles_df = (
        filter_valid_scores(scored)
        .groupBy(*groups, "label")
        .agg(count("*").alias("rows"), _approx_quantiles("score").alias("quantiles"))
        .withColumn("score", explode("quantiles"))
        .drop("quantiles")
    )
    window = Window.partitionBy(*groups)
    at_or_below, at_or_above = (
        count_if(is_negative).over(window.orderBy(sort_fn("score")))
        for sort_fn in (asc, desc)
    )
    class_counts = {
        name: coalesce(F.max(when(in_class, col("rows"))), lit(0))
        for name, in_class in (("positives", is_positive), ("negatives", is_negative))
    }
    auc = when(class_counts["negatives"] > 0, avg(when(is_positive, col("beaten"))))
    return (
        quantiles_df.withColumn(
            "beaten",
            (at_or_below + _NUM_QUANTILES - at_or_above) / (2 * _NUM_QUANTILES),
        )
        .groupBy(*groups)
        .agg(*named(class_counts), auc.alias("roc_auc"))
    )


def build_distribution_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``value_count`` and a fixed number of ``quantiles`` per feature at any table size."""
    profile_df = (
        unpivot_non_missing_values(df, features)
        .groupBy("feature")
        .agg(
            count("*").alias("value_count"),
            _approx_quantiles("value").alias("quantiles"),
        )
        .transform(with_feature_names, features)
    )
    return fill_missing_feature_rows(profile_df, features).fillna({"value_count": 0})


def ks_distance_approx(
    baseline_profile: DataFrame, current_profile: DataFrame
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance to within 0.0025 for features in both profiles."""
    joined_df = baseline_profile.toDF("feature", "baseline_count", "baseline").join(
        current_profile.toDF("feature", "fresh_count", "fresh"), "feature"
    )
    points = posexplode_outer(concat("baseline", "fresh")).alias("index", "value")
    cdf_step = when(col("index") < _NUM_QUANTILES, 1).when(
        col("index") >= _NUM_QUANTILES, -1
    )
    cdf_diff = (
        F.abs(F.sum(cdf_step).over(Window.partitionBy("feature").orderBy("value")))
        / _NUM_QUANTILES
    )
    keys = ["feature", "baseline_count", "fresh_count"]
    return (
        joined_df.select(*keys, points)
        .withColumn("gap", cdf_diff)
        .groupBy(*keys)
        .agg(F.max("gap").alias("ks_stat"))
    )


def _approx_quantiles(col_name: str) -> Column:
    midpoints = ", ".join(
        f"{(index + 0.5) / _NUM_QUANTILES}D" for index in range(_NUM_QUANTILES)
    )
    return percentile_approx(col_name, expr(f"array({midpoints})"), _SKETCH_ACCURACY)
