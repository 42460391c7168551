"""Data drift detection: compare feature distributions against a baseline population."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from lapsewatch.functions.event_time import week_start_date, week_number
from lapsewatch.functions.kolmogorov import asymptotic_p_value
from lapsewatch.functions.numeric import null_as_false, is_finite
from lapsewatch.operators.cleaning import filter_timestamped_events
from lapsewatch.operators.features import user_features
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.reshape import (
    collect_comma_separated,
    explode_records,
    unpivot_features_by_index,
    fill_missing_feature_rows,
    with_feature_names,
)
from lapsewatch.schema import FEATURES, USER_COL

# A feature has drifted if its p-value is below SIGNIFICANCE_LEVEL, or if its mean has shifted by
# more than MEAN_SHIFT_THRESHOLD baseline standard deviations. A table has drifted if the fraction
# of drifted features exceeds DRIFT_RATIO_THRESHOLD.
SIGNIFICANCE_LEVEL = 0.05
MEAN_SHIFT_THRESHOLD = 2.0
DRIFT_RATIO_THRESHOLD = 0.20


def get_common_features(
    baseline: DataFrame, fresh: DataFrame, features: Iterable[str]
) -> list[str]:
    """Return the requested features that exist in both DataFrames, without duplicates."""
    common_cols = set(baseline.columns) & set(fresh.columns)
    return [name for name in dict.fromkeys(features) if name in common_cols]


def unpivot_non_missing_values(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence = ()
) -> DataFrame:
    """Unpivot features by index and drop nulls and NaNs. Infinities are kept as extreme values."""
    return unpivot_features_by_index(df, features, keep_cols).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def ks_drift(
    baseline: DataFrame, fresh: DataFrame, features: Iterable[str] = FEATURES
) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each common feature, with the exact statistic."""
    common_features = get_common_features(baseline, fresh, features)

    def unpivot_sample(df: DataFrame, is_fresh: int) -> DataFrame:
        indicator_cols = [
            lit(1 - is_fresh).alias("baseline"),
            lit(is_fresh).alias("fresh"),
        ]
        return unpivot_non_missing_values(df, common_features, indicator_cols)

    values_df = unpivot_sample(baseline, 0).union(unpivot_sample(fresh, 1))
    ks_df = with_feature_names(
        _compute_ks_statistics(values_df, ["feature"]), common_features
    )
    default_counts = {"baseline_count": 0, "fresh_count": 0}
    return _with_drift_flag(
        fill_missing_feature_rows(ks_df, common_features).fillna(default_counts)
    )


def compute_feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the ``mean`` and sample ``std`` of each feature's finite values.

    A constant feature has a ``std`` of exactly 0.
    """
    is_constant = (F.min("value") == F.max("value")) & (count("*") > 1)
    std = when(is_constant, 0.0).otherwise(stddev_samp("value"))
    return (
        unpivot_features_by_index(df, features)
        .filter(is_finite("value"))
        .groupBy("feature")
        .agg(avg("value").alias("mean"), std.alias("std"))
        .transform(with_feature_names, features)
    )


def with_mean_shift(
    means_df: DataFrame, mean_col: str, baseline_moments: DataFrame
) -> DataFrame:
    """Add a ``drift`` flag and ``drift_score``, the mean shift in baseline standard deviations.

    If the baseline standard deviation is 0, the score is the absolute difference of the means.
    """
    baseline = baseline_moments.withColumnsRenamed(
        {"mean": "baseline_mean", "std": "baseline_std"}
    )
    std = col("baseline_std")
    score = F.abs(col(mean_col) - col("baseline_mean")) / when(std == 0, 1.0).otherwise(
        std
    )
    return means_df.join(baseline, "feature", "left").withColumns(
        {"drift_score": score, "drift": null_as_false(score > MEAN_SHIFT_THRESHOLD)}
    )


def mean_shift_drift(
    baseline: DataFrame, fresh: DataFrame, features: Iterable[str] = FEATURES
) -> DataFrame:
    """Flag common features with a large mean shift. Coarser than the KS test, but avoids a sort."""
    common_features = get_common_features(baseline, fresh, features)
    means_df = compute_feature_moments(fresh, common_features).select(
        "feature", col("mean").alias("fresh_mean")
    )
    shifts_df = with_mean_shift(
        fill_missing_feature_rows(means_df, common_features),
        "fresh_mean",
        compute_feature_moments(baseline, common_features),
    )
    return shifts_df.select(
        "feature", "baseline_mean", "baseline_std", "fresh_mean", "drift_score", "drift"
    )


def drift_summary(
    drift_df: DataFrame,
    group_cols: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    ratio_threshold: float = DRIFT_RATIO_THRESHOLD,
) -> DataFrame:
    """Aggregate per-feature ``drift`` flags. Drifted features are listed in ``features`` order."""
    position = array_position(lit(list(features)), col("feature"))
    ratio = col("drift_count") / greatest("total_features", lit(1))
    return (
        drift_df.groupBy(*group_cols)
        .agg(
            count("*").cast("int").alias("total_features"),
            collect_comma_separated("feature", col("drift"), position).alias(
                "drifted_features"
            ),
            count_if("drift").cast("int").alias("drift_count"),
        )
        .withColumns({"drift_ratio": ratio, "significant": ratio > ratio_threshold})
    )


def weekly_drift_summary(events: DataFrame) -> DataFrame:
    """Summarize the drift of each calendar week's user features against the previous week's."""
    week = col("week")
    events_with_week = filter_timestamped_events(events).withColumn(
        "week", week_number(col("ts"))
    )
    sample_assignments = explode_records(
        [
            {"tested_week": week, "baseline": lit(0), "fresh": lit(1)},
            {"tested_week": week + 1, "baseline": lit(1), "fresh": lit(0)},
        ]
    )
    weekly_df = user_features(events_with_week, [USER_COL, "week"]).select(
        "*", sample_assignments
    )
    values_df = unpivot_features_by_index(
        weekly_df, FEATURES, keep=["tested_week", "baseline", "fresh"]
    )
    ks_df = with_feature_names(
        _compute_ks_statistics(values_df, ["tested_week", "feature"]), FEATURES
    )
    drift_df = _with_drift_flag(ks_df).select(
        week_start_date(col("tested_week")).alias("week_start"),
        col("fresh_count").alias("users"),
        col("baseline_count").alias("previous_users"),
        "feature",
        "drift",
    )
    comparable_df = drift_df.filter("users > 0 AND previous_users > 0")
    return drift_summary(comparable_df, ["week_start", "users", "previous_users"]).drop(
        "total_features"
    )


def _compute_ks_statistics(
    values_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the maximum distance between the ``baseline`` and ``fresh`` empirical CDFs."""
    counts_df = values_df.groupBy(*group_cols, "value").agg(
        F.sum("baseline").alias("baseline"), F.sum("fresh").alias("fresh")
    )
    cdfs = [
        try_divide(f"running_{sample}", f"total_{sample}")
        for sample in ("baseline", "fresh")
    ]
    return (
        with_running_totals(counts_df, group_cols, col("value"), ["baseline", "fresh"])
        .groupBy(*group_cols)
        .agg(
            F.max("total_baseline").alias("baseline_count"),
            F.max("total_fresh").alias("fresh_count"),
            F.max(F.abs(cdfs[0] - cdfs[1])).alias("ks_stat"),
        )
    )


def _with_drift_flag(ks_df: DataFrame) -> DataFrame:
    p_value = asymptotic_p_value(
        col("ks_stat"), col("baseline_count"), col("fresh_count")
    )
    return ks_df.withColumn("p_value", p_value).withColumn(
        "drift", null_as_false(col("p_value") < SIGNIFICANCE_LEVEL)
    )
