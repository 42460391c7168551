"""Jobs that monitor stored models and recommend when to retrain them."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, to_date

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.package import ModelPackage, PackageError
from lapsewatch.operators.drift import DRIFT_RATIO_THRESHOLD, ks_drift, mean_shift_drift
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule
from lapsewatch.operators.performance import daily_performance, performance_drift
from lapsewatch.operators.sanitizing import get_known_outcomes, deduplicate_users
from lapsewatch.operators.sketches import build_distribution_profile, ks_distance_approx
from lapsewatch.plans.events import process_event_log
from lapsewatch.plans.reporting import publish_report, collect_report_rows
from lapsewatch.schema import FEATURES, LABEL_COL, METRICS, USER_COL
from lapsewatch.session import create_small_df
from lapsewatch.sources.tables import ManifestTable

DRIFT_TESTS = {"ks": ks_drift, "mean_shift": mean_shift_drift}

_RECOMMENDATION_SCHEMA = (
    "model_name string, labelled_users bigint, dropped_metrics string, degraded boolean, "
    "total_features int, drifted_features string, drift_count int, drift_ratio double, "
    "data_drift boolean, retrain boolean"
)
_FINDINGS_SCHEMA = (
    "model_name string, feature string, baseline_count bigint, fresh_count bigint, ks_stat double, "
    "p_value double, drift boolean, drift_ratio double, degraded boolean, retrain boolean"
)


@dataclass(frozen=True)
class RetrainingRecommendation:
    """Retraining decision for one package, with the supporting per-metric and per-feature results."""

    package: ModelPackage
    metrics: dict[str, dict]
    features: dict[str, dict]
    drift_threshold: float

    @property
    def labelled_users(self) -> int:
        return self.metrics["f1"]["labelled_users"]

    @property
    def dropped_metrics(self) -> list[str]:
        return [name for name, result in self.metrics.items() if result["significant"]]

    @property
    def drifted_features(self) -> list[str]:
        return [name for name, result in self.features.items() if result["drift"]]

    @property
    def drift_ratio(self) -> float:
        return len(self.drifted_features) / max(len(self.features), 1)

    @property
    def degraded(self) -> bool:
        return bool(self.dropped_metrics)

    @property
    def data_drift(self) -> bool:
        return self.drift_ratio > self.drift_threshold

    @property
    def retrain(self) -> bool:
        return self.degraded or self.data_drift

    def summary(self) -> dict:
        """Return the recommendation as a flat record."""
        return {
            "model_name": self.package.name,
            "labelled_users": self.labelled_users,
            "dropped_metrics": ",".join(self.dropped_metrics),
            "degraded": self.degraded,
            "total_features": len(self.features),
            "drifted_features": ",".join(self.drifted_features),
            "drift_count": len(self.drifted_features),
            "drift_ratio": self.drift_ratio,
            "data_drift": self.data_drift,
            "retrain": self.retrain,
        }


def recommend_retraining(
    packages: Sequence[ModelPackage],
    users: DataFrame,
    labelled_users: DataFrame,
    baseline: DataFrame | None,
    output: str,
    drift_threshold: float = DRIFT_RATIO_THRESHOLD,
    drift_test: str = "ks",
) -> list[RetrainingRecommendation]:
    """Check each package for performance drift on labelled users and feature drift on all users.

    If ``baseline`` is None, each package's own baseline is used. If the package has none either,
    the recommendation is based on performance alone. Publishes results to ``monitoring_report``.
    """
    spark = users.sparkSession

    def detect_feature_drift(
        reference: DataFrame | None, features: Sequence[str]
    ) -> dict[str, dict]:
        if reference is None:
            return {}
        results = collect_report_rows(
            DRIFT_TESTS[drift_test](reference.drop(LABEL_COL), users, features)
        )
        return {result.pop("feature"): result for result in results}

    def detect_drift_per_package() -> list[dict[str, dict]]:
        if baseline is not None:
            used_features = [name for package in packages for name in package.features]
            return [detect_feature_drift(baseline, used_features)] * len(packages)
        tasks = [
            partial(detect_feature_drift, pkg.baseline, pkg.features)
            for pkg in packages
        ]
        return run_concurrently(spark, tasks)

    drift_results, performance_rows = run_concurrently(
        spark,
        [
            detect_drift_per_package,
            lambda: collect_report_rows(performance_drift(labelled_users, packages)),
        ],
    )
    metric_results = {
        (row.pop("model_name"), row.pop("metric")): row for row in performance_rows
    }
    recommendations = [
        RetrainingRecommendation(
            package,
            {metric: metric_results[package.name, metric] for metric in METRICS},
            {
                name: feature_results[name]
                for name in package.features
                if name in feature_results
            },
            drift_threshold,
        )
        for package, feature_results in zip(packages, drift_results, strict=True)
    ]
    model_reports = [
        {**rec.summary(), "metrics": rec.metrics, "features": rec.features}
        for rec in recommendations
    ]
    publish_report(spark, f"{output}/monitoring_report", {"models": model_reports})
    return recommendations


def monitor_models(
    packages: Sequence[ModelPackage],
    users: DataFrame,
    outcomes: DataFrame,
    output: str,
    baseline: DataFrame | None = None,
    drift_threshold: float = DRIFT_RATIO_THRESHOLD,
    drift_test: str = "ks",
) -> DataFrame:
    """Recommend whether to retrain each package, based on new users and their observed outcomes."""
    users = deduplicate_users(users)
    labelled_users = users.drop(LABEL_COL).join(get_known_outcomes(outcomes), USER_COL)
    recommendations = recommend_retraining(
        packages, users, labelled_users, baseline, output, drift_threshold, drift_test
    )
    return create_small_df(
        users.sparkSession,
        [rec.summary() for rec in recommendations],
        _RECOMMENDATION_SCHEMA,
    )


def monitor_event_log(
    events: DataFrame,
    packages: Sequence[ModelPackage],
    output: str,
    drift_threshold: float = DRIFT_RATIO_THRESHOLD,
    rule: LabelRule = DEFAULT_LABEL_RULE,
) -> DataFrame:
    """Check packages against their own baselines using only a raw event log.

    Returns one row per package and tested feature, including the package's recommendation.
    """
    if missing_baseline := [
        package.name for package in packages if package.baseline is None
    ]:
        raise PackageError(
            f"These packages hold no baseline: {', '.join(missing_baseline)}"
        )
    users = process_event_log(events, output, rule)
    rows = [
        {**rec.summary(), "feature": feature, **result}
        for rec in recommend_retraining(
            packages, users, users, None, output, drift_threshold
        )
        for feature, result in rec.features.items()
    ]
    return create_small_df(events.sparkSession, rows, _FINDINGS_SCHEMA)


def check_daily_performance(
    served_predictions: DataFrame,
    outcomes: DataFrame,
    packages: Sequence[ModelPackage],
    output: str,
    days: Sequence[date] = (),
) -> DataFrame:
    """Flag each day on which a model's AUC fell below its baseline.

    Overwrites the rows for ``days`` (by default, all served dates) in the ``daily_performance``
    table, then writes every model with a degraded day to ``retraining_requests``. Returns
    ``daily_performance``.
    """
    spark = served_predictions.sparkSession
    served_date = to_date("served_at")
    if days:
        served_predictions = served_predictions.filter(served_date.isin(*days))
    results = daily_performance(served_predictions, outcomes, packages)
    table = ManifestTable(spark, f"{output}/daily_performance")
    if table.exists():
        checked_days = served_predictions.select(
            served_date.alias("served_date")
        ).distinct()
        results = results.unionByName(
            table.read().join(checked_days, "served_date", "left_anti")
        )
    stored = table.replace(results)

    retraining_requests = (
        stored.filter("degraded")
        .groupBy("model_name")
        .agg(
            count("*").alias("degraded_days"),
            F.max("served_date").alias("last_degraded_date"),
            F.min("roc_auc").alias("worst_roc_auc"),
            current_timestamp().alias("requested_at"),
        )
    )
    ManifestTable(spark, f"{output}/retraining_requests").replace(retraining_requests)
    return stored


def profile_baseline(baseline: DataFrame, output: str) -> DataFrame:
    """Write and return the ``baseline_profile`` table, which takes a few kilobytes per feature."""
    profile = build_distribution_profile(baseline, _get_available_features(baseline))
    return ManifestTable(baseline.sparkSession, f"{output}/baseline_profile").replace(
        profile
    )


def compare_with_profile(
    profile: DataFrame, users: DataFrame, output: str
) -> DataFrame:
    """Estimate each feature's KS distance from a stored profile and write ``profile_drift``."""
    current_profile = build_distribution_profile(
        deduplicate_users(users), _get_available_features(users)
    )
    distances = ks_distance_approx(profile, current_profile)
    return ManifestTable(users.sparkSession, f"{output}/profile_drift").replace(
        distances
    )


def _get_available_features(df: DataFrame) -> list[str]:
    return [name for name in FEATURES if name in df.columns]
