"""Jobs that retrain the models flagged by monitoring."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.candidates import get_candidate
from lapsewatch.models.package import ModelPackage, save_package
from lapsewatch.models.scorers import BlendedModel
from lapsewatch.models.tracking import RunTracker
from lapsewatch.models.tuning import TRIAL_BUDGET, Tuner
from lapsewatch.operators.drift import DRIFT_RATIO_THRESHOLD
from lapsewatch.operators.features import FeatureView, labelled_features
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule
from lapsewatch.operators.preparation import TrainingData, prepare_training_data
from lapsewatch.plans.ensemble import fit_ensemble
from lapsewatch.plans.events import process_event_log
from lapsewatch.plans.monitoring import RetrainingRecommendation, recommend_retraining
from lapsewatch.plans.training import evaluate_model, package_model
from lapsewatch.schema import TRAIN, VALIDATION
from lapsewatch.session import create_small_df

logger = logging.getLogger(__name__)

DECISION_SCHEMA = (
    "model_name string, validation_users bigint, old_f1 double, degraded boolean, "
    "drift_ratio double, retrained boolean, new_f1 double, new_package string"
)
# Fallback for packages that do not specify a candidate, such as imported logistic models.
_DEFAULT_CANDIDATE = "logistic_regression weighted"


@dataclass(frozen=True)
class RetrainingResult:
    """The retraining recommendation for one package and the retrained package, if any."""

    advice: RetrainingRecommendation
    successor: ModelPackage | None

    @property
    def old_f1(self) -> float:
        return self.advice.metrics["f1"]["current_value"] or 0.0

    @property
    def new_f1(self) -> float | None:
        return self.successor and self.successor.performance.get("f1", 0.0)

    @property
    def no_worse(self) -> bool:
        """True if a retrained model exists and matches or exceeds the old F1 on the same users."""
        return self.successor is not None and self.new_f1 >= self.old_f1

    def decision(self, stage: str | None) -> dict:
        """Return a flat decision record. ``stage`` is the new package's stage, or None if unsaved."""
        return {
            "model_name": self.advice.package.name,
            "validation_users": self.advice.labelled_users,
            "old_f1": self.old_f1,
            "degraded": self.advice.degraded,
            "drift_ratio": self.advice.drift_ratio,
            "retrained": self.advice.retrain,
            "new_f1": self.new_f1,
            "new_package": stage and self.successor.package_name(stage),
        }


def retrain_on_drift(
    events: DataFrame,
    packages: Sequence[ModelPackage],
    output: str,
    baseline: DataFrame | None = None,
    drift_threshold: float = DRIFT_RATIO_THRESHOLD,
    trials: int = TRIAL_BUDGET,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    view: FeatureView = labelled_features,
) -> DataFrame:
    """Rebuild features from a raw event log, then tune and repackage models flagged for retraining.

    Only models that output probabilities are considered. Retrained models are saved in
    ``<output>/packages`` under a timestamped name; the input packages are not modified. Returns
    one decision row per model. If ``baseline`` is omitted, data drift is measured against each
    package's own baseline.
    """
    spark = events.sparkSession
    data = prepare_training_data(process_event_log(events, output, rule, view))
    monitored_packages = [
        package for package in packages if package.model.gives_probabilities
    ]
    decisions = []
    for result in review_packages(
        data, monitored_packages, output, drift_threshold, trials, baseline
    ):
        stage = None
        if new_package := result.successor:
            stage = f"retrained_{new_package.trained_at:%Y%m%d_%H%M%S}"
            save_package(spark, new_package, f"{output}/packages", stage)
        decisions.append(result.decision(stage))
    return create_small_df(spark, decisions, DECISION_SCHEMA)


def review_packages(
    data: TrainingData,
    packages: Sequence[ModelPackage],
    output: str,
    drift_threshold: float,
    trials: int,
    baseline: DataFrame | None = None,
) -> list[RetrainingResult]:
    """Evaluate the packages on the validation split and retrain the flagged ones concurrently."""
    spark = data.rows.sparkSession
    validation_df = data.split(VALIDATION)
    recommendations = recommend_retraining(
        packages, validation_df, validation_df, baseline, output, drift_threshold
    )

    def retrain_if_needed(
        rec: RetrainingRecommendation, tracker: RunTracker
    ) -> RetrainingResult:
        new_package = (
            _retrain(rec.package, data, trials, tracker) if rec.retrain else None
        )
        return RetrainingResult(rec, new_package)

    with RunTracker(spark, f"{output}/run_log") as tracker:
        return run_concurrently(
            spark, [partial(retrain_if_needed, rec, tracker) for rec in recommendations]
        )


def _retrain(
    package: ModelPackage, data: TrainingData, trials: int, tracker: RunTracker
) -> ModelPackage | None:
    """Retrain the package's model using its original training configuration and features."""
    if not data.trainable:
        logger.warning(
            "%s needs retraining, but the train users lack a class", package.name
        )
        return None
    baseline = data.split(TRAIN)
    data = data.for_features(package.features)
    if isinstance(package.model, BlendedModel):
        model = fit_ensemble(data)
        metrics = evaluate_model(model, data.split(VALIDATION))
        return package_model(package.name, model, None, metrics, baseline)
    candidate = get_candidate(package.candidate or _DEFAULT_CANDIDATE)
    search = Tuner(data, candidate, trials).tune()
    tracker.log_search(search, package.name)
    if search.best is None:
        raise RuntimeError(
            f"Retraining {package.name} failed: {search.trials[0].failure}"
        )
    return package_model(
        package.name, search.model, candidate, search.best.metrics, baseline
    )
