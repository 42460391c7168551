"""Train and compare twelve candidates, each a model family with a class imbalance strategy."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewatch.concurrency import run_concurrently
from lapsewatch.models.families import (
    BOOSTING_FAMILIES,
    FAMILIES,
    LOGISTIC_REGRESSION,
    ModelFamily,
    Setting,
)
from lapsewatch.models.scorers import Scorer
from lapsewatch.models.training_set import VARIANTS, TrainingSet, training_set
from lapsewatch.operators.metrics import CLASS_METRICS, to_scored_table, binary_metrics
from lapsewatch.operators.preparation import ClassCounts, TrainingData
from lapsewatch.operators.reshape import union_all
from lapsewatch.schema import LABEL_COL, TEST, USER_COL, VALIDATION
from lapsewatch.session import materialize, create_small_df

logger = logging.getLogger(__name__)

# A candidate overfits if its train accuracy exceeds its validation accuracy by more than this.
OVERFIT_GAP = 0.15

_VALIDATION_METRICS = ("accuracy", *CLASS_METRICS)
_HELD_OUT_SCHEMA = "variant string, user_id string, split string, churn int, probability double, prediction int"
_LEADERBOARD_SCHEMA = (
    "candidate string, place int, status string, training_samples bigint, training_classes int, "
    "train_accuracy double, val_accuracy double, val_precision double, val_recall double, "
    "val_f1 double, overfit boolean, is_best boolean"
)


@dataclass(frozen=True)
class Candidate:
    """A family and a variant, named like 'random_forest weighted'."""

    family: ModelFamily
    variant: str

    @property
    def name(self) -> str:
        return f"{self.family.name} {self.variant}"

    def fit(self, train: TrainingSet, params: Setting | None = None) -> Scorer:
        """Fit on the variant's training set. Omitted hyperparameters use the family's defaults."""
        return self.fit_together(train, [params or {}])[0]

    def fit_together(
        self, train: TrainingSet, param_sets: Sequence[Setting]
    ) -> list[Scorer]:
        """Like :meth:`fit`, but for several hyperparameter sets that can share a single fit."""
        if train.counts.classes < 2:
            raise ValueError("The train rows do not hold both classes")
        return self.family.fit_together(train, param_sets)


CANDIDATES = tuple(
    Candidate(family, variant) for family in FAMILIES for variant in VARIANTS
)


@dataclass(frozen=True)
class CandidateResult:
    """A candidate's evaluation result: either a model and ``metrics``, or a ``failure`` message."""

    candidate: Candidate
    counts: ClassCounts
    model: Scorer | None
    metrics: dict[str, float]
    failure: str | None = None

    def summary(self) -> dict:
        """Return the result as a flat record. Failed candidates have no metrics."""
        record = {
            "candidate": self.candidate.name,
            "training_samples": self.counts.users,
            "training_classes": self.counts.classes,
        }
        if self.failure:
            return {**record, "status": f"Failed: {self.failure}"}
        accuracy_gap = self.metrics["train_accuracy"] - self.metrics["val_accuracy"]
        return {
            **record,
            "status": "Success",
            **self.metrics,
            "overfit": accuracy_gap > OVERFIT_GAP,
        }


@dataclass(frozen=True)
class Leaderboard:
    """The results of all compared candidates, in input order."""

    standings: Sequence[CandidateResult]

    @property
    def best(self) -> CandidateResult | None:
        """The successful result with the highest validation F1. Ties are broken by input order."""
        successful_results = [
            result for result in self.standings if result.failure is None
        ]
        return max(
            successful_results,
            key=lambda result: result.metrics["val_f1"],
            default=None,
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the leaderboard as a DataFrame with one row per candidate."""
        rows = [
            {**result.summary(), "place": position, "is_best": result is self.best}
            for position, result in enumerate(self.standings, start=1)
        ]
        return create_small_df(spark, rows, _LEADERBOARD_SCHEMA)


def get_candidate(name: str) -> Candidate:
    """Look up a candidate by name."""
    candidates_by_name = {candidate.name: candidate for candidate in CANDIDATES}
    if name not in candidates_by_name:
        raise ValueError(
            f"Unknown candidate {name!r}; choose from: {', '.join(candidates_by_name)}"
        )
    return candidates_by_name[name]


def describe_failure(error: Exception) -> str:
    """Format an exception as a single line, omitting the JVM stack trace."""
    first_line, _, _ = str(error).partition("\n")
    return f"{type(error).__name__}: {first_line}"


def compare_candidates(
    data: TrainingData, candidates: Sequence[Candidate] = CANDIDATES
) -> Leaderboard:
    """Fit the candidates concurrently and compare them on the validation split.

    A candidate's failure is recorded in its result and does not stop the others.
    """
    training_sets = _build_training_sets(
        data, {candidate.variant for candidate in candidates}
    )
    validation = materialize(data.split(VALIDATION))
    # Boosting needs by far the most passes, so submit it first to avoid waiting for a thread.
    queue = sorted(
        candidates, key=lambda candidate: candidate.family not in BOOSTING_FAMILIES
    )
    tasks = [
        partial(_evaluate_candidate, c, training_sets[c.variant], validation)
        for c in queue
    ]
    results = run_concurrently(validation.sparkSession, tasks)
    return Leaderboard([results[queue.index(candidate)] for candidate in candidates])


def score_held_out(
    data: TrainingData, family: ModelFamily, variants: Sequence[str] = VARIANTS
) -> DataFrame:
    """Fit a model family for each variant and score the validation and test splits.

    Returns an empty DataFrame if the training split does not contain both classes.
    """
    held_out_df = data.split(VALIDATION, TEST)
    scored_dfs = [
        model.score(held_out_df).select(
            lit(variant).alias("variant"),
            USER_COL,
            "split",
            LABEL_COL,
            "probability",
            "prediction",
        )
        for variant, _, model in _fit_variants(data, family, variants)
    ]
    return (
        union_all(scored_dfs)
        if scored_dfs
        else create_small_df(held_out_df.sparkSession, [], _HELD_OUT_SCHEMA)
    )


def fit_logistic_coefficients(data: TrainingData) -> DataFrame:
    """Fit a logistic regression for each variant and return its coefficients, one row per term."""
    rows = [
        (variant, term, coefficient, train.counts.users)
        for variant, train, model in _fit_variants(data, LOGISTIC_REGRESSION, VARIANTS)
        for term, coefficient in zip(
            [*model.features, "intercept"],
            [*model.coefficients, model.intercept],
            strict=True,
        )
    ]
    schema = "variant string, term string, coefficient double, training_samples bigint"
    return create_small_df(data.rows.sparkSession, rows, schema)


def _build_training_sets(
    data: TrainingData, variants: Iterable[str]
) -> dict[str, TrainingSet]:
    tasks = {variant: partial(training_set, data, variant) for variant in variants}
    return dict(
        zip(
            tasks, run_concurrently(data.rows.sparkSession, tasks.values()), strict=True
        )
    )


def _fit_variants(
    data: TrainingData, family: ModelFamily, variants: Sequence[str]
) -> list[tuple[str, TrainingSet, Scorer]]:
    def fit_variant(variant: str) -> tuple[str, TrainingSet, Scorer]:
        train = training_set(data, variant)
        return variant, train, Candidate(family, variant).fit(train)

    tasks = (
        [partial(fit_variant, variant) for variant in variants]
        if data.trainable
        else []
    )
    return run_concurrently(data.rows.sparkSession, tasks)


def _evaluate_candidate(
    candidate: Candidate, train: TrainingSet, validation: DataFrame
) -> CandidateResult:
    try:
        model = candidate.fit(train)
        train_metrics, validation_metrics = (
            binary_metrics(to_scored_table(model.score(df)), []).first()
            for df in (train.rows, validation)
        )
    except Exception as error:
        logger.warning("Candidate %s failed: %s", candidate.name, error)
        return CandidateResult(
            candidate, train.counts, None, {}, describe_failure(error)
        )
    metrics = {
        "train_accuracy": train_metrics.accuracy,
        **{f"val_{name}": validation_metrics[name] for name in _VALIDATION_METRICS},
    }
    return CandidateResult(candidate, train.counts, model, metrics)
