"""Tune a candidate's hyperparameters to maximise validation F1. The test split is never used."""

import json
import logging
import random
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, chain, product

from pyspark.sql import DataFrame

from lapsewatch.concurrency import CONCURRENT_JOBS, run_concurrently
from lapsewatch.models.candidates import Candidate, describe_failure
from lapsewatch.models.families import EnsembleFamily, ParamRange, Setting
from lapsewatch.models.package import ModelPackage
from lapsewatch.models.scorers import LinearModel, Scorer
from lapsewatch.models.training_set import (
    TREE_ROWS_PER_TASK,
    repartition_users,
    training_set,
)
from lapsewatch.operators.metrics import (
    CONFUSION_CELLS,
    to_scored_table,
    compute_model_metrics,
)
from lapsewatch.operators.preparation import TrainingData
from lapsewatch.operators.reshape import union_all
from lapsewatch.operators.score_runs import roc_auc_from_runs
from lapsewatch.operators.scoring import score_users
from lapsewatch.schema import LABEL_COL, SEED, VALIDATION
from lapsewatch.session import materialize

logger = logging.getLogger(__name__)

TRIAL_BUDGET = 50
RANGE, GRID, DEFAULT = "range", "grid", "default"

_NO_USERS = dict.fromkeys(CONFUSION_CELLS, 0) | {"f1": 0.0}


@dataclass(frozen=True)
class Trial:
    """One hyperparameter set with its validation counts and ``metrics``, or its ``failure``."""

    number: int
    setting: Setting
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    failure: str | None = None


type _Outcome = tuple[Trial, Scorer | None]


@dataclass(frozen=True)
class SearchResult:
    """The trials of a search. ``best`` and its ``model`` are None if every trial failed."""

    candidate: Candidate
    method: str
    trials: Sequence[Trial] = ()
    best: Trial | None = None
    model: Scorer | None = None

    def summary(self) -> dict:
        """Return the candidate, method, trial count, best hyperparameters as JSON and their F1."""
        return {
            "candidate": self.candidate.name,
            "method": self.method,
            "trials": len(self.trials),
            "params": json.dumps(dict(self.best.setting) if self.best else {}),
            "val_f1": self.best.metrics["f1"] if self.best else None,
        }

    def trial_records(self) -> list[dict]:
        """Return a flat record per trial: number, hyperparameters, validation counts, metrics."""
        return [
            {
                "trial": trial.number,
                **trial.setting,
                **trial.metrics,
                "val_f1": trial.metrics.get("f1"),
                "val_auc": trial.metrics.get("roc_auc"),
                "is_best": trial is self.best,
            }
            for trial in self.trials
        ]


def expand_grid(
    grid: Mapping[str, Sequence], budget: int, seed: int = SEED
) -> list[Setting]:
    """Return all combinations (first key varies slowest), or a seeded sample if over ``budget``."""
    param_sets = [
        dict(zip(grid, values, strict=True)) for values in product(*grid.values())
    ]
    if len(param_sets) <= budget:
        return param_sets
    sampled_indices = sorted(random.Random(seed).sample(range(len(param_sets)), budget))
    return [param_sets[index] for index in sampled_indices]


class Tuner:
    """Tunes one candidate's hyperparameters using that candidate's training rows and weights.

    Fits are distributed and run concurrently on the same materialized data. Trials share a fit
    where the model family supports it.
    """

    def __init__(
        self, data: TrainingData, candidate: Candidate, budget: int = TRIAL_BUDGET
    ):
        if budget < 1:
            raise ValueError("The trial budget must be at least 1")
        self._candidate, self._budget = candidate, budget
        validation_df = data.split(VALIDATION)
        if isinstance(candidate.family, EnsembleFamily):
            validation_df = repartition_users(
                validation_df, data.counts[VALIDATION].users, TREE_ROWS_PER_TASK
            )
        self._validation = materialize(validation_df)
        self._train = training_set(data, candidate.variant)

    def tune(self, use_ranges: bool = True) -> SearchResult:
        """Try range search, grid search, then the defaults; stop once one yields a model."""
        family = self._candidate.family
        if use_ranges and family.ranges and (result := self.search_ranges()).best:
            return result
        if family.grid and (result := self.search_grid()).best:
            return result
        return self._search(DEFAULT, [family.defaults])

    def search_grid(self, grid: Mapping[str, Sequence] | None = None) -> SearchResult:
        """Run a grid search over ``grid``, which defaults to the model family's grid."""
        param_sets = expand_grid(grid or self._candidate.family.grid, self._budget)
        return self._search(GRID, param_sets)

    def search_ranges(
        self, ranges: Mapping[str, ParamRange] | None = None
    ) -> SearchResult:
        """Spread the trial budget over ``ranges``, which default to the model family's ranges."""
        family = self._candidate.family
        return self._search(
            RANGE, family.spread_over(ranges or family.ranges, self._budget)
        )

    def _search(self, method: str, param_sets: Sequence[Setting]) -> SearchResult:
        """Run the trials in batches of concurrent fits, keeping only the best model so far."""
        trials_by_fit = defaultdict(list)
        for number, params in enumerate(param_sets):
            trials_by_fit[self._candidate.family.shared_part(params)].append(
                Trial(number, params)
            )
        spark = self._validation.sparkSession
        trials = []
        best_outcomes = []
        # The last batch may underutilise the cluster, so schedule the shortest fits last.
        trial_groups = sorted(trials_by_fit.values(), key=_max_trees, reverse=True)
        for batch in batched(trial_groups, CONCURRENT_JOBS):
            fit_jobs = [partial(self._fit, group) for group in batch]
            outcomes, scores = zip(*run_concurrently(spark, fit_jobs), strict=True)
            evaluated = _with_metrics(chain(*outcomes), union_all(scores))
            trials += [trial for trial, _ in evaluated]
            successes = [
                *best_outcomes,
                *[(trial, model) for trial, model in evaluated if model],
            ]
            best_outcomes = sorted(
                successes, key=lambda s: (-s[0].metrics["f1"], s[0].number)
            )[:1]
        trials.sort(key=lambda trial: trial.number)
        return SearchResult(self._candidate, method, trials, *chain(*best_outcomes))

    def _fit(self, trials: list[Trial]) -> tuple[list[_Outcome], DataFrame]:
        """Train trials that share a fit; return (trial, model) pairs and validation scores."""
        try:
            models = self._candidate.fit_together(
                self._train, [trial.setting for trial in trials]
            )
        except Exception as error:
            logger.warning("A fit of %s failed: %s", self._candidate.name, error)
            trials = [
                replace(trial, failure=describe_failure(error)) for trial in trials
            ]
            models = [None] * len(trials)
        outcomes = list(zip(trials, models, strict=True))
        packages = [
            ModelPackage(str(trial.number), model) for trial, model in outcomes if model
        ]
        scores = score_users(self._validation, packages, keep=[LABEL_COL])
        # Scores are read only once, and linear scores are cheaper to compute than to materialize.
        all_linear = all(isinstance(model, LinearModel) for model in models)
        return outcomes, scores if all_linear else materialize(scores)


def _max_trees(trials: Iterable[Trial]) -> int:
    return max(trial.setting.get("trees", 0) for trial in trials)


def _with_metrics(outcomes: Iterable[_Outcome], scores: DataFrame) -> list[_Outcome]:
    """Attach validation metrics to each trial, computed for all models in a single aggregation."""
    metrics_df = compute_model_metrics(
        to_scored_table(scores), ["model_name"], rank=roc_auc_from_runs
    )
    rows = [row.asDict() for row in metrics_df.collect()]
    metrics_by_trial = {int(row.pop("model_name")): row for row in rows}
    return [
        (
            replace(
                trial,
                metrics=metrics_by_trial.get(trial.number, _NO_USERS) if model else {},
            ),
            model,
        )
        for trial, model in outcomes
    ]
