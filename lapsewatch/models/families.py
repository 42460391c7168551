"""Fit functions and hyperparameter search spaces for the six model families."""

import inspect
import math
import random
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel, classification
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, floor, lit, pmod

from lapsewatch.models.logistic import fit_logistic_regressions
from lapsewatch.models.scorers import VECTOR_COLUMN, LinearModel, MllibModel, Scorer
from lapsewatch.models.training_set import (
    TrainingSet,
    assemble_vectors,
    repeat_rows,
    repartition_users,
)
from lapsewatch.operators.ordering import random_sort_key
from lapsewatch.operators.preparation import value_by_class
from lapsewatch.operators.scaling import ScalerStats
from lapsewatch.schema import SEED, USER_COL
from lapsewatch.session import materialize

type Setting = Mapping[str, int | float | str]

# The neural network needs far more compute per row than other families, so use smaller partitions.
_NETWORK_ROWS_PER_TASK = 250


@dataclass(frozen=True)
class ParamRange:
    """A hyperparameter range from ``low`` to ``high``.

    Values are integers if the scale is linear and both bounds are integers, otherwise floats.
    """

    low: float
    high: float
    logarithmic: bool = False

    def at(self, quantile: float) -> int | float:
        """Return the value at the given quantile, which must be in [0, 1)."""
        if self.logarithmic:
            return self.low * (self.high / self.low) ** quantile
        if isinstance(self.low, int) and isinstance(self.high, int):
            return self.low + math.floor(quantile * (self.high - self.low + 1))
        return self.low + quantile * (self.high - self.low)


@dataclass(frozen=True)
class ModelFamily:
    """A fit function, which takes hyperparameters as keyword arguments, and its search spaces."""

    name: str
    fit: Callable[..., Scorer]
    grid: Mapping[str, Sequence] = field(default_factory=dict)
    ranges: Mapping[str, ParamRange] = field(default_factory=dict)

    @property
    def defaults(self) -> Setting:
        """The default hyperparameters, taken from the fit function's signature."""
        _, *parameters = inspect.signature(self.fit).parameters.values()
        return {parameter.name: parameter.default for parameter in parameters}

    def spread_over(
        self, ranges: Mapping[str, ParamRange], num_samples: int
    ) -> list[Setting]:
        """Sample ``num_samples`` hyperparameter sets that cover the ranges evenly."""
        return sample_latin_hypercube(ranges, num_samples)

    def shared_part(self, params: Setting) -> Hashable:
        """Return a key for grouping hyperparameter sets into one :meth:`fit_together` call."""
        return tuple(params.items())

    def fit_together(
        self, train: TrainingSet, param_sets: Sequence[Setting]
    ) -> list[Scorer]:
        """Return one model per hyperparameter set, at roughly the cost of a single fit."""
        return [self.fit(train, **param_sets[0])] * len(param_sets)


class LogisticFamily(ModelFamily):
    """Logistic regression, where all hyperparameter sets share the same passes over the data."""

    def shared_part(self, params: Setting) -> Hashable:
        return ()

    def fit_together(
        self, train: TrainingSet, param_sets: Sequence[Setting]
    ) -> list[Scorer]:
        resolved_params = [
            tuple({**self.defaults, **params}.values()) for params in param_sets
        ]
        return fit_logistic_regressions(train, resolved_params)


@dataclass(frozen=True)
class EnsembleFamily(ModelFamily):
    """Tree ensembles, where hyperparameter sets that differ only in ``trees`` share one fit.

    The largest ensemble is fitted, then truncated to produce the smaller ones.
    """

    sizes_per_fit: int = 1

    def spread_over(
        self, ranges: Mapping[str, ParamRange], num_samples: int
    ) -> list[Setting]:
        """Sample a tree count per trial, sharing other hyperparameters between similar counts."""
        if "trees" not in ranges:
            return sample_latin_hypercube(ranges, num_samples)
        sizes = sorted(
            params["trees"] for params in sample_latin_hypercube(ranges, num_samples)
        )
        base_params = sample_latin_hypercube(
            ranges, math.ceil(num_samples / self.sizes_per_fit)
        )
        return [
            {**base_params[i * len(base_params) // num_samples], "trees": size}
            for i, size in enumerate(sizes)
        ]

    def shared_part(self, params: Setting) -> Hashable:
        return tuple(item for item in params.items() if item[0] != "trees")

    def fit_together(
        self, train: TrainingSet, param_sets: Sequence[Setting]
    ) -> list[Scorer]:
        sizes = [params.get("trees", self.defaults["trees"]) for params in param_sets]
        largest_model = self.fit(train, **{**param_sets[0], "trees": max(sizes)})
        return [
            largest_model if size == max(sizes) else largest_model.first_trees(size)
            for size in sizes
        ]


def sample_latin_hypercube(
    ranges: Mapping[str, ParamRange], num_samples: int, seed: int = SEED
) -> list[Setting]:
    """Draw a seeded Latin hypercube: one value from each of ``num_samples`` strata per range."""
    rng = random.Random(seed)
    param_sets = [{} for _ in range(num_samples)]
    for name, param_range in ranges.items():
        for params, stratum in zip(
            param_sets, rng.sample(range(num_samples), num_samples), strict=True
        ):
            params[name] = param_range.at((stratum + rng.random()) / num_samples)
    return param_sets


def fit_random_forest(
    train: TrainingSet, trees=50, max_depth=10, min_leaf=1, max_features="sqrt"
) -> MllibModel:
    """Fit a random forest on bootstrap samples."""
    forest = classification.RandomForestClassifier(
        numTrees=trees,
        featureSubsetStrategy=max_features,
        cacheNodeIds=True,
        **_tree_params(max_depth, min_leaf),
    ).fit(train.vectors)
    _drop_summary(forest)
    return MllibModel(train.features, PipelineModel([forest]), "random_forest")


def fit_decision_tree(
    train: TrainingSet, max_depth=8, min_leaf=1, criterion="gini"
) -> MllibModel:
    """Fit a single decision tree."""
    tree = classification.DecisionTreeClassifier(
        impurity=criterion, **_tree_params(max_depth, min_leaf)
    )
    return MllibModel(
        train.features, PipelineModel([tree.fit(train.vectors)]), "decision_tree"
    )


def fit_logistic_regression(
    train: TrainingSet, c=1.0, max_iterations=200
) -> LinearModel:
    """Fit a logistic regression that minimises ``c * weighted_log_loss + ||coef||^2 / 2``."""
    return fit_logistic_regressions(train, [(c, max_iterations)])[0]


def fit_gradient_boosting(
    train: TrainingSet,
    trees=50,
    max_depth=5,
    learning_rate=0.1,
    min_leaf=1,
    row_share=1.0,
    feature_share=1.0,
) -> MllibModel:
    """Fit gradient-boosted trees with logistic loss. Runs one Spark job per level of each tree.

    MLlib's early stopping is not used because it stops at the first tree that brings no
    improvement, which on these features is often the second.
    """
    gbt = classification.GBTClassifier(
        maxIter=trees,
        stepSize=learning_rate,
        subsamplingRate=row_share,
        featureSubsetStrategy=str(float(feature_share)),
        **_tree_params(max_depth, min_leaf),
    )
    pipeline_model = PipelineModel([gbt.fit(train.vectors)])
    return MllibModel(train.features, pipeline_model, "gradient_boosting")


def fit_scaled_boosting(
    train: TrainingSet,
    trees=50,
    max_depth=6,
    learning_rate=0.1,
    min_leaf=1,
    row_share=1.0,
    feature_share=1.0,
) -> MllibModel:
    """Fit deeper boosted trees, weighting active users by 1 and churned by ``positive_scale``."""
    weighted_df = train.rows.withColumn(
        "weight", value_by_class(1.0, train.counts.positive_scale)
    )
    params = (trees, max_depth, learning_rate, min_leaf, row_share, feature_share)
    model = fit_gradient_boosting(replace(train, rows=weighted_df), *params)
    return replace(model, model_type="scaled_boosting")


def fit_neural_classifier(
    train: TrainingSet, hidden_layers=(64, 32, 16), max_iterations=40
) -> MllibModel:
    """Fit a multilayer perceptron on features standardised with its own training set statistics.

    MLlib's MLP does not support sample weights, so rows are oversampled in proportion to their
    weight, using seeded stochastic rounding for fractional repeats. The row count at most doubles.
    """
    scaler_stats = ScalerStats.fit(train.rows, train.features)
    uniform_draw = (
        pmod(random_sort_key(SEED, lit("repeat"), USER_COL), lit(2**30)) / 2**30
    )
    repeat_count = floor(col("weight") / min(train.counts.weights) + uniform_draw)
    oversampled_df = repeat_rows(
        repartition_users(train.rows, train.counts.users, _NETWORK_ROWS_PER_TASK),
        repeat_count,
    )
    mlp = classification.MultilayerPerceptronClassifier(
        featuresCol=VECTOR_COLUMN,
        layers=[len(train.features), *hidden_layers, 2],
        maxIter=max_iterations,
        seed=SEED,
    ).fit(materialize(assemble_vectors(oversampled_df, train.features, scaler_stats)))
    return MllibModel(
        train.features, PipelineModel([mlp]), "neural_classifier", scaler_stats
    )


def _drop_summary(forest: classification.RandomForestClassificationModel) -> None:
    """Remove the training summary so that the Spark session is not serialised into scoring tasks.

    A session cannot be serialised once it has observed metrics, which happens during log ingestion.
    """
    forest._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())


def _tree_params(max_depth: int, min_leaf: int) -> dict:
    return {
        "featuresCol": VECTOR_COLUMN,
        "weightCol": "weight",
        "maxDepth": max_depth,
        "minInstancesPerNode": min_leaf,
        "seed": SEED,
    }


# Hyperparameter search spaces. A depth of 30, MLlib's maximum, represents unlimited depth.
_BOOSTING_GRID = {
    "trees": (50, 100, 200),
    "learning_rate": (0.01, 0.1, 0.2),
    "max_depth": (3, 5, 7),
}
_BOOSTING_RANGES = {
    "learning_rate": ParamRange(0.001, 0.3, logarithmic=True),
    "max_depth": ParamRange(2, 10),
    "min_leaf": ParamRange(1, 10),
}

RANDOM_FOREST = EnsembleFamily(
    "random_forest",
    fit_random_forest,
    grid={
        "trees": (50, 100, 200),
        "max_depth": (3, 5, 10, 30),
        "min_leaf": (1, 2, 4),
        "max_features": ("sqrt", "log2", "all"),
    },
    ranges={
        "trees": ParamRange(50, 400),
        "max_depth": ParamRange(3, 20),
        "min_leaf": ParamRange(1, 10),
    },
    sizes_per_fit=5,
)
LOGISTIC_REGRESSION = LogisticFamily(
    "logistic_regression",
    fit_logistic_regression,
    grid={"c": (0.1, 1.0, 10.0), "max_iterations": (200, 500, 1000)},
    ranges={
        "c": ParamRange(0.01, 100.0, logarithmic=True),
        "max_iterations": ParamRange(100, 2000),
    },
)
GRADIENT_BOOSTING = EnsembleFamily(
    "gradient_boosting",
    fit_gradient_boosting,
    grid={**_BOOSTING_GRID, "min_leaf": (1, 2, 4)},
    ranges={"trees": ParamRange(50, 400), **_BOOSTING_RANGES},
    sizes_per_fit=10,
)
DECISION_TREE = ModelFamily(
    "decision_tree",
    fit_decision_tree,
    grid={
        "max_depth": (3, 5, 10, 30),
        "min_leaf": (1, 2, 4),
        "criterion": ("gini", "entropy"),
    },
)
SCALED_BOOSTING = EnsembleFamily(
    "scaled_boosting",
    fit_scaled_boosting,
    grid={
        **_BOOSTING_GRID,
        "min_leaf": (1, 3, 5),
        "row_share": (0.8, 0.9, 1.0),
        "feature_share": (0.8, 0.9, 1.0),
    },
    ranges={
        "trees": ParamRange(50, 600),
        **_BOOSTING_RANGES,
        "row_share": ParamRange(0.5, 1.0),
        "feature_share": ParamRange(0.5, 1.0),
    },
    sizes_per_fit=10,
)
NEURAL_CLASSIFIER = ModelFamily("neural_classifier", fit_neural_classifier)

BOOSTING_FAMILIES = (GRADIENT_BOOSTING, SCALED_BOOSTING)
FAMILIES = (
    RANDOM_FOREST,
    LOGISTIC_REGRESSION,
    GRADIENT_BOOSTING,
    DECISION_TREE,
    SCALED_BOOSTING,
    NEURAL_CLASSIFIER,
)
