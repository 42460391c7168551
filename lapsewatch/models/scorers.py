"""Fitted models that add ``prediction`` and ``probability`` to a batch or streaming DataFrame."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, exp, forall, lit, when

from lapsewatch.functions.numeric import (
    to_double,
    finite_or_null,
    null_as_false,
    is_finite,
)
from lapsewatch.operators.scaling import ScalerStats

LOGISTIC, ONE_CLASS = "logistic", "one_class"
VECTOR_COLUMN = "_vector"


@dataclass(frozen=True)
class LinearModel:
    """A linear model scored with native column expressions.

    A 'logistic' model outputs probabilities. A 'one_class' model outputs a constant 0.5.
    Any other type, such as 'margin', outputs its predicted class in place of a probability.
    """

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    model_type: str = LOGISTIC

    def __post_init__(self):
        if len(self.features) != len(self.coefficients):
            raise ValueError("A linear model needs exactly one coefficient per feature")

    @property
    def gives_probabilities(self) -> bool:
        return self.model_type == LOGISTIC

    def margin(self, df: DataFrame) -> Column:
        """Return the weighted sum plus intercept. Null, NaN and infinite features propagate."""
        terms = zip(feature_inputs(df, self.features), self.coefficients, strict=True)
        return sum(
            (value * coefficient for value, coefficient in terms), lit(self.intercept)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``, both null if any feature is not finite."""
        inputs = {"_margin": self.margin(df), "_model_type": lit(self.model_type)}
        outputs = linear_outputs(*map(col, inputs))
        return df.withColumns(inputs).withColumns(outputs).drop(*inputs)


@dataclass(frozen=True)
class MllibModel:
    """An MLlib classifier applied to an optionally standardised feature vector."""

    features: tuple[str, ...]
    pipeline: PipelineModel
    model_type: str
    scaling: ScalerStats | None = None

    gives_probabilities = True

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``, both null if any feature is not finite."""
        values = col("_values")
        all_finite = null_as_false(forall(values, is_finite))
        zeros = array_repeat(lit(0.0), len(self.features))
        input_df = df.drop("prediction", "probability").withColumn(
            "_values", feature_array(df, self.features, self.scaling)
        )
        vector = array_to_vector(when(all_finite, values).otherwise(zeros))
        return (
            self.pipeline.transform(input_df.withColumn(VECTOR_COLUMN, vector))
            .withColumn(
                "probability", when(all_finite, vector_to_array(col("probability"))[1])
            )
            .withColumn("prediction", (col("probability") > 0.5).cast("int"))
            .drop("_values", VECTOR_COLUMN, "rawPrediction")
        )

    def first_trees(self, num_trees: int) -> Self:
        """Return a copy of this forest or boosted model with only its first ``num_trees`` trees."""
        (full_model,) = self.pipeline.stages
        # PySpark has no constructor for tree ensembles, so call the JVM constructor instead.
        jvm = SparkSession.active()._jvm
        java_model = full_model._java_obj
        is_gbt = isinstance(full_model, GBTClassificationModel)
        arrays = (
            [java_model.trees(), java_model.treeWeights()]
            if is_gbt
            else [java_model.trees()]
        )
        # Slice in the JVM: slicing from Python would need a Py4J round trip for every tree.
        take = getattr(jvm.scala.collection.ArrayOps, "take$extension")
        sliced = [take(array, num_trees) for array in arrays]
        java_class = getattr(jvm, java_model.getClass().getName())
        # Copy the wrapper: a new Python model would wrap every tree, which is slower than fitting.
        truncated = full_model.copy()
        truncated._java_obj = java_class(
            full_model.uid, *sliced, full_model.numFeatures, full_model.numClasses
        )
        truncated.set(truncated.maxIter if is_gbt else truncated.numTrees, num_trees)
        vars(truncated).pop("trees", None)
        return replace(self, pipeline=PipelineModel([truncated]))


class BlendMember(NamedTuple):
    """A named, weighted member of a blended model."""

    name: str
    weight: float
    model: "Scorer"


@dataclass(frozen=True)
class BlendedModel:
    """An ensemble that takes the weighted mean of its members' probabilities. Weights sum to 1."""

    members: tuple[BlendMember, ...]

    model_type = "ensemble"
    gives_probabilities = True

    @property
    def features(self) -> tuple[str, ...]:
        return self.members[0].model.features

    def with_member_probabilities(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a probability column per member in one pass; return the result and column names."""
        member_cols = [f"_member_{index}" for index in range(len(self.members))]
        for name, member in zip(member_cols, self.members, strict=True):
            df = member.model.score(df).withColumnRenamed("probability", name)
        return df.drop("prediction"), member_cols

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``, both null if any feature is not finite."""
        scored_df, member_cols = self.with_member_probabilities(df)
        mean = sum(
            col(c) * member.weight
            for c, member in zip(member_cols, self.members, strict=True)
        )
        return (
            scored_df.withColumn("probability", when(mean > 1, 1.0).otherwise(mean))
            .withColumn("prediction", (col("probability") > 0.5).cast("int"))
            .drop(*member_cols)
        )


type Scorer = LinearModel | MllibModel | BlendedModel


def feature_inputs(df: DataFrame, features: Sequence[str]) -> list[Column]:
    """Return the features as double columns in the given order. Missing columns default to 0."""
    existing_cols = set(df.columns)
    return [
        to_double(df, name) if name in existing_cols else lit(0.0) for name in features
    ]


def feature_array(
    df: DataFrame, features: Sequence[str], scaling: ScalerStats | None
) -> Column:
    """Return :func:`feature_inputs` as an array column, standardised if ``scaling`` is given."""
    values = feature_inputs(df, features)
    return F.array(*(map(scaling.z_score, features, values) if scaling else values))


def linear_outputs(margin: Column, model_type: Column) -> dict[str, Column]:
    """Derive the ``prediction`` and ``probability`` columns from a linear model's margin."""
    margin = finite_or_null(margin)
    prediction = (margin > 0).cast("int")
    probability = (
        when(model_type == LOGISTIC, 1 / (1 + exp(-margin)))
        .when((model_type == ONE_CLASS) & margin.isNotNull(), 0.5)
        .otherwise(prediction.cast("double"))
    )
    return {"prediction": prediction, "probability": probability}
