"""Score users with stored models and track served scores."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from lapsewatch.functions.numeric import is_finite
from lapsewatch.functions.risk import risk_level
from lapsewatch.models.package import ModelPackage
from lapsewatch.models.scorers import LinearModel, feature_inputs, linear_outputs
from lapsewatch.operators.copies import deduplicate
from lapsewatch.operators.reshape import named, union_all
from lapsewatch.schema import USER_COL

# Maximum linear models per scan. More would make the generated method too large for the JVM
# to compile.
_MODELS_PER_SCAN = 8


def score_users(
    users: DataFrame,
    packages: Sequence[ModelPackage],
    keep: Sequence[str] = (USER_COL,),
) -> DataFrame:
    """Return prediction, probability and risk level per package and user, without a shuffle.

    Missing feature columns are treated as 0. Users with a null, NaN or infinite feature value
    are kept, with null results.
    """
    if not packages:
        return score_users(
            users.filter("false"), [ModelPackage("", LinearModel((), (), 0.0))], keep
        )
    linear_packages = [
        package for package in packages if isinstance(package.model, LinearModel)
    ]
    scored_dfs = [
        _score_linear(users, batch, keep)
        for batch in batched(linear_packages, _MODELS_PER_SCAN)
    ]
    if other_packages := [
        package for package in packages if not isinstance(package.model, LinearModel)
    ]:
        scored_dfs.append(_score_sequentially(users, other_packages, keep))
    return union_all(scored_dfs).select(
        "model_name",
        *keep,
        "prediction",
        "probability",
        risk_level(col("probability")).alias("risk_level"),
        "feature_count",
    )


def deduplicate_scores(served: DataFrame) -> DataFrame:
    """Deduplicate served scores that were logged more than once."""
    return deduplicate(served, ["score_id"])


def with_risk_level(served: DataFrame) -> DataFrame:
    """Add the ``risk_level`` of each served score."""
    return served.withColumn("risk_level", risk_level(col("score")))


def latest_risk(served: DataFrame) -> DataFrame:
    """Return the latest finite score per model and user; ties go to the highest ``score_id``."""
    latest_df = (
        served.filter(col(USER_COL).isNotNull() & is_finite("score"))
        .groupBy("model_name", USER_COL)
        .agg(F.max(struct("served_at", "score_id", "score")).alias("latest"))
        .select(
            "model_name",
            USER_COL,
            "latest.score_id",
            "latest.served_at",
            "latest.score",
        )
    )
    return with_risk_level(latest_df)


def _score_sequentially(
    users: DataFrame, packages: Sequence[ModelPackage], keep: Sequence[str]
) -> DataFrame:
    """Apply all models in one pass, so that a task reads each row and loads each model once."""
    result_cols = [f"_answer_{index}" for index in range(len(packages))]
    for result_col, package in zip(result_cols, packages, strict=True):
        metadata = {
            "model_name": lit(package.name),
            "feature_count": lit(len(package.features)),
        }
        result_struct = struct(*named(metadata), "prediction", "probability")
        users = package.model.score(users).withColumn(result_col, result_struct)
    return users.select(*keep, inline(array(*result_cols)))


def _score_linear(
    users: DataFrame, packages: Sequence[ModelPackage], keep: Sequence[str]
) -> DataFrame:
    features = list(
        dict.fromkeys(name for package in packages for name in package.features)
    )
    input_aliases = {name: f"_input_{index}" for index, name in enumerate(features)}
    # Replace null with NaN, which propagates to the margin in the same way. Null checks on every
    # term would make the generated method too large for the JVM to compile.
    input_values = [
        coalesce(value, lit(math.nan)) for value in feature_inputs(users, features)
    ]
    input_cols = named(dict(zip(input_aliases.values(), input_values, strict=True)))

    def build_margin_expr(model: LinearModel) -> Column:
        # Use one SQL string: a hyperparameter search can have a thousand terms, and building each
        # as a Column would take separate JVM calls.
        terms = zip(model.features, model.coefficients, strict=True)
        products = [
            f"{input_aliases[name]} * double('{weight}')" for name, weight in terms
        ]
        return expr(" + ".join([f"double('{model.intercept}')", *products]))

    def lookup_by_package(values: list) -> Column:
        return lit(values)[col("_package")]

    margins = posexplode(
        array(*[build_margin_expr(package.model) for package in packages])
    )
    model_type = lookup_by_package([package.model.model_type for package in packages])
    return (
        users.select(*keep, *input_cols)
        .select(*keep, margins.alias("_package", "margin"))
        .select(
            lookup_by_package([package.name for package in packages]).alias(
                "model_name"
            ),
            *keep,
            *named(linear_outputs(col("margin"), model_type)),
            lookup_by_package([len(package.features) for package in packages]).alias(
                "feature_count"
            ),
        )
    )
