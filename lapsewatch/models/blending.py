"""Fit the weights for blending several models' predicted probabilities."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from lapsewatch.models.scorers import BlendedModel, BlendMember, Scorer
from lapsewatch.schema import LABEL_COL


def fit_blend(models: dict[str, Scorer], users_df: DataFrame) -> BlendedModel:
    """Fit the blend that minimises mean squared error, or use uniform weights without labelled users.

    The error is a quadratic form in the weights, so a single aggregation is enough.
    """

    def build_blend(weights: Sequence[float]) -> BlendedModel:
        return BlendedModel(tuple(map(BlendMember, models, weights, models.values())))

    uniform_blend = build_blend([1 / len(models)] * len(models))
    scored_df, probability_cols = uniform_blend.with_member_probabilities(users_df)
    residuals = [col(name) - col(LABEL_COL) for name in probability_cols]
    mean_products = scored_df.agg(
        *[avg(a * b) for a in residuals for b in residuals]
    ).first()
    if None in tuple(mean_products):
        return uniform_blend
    return build_blend(
        minimise_on_simplex(np.reshape(mean_products, (len(models), -1))).tolist()
    )


def minimise_on_simplex(matrix: np.ndarray) -> np.ndarray:
    """Return the non-negative weights summing to 1 that minimise ``w @ matrix @ w``.

    For a fixed support (the set of positive weights), the optimum solves a linear KKT system.
    Every possible support is tried.
    """
    solutions = []
    for support_size in range(1, len(matrix) + 1):
        for support in map(list, combinations(range(len(matrix)), support_size)):
            kkt_matrix = np.pad(
                matrix[np.ix_(support, support)], (0, 1), constant_values=1
            )
            kkt_matrix[-1, -1] = 0
            weights = np.zeros(len(matrix))
            weights[support] = np.linalg.lstsq(
                kkt_matrix, np.eye(support_size + 1)[-1]
            )[0][:-1].clip(0)
            solutions.append(weights / weights.sum())
    return min(solutions, key=lambda weights: weights @ matrix @ weights)
