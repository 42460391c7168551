"""Fit multiple logistic regressions using shared passes over the training data.

MLlib needs dozens of passes for each regularisation strength. Here each pass aggregates the loss,
gradient and Hessian of all unfinished fits at once, and each fit then takes a damped Newton step.
Newton's method is also insensitive to the scale and collinearity of activity counts.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from lapsewatch.functions.numeric import column
from lapsewatch.models.scorers import LinearModel
from lapsewatch.models.training_set import TrainingSet
from lapsewatch.schema import LABEL_COL
from lapsewatch.session import materialize, configure_worker_pythonpath

# A fit converges when a full Newton step would reduce its objective by less than this fraction.
_TOLERANCE = 1e-7
# Rows per block, sized so that the arrays for all fits in a search stay in the CPU cache.
_BLOCK_ROWS = 256
# Beyond this margin, the probability of the less likely class is numerically negligible.
_SATURATION_MARGIN = 100.0


class _OptimizerState:
    """The best and next trial coefficients of one fit. The intercept is the last element."""

    def __init__(self, features: int, c: float, max_iterations: int):
        self._penalty = np.append(np.full(features, 1 / c), 0.0)
        self._objective = np.inf
        self._passes_left = max_iterations
        self.best = self.trial = np.zeros(features + 1)
        self.finished = False

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from the trial point, or backtrack if the objective got worse.

        ``sums`` holds the loss, gradient and flattened Hessian at the trial point.
        """
        point, dim = self.trial, len(self.trial)
        objective = sums[0] + self._penalty @ point**2 / 2
        self._passes_left -= 1
        self.finished = self._passes_left < 0
        if not objective <= self._objective:
            self.trial = (self.best + point) / 2
            return
        gradient = sums[1 : dim + 1] + self._penalty * point
        hessian = sums[dim + 1 :].reshape(dim, dim) + np.diag(self._penalty)
        scale = np.sqrt(np.diag(hessian))
        step = (
            np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        self._objective, self.best, self.trial = objective, point, point - step
        self.finished |= gradient @ step / 2 <= _TOLERANCE * objective


def fit_logistic_regressions(
    train: TrainingSet, param_sets: Sequence[tuple[float, int]]
) -> list[LinearModel]:
    """Fit one L2-regularised model per ``(c, max_iterations)`` pair.

    Each model minimises ``c * weighted_log_loss + ||coef||^2 / 2``.
    """
    configure_worker_pythonpath(train.rows.sparkSession)
    input_cols = [*map(column, train.features), lit(1.0)]
    input_df = train.rows.select(
        LABEL_COL, "weight", *[x.alias(f"x{n}") for n, x in enumerate(input_cols)]
    )
    blocks_df = materialize(input_df.mapInArrow(_pack_matrices, "block binary"))
    states = [_OptimizerState(len(train.features), *params) for params in param_sets]
    while active_states := [state for state in states if not state.finished]:
        aggregate_partition = partial(
            _compute_partial_sums, np.array([state.trial for state in active_states])
        )
        partial_sums = blocks_df.mapInArrow(
            aggregate_partition, "sums binary"
        ).collect()
        total_sums = sum(np.frombuffer(row.sums) for row in partial_sums)
        for state, sums in zip(
            active_states, total_sums.reshape(len(active_states), -1), strict=True
        ):
            state.advance(sums)
    solutions = [state.best.tolist() for state in states]
    return [
        LinearModel(train.features, tuple(solution[:-1]), solution[-1])
        for solution in solutions
    ]


def _pack_matrices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into binary matrix blocks to avoid converting each value on every pass.

    Each matrix has a row of sample weights followed by one row per input column. Inputs of churned
    users are negated, so a positive margin always indicates a misclassification.
    """
    for batch in batches:
        label, weight, *inputs = (values.to_numpy() for values in batch.columns)
        matrix = np.vstack([weight, np.array(inputs) * (1 - 2 * label)], dtype=float)
        blocks = np.hsplit(matrix, range(_BLOCK_ROWS, len(batch), _BLOCK_ROWS))
        yield pa.record_batch({"block": [block.tobytes() for block in blocks]})


def _compute_partial_sums(
    points: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's loss, gradient and Hessian at each point, concatenated into one buffer.

    Pairwise input products are the same for every point, so they are computed only once.
    """
    num_points, dim = points.shape
    upper_indices = np.triu_indices(dim)
    loss, gradient, upper_hessian = (
        np.zeros((num_points, width)) for width in (1, dim, len(upper_indices[0]))
    )
    for block in (block for batch in batches for block in batch["block"]):
        matrix = np.frombuffer(block.as_buffer()).reshape(dim + 1, -1)
        weight, x = matrix[:1], matrix[1:]
        margin, weighted_x = points @ x, weight * x
        odds = np.exp(-np.minimum(np.abs(margin), _SATURATION_MARGIN))
        max_prob = 1 / (1 + odds)
        loss += (np.log1p(odds) + np.maximum(margin, 0)) @ weight.T
        gradient += (np.maximum(odds, margin > 0) * max_prob) @ weighted_x.T
        pairwise_products = weighted_x[upper_indices[0]]
        pairwise_products *= x[upper_indices[1]]
        upper_hessian += (odds * max_prob * max_prob) @ pairwise_products.T
    hessian = np.zeros((num_points, dim, dim))
    hessian[:, *upper_indices] = hessian[:, *reversed(upper_indices)] = upper_hessian
    sums = np.hstack([loss, gradient, hessian.reshape(num_points, -1)])
    yield pa.record_batch({"sums": [sums.tobytes()]})
