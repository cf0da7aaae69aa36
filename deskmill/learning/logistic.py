"""Logistic regression on binary features, where the number of passes doesn't grow with the row count.

MLlib scales each feature by its standard deviation before optimizing. When the unscaled weights are regularized, the
rarest feature then limits the step size, so more rows need more passes. Without scaling, the L2 penalty alone puts a
lower bound on the curvature of the loss.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskmill.operators.totals import sum_over_batches

# Convergence threshold on the gradient norm.
_TOLERANCE = 1e-6
_LBFGS_HISTORY_SIZE = 15
# Armijo sufficient-decrease constant for the line search, and slack for floating-point summation error.
_LEAST_FALL, _ROUNDING = 1e-4, 1e-12


def _compute_gradient_and_loss(
    examples: DataFrame, weights: np.ndarray, intercept: float
) -> tuple[np.ndarray, float, float]:
    """Compute the weight gradient, intercept gradient and value of the mean log loss in a single pass."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        feature_idx = batch["present"].flatten().to_numpy()
        labels = batch["label"].to_numpy()
        row_idx = np.arange(len(batch)).repeat(
            batch["present"].value_lengths().to_numpy()
        )
        margins = (
            np.bincount(row_idx, broadcast_weights.value[feature_idx], len(batch))
            + intercept
        )
        log_normalizer = np.logaddexp(0, margins)
        errors = np.exp(margins - log_normalizer) - labels
        losses = log_normalizer - labels * margins
        weight_grad = np.bincount(
            feature_idx, errors[row_idx], len(broadcast_weights.value)
        )
        return np.append(weight_grad, [errors.sum(), losses.sum(), len(batch)])

    totals = sum_over_batches(examples, compute_partial_sums, collected=1)
    broadcast_weights.destroy()
    means = totals / totals[-1]
    return means[:-3], means[-3], means[-2]


def _compute_feature_frequencies(examples: DataFrame, num_features: int) -> np.ndarray:
    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            np.bincount(batch["present"].flatten().to_numpy(), minlength=num_features),
            len(batch),
        )

    totals = sum_over_batches(examples, count_features, collected=1)
    return totals[:-1] / totals[-1]


def _compute_lbfgs_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS step by two-loop recursion over a ``history`` of (step, gradient change) pairs."""
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    if history:
        param_delta, grad_delta = history[-1]
        step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step += (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        ) * param_delta
    return step


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Find the minimizer of a strictly convex ``objective``, which must return its value and gradient."""
    (loss, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    while np.linalg.norm(gradient) > _TOLERANCE:
        step = _compute_lbfgs_step(gradient, history)
        while (trial := objective(params + step))[0] > loss + _LEAST_FALL * (
            gradient @ step
        ) + _ROUNDING:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def fit_logistic(
    examples: DataFrame, num_features: int, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize the mean log loss plus ``l2_penalty / 2 * ||weights||^2``.

    ``examples`` must be checkpointed, with a ``present`` column of distinct feature indices below ``num_features`` and
    a ``label`` of 0.0 or 1.0. Both labels must occur. Each pass collects one array of ``num_features`` values.
    """
    # Mean-centre the features, as frequent ones would otherwise be nearly collinear with the intercept.
    feature_means = _compute_feature_frequencies(examples, num_features)

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, float]:
        return params[:-1], float(params[-1] - feature_means @ params[:-1])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, intercept = unpack_params(params)
        weight_grad, intercept_grad, loss = _compute_gradient_and_loss(
            examples, weights, intercept
        )
        gradient = np.append(
            weight_grad - intercept_grad * feature_means + l2_penalty * weights,
            intercept_grad,
        )
        return loss + l2_penalty / 2 * (weights @ weights), gradient

    return unpack_params(_minimize(objective, np.zeros(num_features + 1)))
