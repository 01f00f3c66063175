"""Fit a linear model to the hashed features of a bounded sample."""

from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 8


class SparseFeatures(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            self.rows, weights[self.columns] * self.values, self.height
        ).astype(np.float64)

    def gradient(self, score_gradients: np.ndarray, num_features: int) -> np.ndarray:
        """Return the gradient with respect to the weights, given the gradient with respect to each row's score."""
        return np.bincount(
            self.columns, score_gradients[self.rows] * self.values, num_features
        ).astype(np.float64)


def stack_features(matrices: Iterable[SparseFeatures]) -> SparseFeatures:
    """Stack sparse matrices vertically."""
    num_rows = 0
    entries = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
    for matrix in matrices:
        entries.append((matrix.rows + num_rows, matrix.columns, matrix.values))
        num_rows += matrix.height
    return SparseFeatures(num_rows, *map(np.concatenate, zip(*entries)))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    if history:
        delta_x, delta_grad = history[-1]
        direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    lower_bounds: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex, non-negative function subject to ``lower_bounds`` using projected L-BFGS.

    ``objective`` returns the value and the gradient. Stops when the total relative improvement over the last few steps
    falls below ``tolerance``, or when the line search finds no descent step.
    """
    point = initial_point
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_values = deque([np.inf], maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = objective(point)
    while recent_values[0] - value > tolerance * (value + tolerance):
        free_mask = (point > lower_bounds) | (gradient < 0)
        direction = _quasi_newton_step(gradient * free_mask, history) * free_mask
        for step_size in 0.5 ** np.arange(30):
            trial = np.maximum(point + step_size * direction, lower_bounds)
            trial_value, trial_gradient = objective(trial)
            if trial_value < value + 1e-4 * min(gradient @ (trial - point), 0):
                break
        else:
            if not history:
                break
            history.clear()
            continue
        delta_x = trial - point
        delta_grad = (trial_gradient - gradient) * free_mask
        if delta_x @ delta_grad > 1e-18:
            history.append((delta_x, delta_grad))
        recent_values.append(value)
        point = trial
        value = trial_value
        gradient = trial_gradient
    return point
