"""Sparse logistic regression with a logit pairing penalty on given pairs of inputs."""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 600
_LEARNING_RATE = 0.3


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseRows:
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __sub__(self, other: "SparseRows") -> "SparseRows":
        rows = np.r_[self.rows, other.rows]
        columns = np.r_[self.columns, other.columns]
        return SparseRows(rows, columns, np.r_[self.values, -other.values], self.shape)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])


def fit_paired_logistic(
    features: SparseRows,
    sizes: np.ndarray,
    labels: np.ndarray,
    changes: SparseRows,
    change_costs: np.ndarray,
    sparsity: np.ndarray,
    shrinkage: float,
) -> tuple[np.ndarray, float, float]:
    """Fit the model with projected Adam and return the feature weights, size weight and bias.

    The objective sums the log loss, the L1 (``sparsity``) and L2 (``shrinkage``) penalties, and the
    squared logit difference of each row of ``changes``, weighted by ``change_costs``. Feature
    weights are non-negative, the size weight is non-positive, and their combined score is clipped
    at zero. One pseudo-observation with no features and label 0 keeps the bias well defined.
    """
    parameters = np.r_[np.zeros(features.shape[1]), 0.0, -1.0]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    weights = parameters[:-2]
    for step in range(1, _ITERATIONS + 1):
        raw_scores = features.times(weights) + parameters[-2] * sizes
        errors = sigmoid(parameters[-1] + np.maximum(raw_scores, 0)) - labels
        # Positive examples contribute to the gradient even when their score is clipped to zero.
        active_errors = errors * ((raw_scores > 0) | labels)
        pairing_grad = changes.transposed_times(
            2 * change_costs * changes.times(weights)
        )
        gradient = np.r_[
            features.transposed_times(active_errors)
            + pairing_grad
            + sparsity
            + shrinkage * weights,
            errors @ (sizes * (raw_scores > 0)) + shrinkage * parameters[-2],
            errors.sum() + sigmoid(parameters[-1]),
        ]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= _LEARNING_RATE * (1 - step / _ITERATIONS) * direction
        np.maximum(weights, 0, out=weights)
        parameters[-2] = min(parameters[-2], 0)
    return weights, float(parameters[-2]), float(parameters[-1])
