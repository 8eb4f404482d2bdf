"""Sparse logistic regression with a penalty on the logit differences of paired examples."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_STEPS = 2000
_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, in COO format (``rows``, ``columns``, ``values``)."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_weights[self.rows], width)

    def curvature(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Return a diagonal upper bound on ``X.T @ diag(row_weights) @ X`` for this matrix ``X``."""
        abs_matrix = self._replace(values=np.abs(self.values))
        return abs_matrix.transposed_times(
            row_weights * abs_matrix.times(np.ones(width)), width
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit(
    examples: SparseRows,
    positives: np.ndarray,
    totals: np.ndarray,
    pair_diffs: SparseRows,
    pair_weights: np.ndarray,
    l1_penalties: np.ndarray,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights by accelerated proximal gradient descent, minimizing the sum of four terms:

    - log loss on ``examples``, each representing ``totals`` rows with ``positives`` positive labels;
    - logit pairing: the squared logit of each row of ``pair_diffs``, scaled by ``pair_weights``;
    - L1 regularization: the absolute value of each weight, scaled by its entry in ``l1_penalties``;
    - L2 regularization: half the sum of squared weights, scaled by ``l2_penalty``.
    """
    num_features = len(l1_penalties)
    hessian_bound = examples.curvature(totals / 4, num_features) + pair_diffs.curvature(
        2 * pair_weights, num_features
    )
    step_size = 1 / (hessian_bound + l2_penalty)
    weights = np.zeros(num_features)
    lookahead = np.zeros(num_features)
    momentum_steps = 0
    for _ in range(_MAX_STEPS):
        residuals = totals * sigmoid(examples.times(lookahead)) - positives
        pair_residuals = 2 * pair_weights * pair_diffs.times(lookahead)
        gradient = examples.transposed_times(
            residuals, num_features
        ) + pair_diffs.transposed_times(pair_residuals, num_features)
        prox_input = lookahead - step_size * (gradient + l2_penalty * lookahead)
        delta = (
            np.sign(prox_input)
            * np.maximum(np.abs(prox_input) - step_size * l1_penalties, 0)
            - weights
        )
        weights = weights + delta
        if np.abs(lookahead - weights).max() < _TOLERANCE:
            break
        # Adaptive restart: reset momentum when the update points in an ascent direction.
        momentum_steps = (
            0 if (lookahead - weights) / step_size @ delta > 0 else momentum_steps + 1
        )
        lookahead = weights + momentum_steps / (momentum_steps + 3) * delta
    return weights
