"""Cumulative-link (proportional odds) regression on sparse features.

``P(grade > j) = sigmoid(weights . x - thresholds[j])``: all grades share the weights and differ
only in their ordered thresholds (McCullagh, "Regression Models for Ordinal Data", 1980).
"""

from collections import deque
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 20_000
_TOLERANCE = 1e-3
_MIN_THRESHOLD_GAP = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, entry_values, self.shape[1]).astype(float)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def fit_ordinal(
    features: SparseRows, labels: np.ndarray, sample_weight: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood with an elastic-net ``penalty``.

    ``labels`` are the grades encoded as 0, 1, ..., each of which must occur at least once, and
    ``sample_weight`` holds the per-example weights. The problem is convex and is solved by
    proximal gradient descent with spectral step sizes (Wright et al., 2009). Raises
    ``RuntimeError`` if the solver does not converge.
    """
    n_features = features.shape[1]
    cdf = np.cumsum(np.bincount(labels, sample_weight))[:-1] / sample_weight.sum()
    # Parameter vector layout: weights, first threshold, gaps between consecutive thresholds.
    params = np.concatenate(
        [np.zeros(n_features), np.diff(np.log(cdf / (1 - cdf)), prepend=0)]
    )
    is_weight = np.arange(len(params)) < n_features
    scale = np.full(len(params), sample_weight.sum())
    scale[:n_features] = 1 + features.column_sums(
        sample_weight[features.rows] * features.values**2
    )
    scale = np.sqrt(scale)

    def evaluate_objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
        weights = theta * is_weight
        loss, gradient = _loss_and_gradient(
            features,
            labels,
            sample_weight,
            theta[:n_features],
            np.cumsum(theta[n_features:]),
        )
        elastic_net = np.abs(weights).sum() + weights @ weights / 2
        return loss + penalty * elastic_net, gradient + penalty * weights

    def take_proximal_step(step_sizes: np.ndarray | float) -> np.ndarray:
        theta = params - step_sizes * gradient
        theta = np.sign(theta) * np.maximum(
            np.abs(theta) - step_sizes * penalty * is_weight, 0
        )
        theta[n_features + 1 :] = np.maximum(
            theta[n_features + 1 :], _MIN_THRESHOLD_GAP
        )
        return theta

    objective, gradient = evaluate_objective(params)
    recent_objectives = deque([objective], maxlen=10)
    step_size = 1.0
    for _ in range(MAX_STEPS):
        if np.abs(take_proximal_step(1.0) - params).max(initial=0) <= _TOLERANCE:
            return params[:n_features], np.cumsum(params[n_features:])
        trial_params = take_proximal_step(step_size / scale)
        objective, trial_gradient = evaluate_objective(trial_params)
        delta = trial_params - params
        squared_norm = delta @ (scale * delta)
        if objective > max(recent_objectives) - 1e-4 * squared_norm / step_size:
            step_size /= 2
            continue
        curvature = delta @ (trial_gradient - gradient)
        step_size = squared_norm / curvature if curvature > 0 else 2 * step_size
        params, gradient = trial_params, trial_gradient
        recent_objectives.append(objective)
    raise RuntimeError(f"The ordinal regression did not converge in {MAX_STEPS} steps")


def _loss_and_gradient(
    features: SparseRows,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient.

    The gradient is with respect to the weights, the first threshold and the threshold gaps.
    """
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    latent = features.times(weights)
    lower = edges[labels] - latent
    upper = edges[labels + 1] - latent
    # Factor sigmoid(upper) - sigmoid(lower) into a product to avoid catastrophic cancellation.
    gap_factor = -np.expm1(-np.diff(edges))[labels]
    losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    grad_upper = sample_weight * (1 - 1 / gap_factor - sigmoid(-upper))
    grad_lower = sample_weight * (1 / gap_factor - 1 + sigmoid(lower))
    grad_edges = np.bincount(labels, grad_lower, len(edges)) + np.bincount(
        labels + 1, grad_upper
    )
    grad_weights = features.column_sums(
        -(grad_lower + grad_upper)[features.rows] * features.values
    )
    return sample_weight @ losses, np.concatenate(
        [grad_weights, np.cumsum(grad_edges[-2:0:-1])[::-1]]
    )
