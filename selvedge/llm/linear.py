"""Newton solvers for small linear classifiers. Each returns the weights, followed by the intercept."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MAX_STEPS = 50
# Maps per-example margins to the loss and its first and second derivatives.
_Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a support vector machine with squared hinge loss, solved in the primal (Chapelle, 2007)."""

    def squared_hinge_loss(
        margins: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - margins, 0)
        return slack**2, -2 * slack, 2.0 * (slack > 0)

    return _minimise(squared_hinge_loss, features, is_positive, l2_penalty)


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float
) -> np.ndarray:
    def log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        error_prob = sigmoid(-margins)
        return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)

    return _minimise(log_loss, features, is_positive, l2_penalty)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    loss_fn: _Loss, features: np.ndarray, is_positive: np.ndarray, l2_penalty: float
) -> np.ndarray:
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features[~is_positive] *= -1

    def objective(weights: np.ndarray) -> float:
        return (
            loss_fn(signed_features @ weights)[0].sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_STEPS):
        _, gradients, curvatures = loss_fn(signed_features @ weights)
        hessian = signed_features.T @ (
            signed_features * curvatures[:, None]
        ) + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, gradients @ signed_features + l2_penalty * weights
        )
        previous_objective = objective(weights)
        weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=objective
        )
        if previous_objective - objective(weights) <= 1e-6 * previous_objective:
            break
    return weights
