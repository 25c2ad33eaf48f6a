"""Logistic regression for training sets of bounded size."""

from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-6


class LogisticModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def loss(self, features: np.ndarray, targets: np.ndarray) -> float:
        log_odds = self.log_odds(features)
        return float(np.sum(np.logaddexp(0, log_odds) - targets * log_odds))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> LogisticModel:
    """Fit a logistic regression using Newton's method with step halving.

    The ridge penalty makes the optimum unique, which ensures convergence.
    """
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.append(np.full(features.shape[1], ridge), ridge / 100)

    def loss(theta: np.ndarray) -> float:
        return LogisticModel(theta, 0.0).loss(design, targets) + penalty @ theta**2 / 2

    theta = np.zeros(design.shape[1])
    while True:
        probabilities = np.exp(-np.logaddexp(0, -(design @ theta)))
        gradient = design.T @ (probabilities - targets) + penalty * theta
        weighted_design = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(penalty), gradient
        )
        previous_loss = loss(theta)
        while loss(theta - step) > previous_loss:
            step /= 2
        theta -= step
        if previous_loss - loss(theta) <= _TOLERANCE * (1 + previous_loss):
            return LogisticModel(theta[:-1], float(theta[-1]))


def fit_calibration(log_odds: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit Platt scaling to one or more scores. Smoothed targets limit overconfidence with few labels."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return fit_logistic(log_odds, targets, ridge=0.01)
