"""Logistic regression on small tables of counts or scores aggregated from a corpus by Spark."""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-10


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression and return its coefficients.

    Targets may be soft labels between 0 and 1. Runs damped Newton steps until convergence.
    """

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        return (
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + l2_penalty * candidate @ candidate / 2
        )

    coefficients = np.zeros(features.shape[1])
    while True:
        current_loss = compute_loss(coefficients)
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probs - targets)) + l2_penalty * coefficients
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
        if current_loss - compute_loss(coefficients) <= _TOLERANCE * (1 + current_loss):
            return coefficients
