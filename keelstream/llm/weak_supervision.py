"""Weak supervision from noisy labeling functions that often abstain.

Both models are fitted on a histogram of vote patterns. Spark aggregates it over the whole corpus,
and its size depends only on the number of labeling functions and features.
"""

import numpy as np

_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20.0
_ACCURACY_RANGE = (0.55, 0.995)
_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that each vote pattern (+1, -1 or 0 for abstain) is a positive."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> np.ndarray:
    """Estimate each labeling function's accuracy when it votes, by expectation-maximisation.

    Labeling functions are assumed to have independent errors and to be better than chance. A weak
    prior determines the estimate for those that rarely overlap with another.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(max_iterations):
        p_positive = posterior(votes, accuracies)
        correct_votes = (counts * p_positive) @ (votes > 0) + (
            counts * (1 - p_positive)
        ) @ (votes < 0)
        estimate = np.clip(
            (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes,
            *_ACCURACY_RANGE
        )
        accuracies, max_change = estimate, np.abs(estimate - accuracies).max()
        if max_change < _TOLERANCE:
            break
    return accuracies


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit ridge logistic regression weights to soft targets using damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + l2_penalty * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
