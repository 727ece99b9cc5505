"""Weak supervision: estimate labeler reliabilities from votes by EM, then fit a classifier on soft labels."""

import numpy as np

PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.6, 0.995)
PRIOR_STRENGTH = 1.0
MAX_ITERATIONS = 200
TOLERANCE = 1e-7


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def logistic(score: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(score / 2)) / 2


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, assuming independent errors (Dawid and Skene, 1979).

    Votes are 1, -1 or 0 (abstain), with one column per labeler, and `counts` gives the number of spans
    each row represents. A weak prior and clipping keep labelers better than chance, which prevents
    label switching between the two classes.
    """
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ np.abs(votes) + PRIOR_VOTES
    for _ in range(MAX_ITERATIONS):
        posterior = logistic(votes @ log_odds(reliability))
        correct_votes = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        updated = np.clip(
            (correct_votes + PRIOR_VOTES * PRIOR_RELIABILITY) / total_votes,
            *RELIABILITY_RANGE
        )
        reliability, max_change = updated, np.abs(updated - reliability).max()
        if max_change < TOLERANCE:
            break
    return reliability


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression on soft labels by Newton's method, with L2 regularization towards `prior`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = np.sum(np.logaddexp(0, logits) - labels * logits)
        return cross_entropy + PRIOR_STRENGTH / 2 * np.square(weights - prior).sum()

    weights = prior
    for _ in range(MAX_ITERATIONS):
        predictions = logistic(features @ weights)
        neg_gradient = features.T @ (labels - predictions) - PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * predictions * (1 - predictions)) @ features
        step = np.linalg.solve(
            hessian + PRIOR_STRENGTH * np.eye(len(prior)), neg_gradient
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < TOLERANCE:
            break
    return weights
