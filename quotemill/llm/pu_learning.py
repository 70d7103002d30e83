"""Train a linear classifier with positive-unlabelled (PU) learning.

The unlabelled set is a mixture of positives, with proportion ``prior``, and negatives. The loss on negatives is
therefore the loss on the mixture minus ``prior`` times the loss on the positives. Overfitting drives this estimate
below zero, so it is clamped at zero (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017).
"""

from collections.abc import Callable

import numpy as np

STEPS = 300
LEARNING_RATE = 0.05


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled set using best-bin estimation (Garg et al., 2021).

    An auxiliary classifier is trained to separate the two sets and scores held-out examples. Above a high enough
    threshold all unlabelled examples are positive, so the ratio of the two sets' tail fractions gives the prior. The
    threshold with the lowest upper confidence bound is used. Both sets must be in random order.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 1.0
    estimates = []
    for fold in (0, 1):
        weights = _fit_balanced_logistic(positives[fold::2], unlabelled[fold::2])
        thresholds = np.sort(positives[1 - fold :: 2] @ weights)
        unlabelled_scores = np.sort(unlabelled[1 - fold :: 2] @ weights)
        positive_tail = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
        unlabelled_tail = 1 - np.searchsorted(unlabelled_scores, thresholds) / len(
            unlabelled_scores
        )
        error_bound = len(thresholds) ** -0.5 + len(unlabelled_scores) ** -0.5
        best_index = np.argmin((unlabelled_tail + error_bound) / positive_tail)
        estimates.append(unlabelled_tail[best_index] / positive_tail[best_index])
    return min(float(np.mean(estimates)), 1.0)


def minimise_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    weight_decay: float = 1e-3,
) -> np.ndarray:
    """Fit weights that minimise the non-negative PU risk under the logistic loss."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_grad = _compute_logistic_gradient(
            unlabelled, unlabelled_logits, 0
        ) - prior * _compute_logistic_gradient(positives, positive_logits, 0)
        positive_grad = prior * _compute_logistic_gradient(
            positives, positive_logits, 1
        )
        return (
            positive_grad
            + (negative_grad if negative_risk >= 0 else 0)
            + weight_decay * weights
        )

    return _run_adam(compute_gradient, positives.shape[1])


def _fit_balanced_logistic(
    positives: np.ndarray, unlabelled: np.ndarray, weight_decay: float = 1e-2
) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive versus unlabelled examples."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _compute_logistic_gradient(positives, positives @ weights, 1)
            + _compute_logistic_gradient(unlabelled, unlabelled @ weights, 0)
            + weight_decay * weights
        )

    return _run_adam(compute_gradient, positives.shape[1])


def _compute_logistic_gradient(
    features: np.ndarray, logits: np.ndarray, label: int
) -> np.ndarray:
    """Compute the gradient of the mean logistic loss, using ``label`` as the target for every example."""
    return (sigmoid(logits) - label) @ features / len(features)


def _run_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], num_weights: int
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to zero."""
    weights, first_moment, second_moment = np.zeros((3, num_weights), np.float32)
    for step in range(1, STEPS + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / STEPS) * direction
    return weights
