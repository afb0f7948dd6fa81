"""Lightweight linear model solvers for training sets of bounded size."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 50
_MAX_LASSO_STEPS = 3000


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_lasso(
    samples: np.ndarray, labels: np.ndarray, counts: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit an L1-regularized logistic regression and return its weights and intercept.

    Minimizes the mean logistic loss plus ``l1_penalty * sum of |w|``, where each sample represents
    ``counts`` rows. Uses accelerated proximal gradient descent (Beck and Teboulle, 2009), which
    sets the weights of uninformative features to exactly 0.
    """
    sample_weights = (counts / counts.sum()).astype(np.float32)
    design = np.column_stack([samples, np.ones(len(samples), bool)]).astype(np.float32)
    means = sample_weights @ design[:, :-1]
    design[:, :-1] -= means
    step_size = 4 / np.linalg.eigvalsh((design.T * sample_weights) @ design)[-1]
    shrinkage = np.append(np.full(len(means), step_size * l1_penalty), 0).astype(
        np.float32
    )

    coef = lookahead = np.zeros(design.shape[1], np.float32)
    for iteration in range(_MAX_LASSO_STEPS):
        residuals = _sigmoid(design @ lookahead) - labels.astype(np.float32)
        raw_coef = lookahead - step_size * ((sample_weights * residuals) @ design)
        next_coef = np.sign(raw_coef) * np.maximum(np.abs(raw_coef) - shrinkage, 0)
        converged = np.abs(next_coef - lookahead).max() < step_size * l1_penalty / 1000
        coef, lookahead = next_coef, next_coef + iteration / (iteration + 3) * (
            next_coef - coef
        )
        if converged:
            break
    return coef[:-1], float(coef[-1] - coef[:-1] @ means)


def fit_svm(
    samples: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method and return its weights and bias.

    Minimizes ``|w|^2 + b^2 + sum of cost * max(0, 1 - sign * (w . sample + b))^2``.
    """
    samples = np.column_stack([samples, np.ones(len(samples), samples.dtype)])

    def hinge_losses(coef: np.ndarray) -> np.ndarray:
        return np.maximum(1 - signs * (samples @ coef.astype(samples.dtype)), 0)

    def objective(coef: np.ndarray) -> float:
        return coef @ coef + costs @ hinge_losses(coef) ** 2

    coef = np.zeros(samples.shape[1])
    for _ in range(_MAX_STEPS):
        is_support = hinge_losses(coef) > 0
        weighted_support = samples[is_support].T * costs[is_support].astype(
            samples.dtype
        )
        hessian = weighted_support @ samples[is_support] + np.eye(len(coef))
        newton_coef = np.linalg.solve(
            hessian, weighted_support @ signs[is_support].astype(samples.dtype)
        )
        next_coef = min(
            (coef + (newton_coef - coef) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if objective(next_coef) > objective(coef) * (1 - 1e-5):
            break
        coef = next_coef
    return coef[:-1], float(coef[-1])


def fit_sigmoid(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the log-odds slope and intercept from the positive and negative counts at each score.

    Targets are smoothed as in Platt (1999), so the fit stays finite even for separable labels.
    """
    totals = positives + negatives
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    design = np.column_stack([scores, np.ones(len(scores))])

    def loss(coef: np.ndarray) -> float:
        return totals @ np.logaddexp(0, design @ coef) - targets @ (design @ coef)

    coef = np.zeros(2)
    for _ in range(_MAX_STEPS):
        probabilities = _sigmoid(design @ coef)
        hessian = (
            design.T * totals * probabilities * (1 - probabilities)
        ) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - totals * probabilities))
        coef = min((coef + step / 2**halvings for halvings in range(10)), key=loss)
    return float(coef[0]), float(coef[1])
