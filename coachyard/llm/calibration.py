"""Probability calibration for raw model scores."""

import numpy as np

NEWTON_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling to 0/1 labels with balanced class weights; return intercept and slopes.

    ``counts`` gives the number of examples per row. Platt's label smoothing keeps the slopes finite
    when the classes are separable. If either class is missing, all coefficients are 0.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    coefficients = np.zeros(design.shape[1])
    positives = counts[labels == 1].sum()
    negatives = counts[labels == 0].sum()
    if not positives or not negatives:
        return coefficients
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    weights = counts / np.where(labels == 1, positives, negatives)
    ridge = 0.1 / (positives + negatives)

    def loss(coef: np.ndarray) -> float:
        logits = design @ coef
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge * coef @ coef / 2
        )

    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (probs - targets)) + ridge * coefficients
        hessian = (design.T * (weights * probs * (1 - probs))) @ design
        step = np.linalg.solve(hessian + ridge * np.eye(len(coefficients)), gradient)
        coefficients = min(
            (coefficients - step / 2**halvings for halvings in range(8)), key=loss
        )
    return coefficients
