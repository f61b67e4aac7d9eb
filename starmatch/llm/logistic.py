"""Logistic regression on a bounded sample, fitted with NumPy and applied as a column expression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_ITERATIONS = 100
_CHUNK_ROWS = 1_000


class LinearModel(NamedTuple):
    """Linear model that computes log-odds as ``bias`` plus the weighted sum of the features."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights.astype(features.dtype) + self.bias

    def margin(self, features: Column | str) -> Column:
        products = F.zip_with(
            features, F.lit(self.weights), lambda value, weight: value * weight
        )
        return F.aggregate(products, F.lit(self.bias), lambda acc, x: acc + x)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> LinearModel:
    """Fit using Newton's method with step halving and an L2 penalty of ``ridge`` on the standardized weights."""
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-2
    penalty = np.append(np.full(features.shape[1], ridge), 1e-3)

    def compute_loss_and_step(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and Newton step. Rows are standardized in chunks to avoid copying the full feature matrix."""
        loss = penalty @ coefs**2 / 2
        gradient = penalty * coefs
        hessian = np.diag(penalty)
        for start in range(0, len(features), _CHUNK_ROWS):
            x_chunk = features[start : start + _CHUNK_ROWS]
            y_chunk = targets[start : start + _CHUNK_ROWS]
            design = np.column_stack([(x_chunk - mean) / scale, np.ones(len(x_chunk))])
            margins = design @ coefs
            probabilities = (1 + np.tanh(margins / 2)) / 2
            loss += (np.logaddexp(0, margins) - y_chunk * margins).sum()
            gradient += design.T @ (probabilities - y_chunk)
            hessian += design.T @ (
                design * (probabilities * (1 - probabilities))[:, None]
            )
        return loss, np.linalg.solve(hessian, gradient)

    coefs = np.zeros(len(penalty))
    loss, step = compute_loss_and_step(coefs)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < 1e-3:
            break
        new_loss, next_step = compute_loss_and_step(coefs - step)
        if new_loss <= loss:
            coefs, loss, step = coefs - step, new_loss, next_step
        else:
            step /= 2
    weights = coefs[:-1] / scale
    return LinearModel(weights, float(coefs[-1] - weights @ mean))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit Platt scaling to columns of margins. Smoothed targets prevent overconfidence on perfectly separable data."""
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    return fit_logistic(margins, targets, ridge=1e-2)
