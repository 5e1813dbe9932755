"""Turns a few numbers per document into a probability: a small regularised logistic model."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A fitted logistic model over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        z = np.c_[np.ones(len(features)), (features - self.mean) / self.scale] @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> Calibration:
    """Newton's method on the ridge-penalised log-loss.

    Without rows, or with one label only, the result is the smoothed share of label 1 for every document.
    """
    width = features.shape[1]
    if len(labels) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return Calibration(np.zeros(width), np.ones(width), np.r_[np.log(share / (1 - share)), np.zeros(width)])
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x, penalty = np.c_[np.ones(len(features)), (features - mean) / scale], ridge * len(labels)
    w, free = np.zeros(width + 1), np.r_[0.0, np.ones(width)]
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(free * penalty + 1e-6)
        step = np.linalg.solve(hessian, x.T @ (p - labels) + penalty * free * w)
        w = w - step
        if np.abs(step).max() < 1e-7:
            break
    return Calibration(mean, scale, w)
