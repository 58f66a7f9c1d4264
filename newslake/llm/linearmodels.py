"""Small linear models fitted on a bounded sample in the driver."""

from __future__ import annotations

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, sparsity: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of an L1-penalised logistic regression, the intercept last (accelerated proximal gradient)."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    step = 4 * len(x) / max(_largest_eigenvalue(x), 1e-9)
    w = v = np.zeros(x.shape[1], np.float32)
    t = 1.0
    for _ in range(steps):
        new = v - step * (x.T @ (sigmoid(x @ v) - y).astype(np.float32)) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * sparsity, 0)
        t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        w, v = new, new + (before - 1) / t * (new - w)
    return w.astype(float)


def _largest_eigenvalue(x: np.ndarray) -> float:
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        size = float(np.linalg.norm(v))
        v /= max(size, 1e-9)
    return size * 1.05


def predict(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
