"""Turning raw scores of a classifier into probabilities."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def platt_scaling(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Scale and shift that make ``sigmoid(scale * raw + shift)`` the best probability of label 1."""
    ones = labels.sum()
    target = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    a, b = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(a * raw + b)
        w, g = p * (1 - p) + 1e-6, p - target
        hessian = np.array([[(w * raw * raw).sum() + 1e-3, (w * raw).sum()], [(w * raw).sum(), w.sum() + 1e-3]])
        da, db = np.linalg.solve(hessian, [(g * raw).sum(), g.sum()])
        a, b = a - np.clip(da, -1, 1), b - np.clip(db, -1, 1)
    return float(max(a, 1e-3)), float(b)
