"""Numerical training utilities shared by the classifiers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert logits to probabilities with a numerically stable softmax along ``axis``."""
    weights = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)


class Adam:
    """Adam optimiser that updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._moments = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        """Apply one update, given one gradient per parameter array."""
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._moments, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)


def fit_softmax(
    features: np.ndarray,
    targets: np.ndarray,
    steps: int,
    rate: float,
    weight_decay: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a softmax regression and return its weights and bias. Each row of ``targets`` is a class distribution."""
    feature_means = features.mean(axis=0)
    centred = features - feature_means
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    bias = np.zeros(targets.shape[1], np.float32)
    optimiser = Adam([weights, bias], rate)
    for _ in range(steps):
        errors = (softmax(centred @ weights + bias) - targets) / len(targets)
        optimiser.step(centred.T @ errors + weight_decay * weights, errors.sum(axis=0))
    return weights.astype(np.float64), (bias - feature_means @ weights).astype(
        np.float64
    )
