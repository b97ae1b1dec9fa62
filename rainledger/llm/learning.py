"""Shared utilities for the lightweight NumPy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float):
        self._weights = weights
        self._rate = rate
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for weight, first_moment, second_moment, grad in zip(
            self._weights, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
