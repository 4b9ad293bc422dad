"""Sparse linear weights learned by FTRL-proximal steps."""

from __future__ import annotations

import numpy as np


class FtrlWeights:
    """Weights for features that are either there or not.

    Each feature has its own learning rate, which falls with the gradients it has seen, and its
    weight stays zero until their sum passes ``l1``. The last feature, the bias, has no such bound.
    """

    def __init__(self, buckets: int, l1: float, alpha: float = 1.0, beta: float = 1.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.bias = buckets
        self.sums, self.squares = np.zeros(buckets + 1), np.zeros(buckets + 1)

    def at(self, features: np.ndarray) -> np.ndarray:
        sums = self.sums[features]
        over = np.abs(sums) - np.where(features == self.bias, 0, self.l1)
        rate = (self.beta + np.sqrt(self.squares[features])) / self.alpha + self.l2
        return np.where(over > 0, -np.sign(sums) * over / rate, 0)

    def step(self, features: np.ndarray, weights: np.ndarray, gradient: float) -> None:
        """Follow the loss's derivative by the score; ``weights`` are those the score was made of."""
        before = self.squares[features]
        after = before + gradient * gradient
        self.sums[features] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.alpha * weights
        self.squares[features] = after

    def all(self) -> np.ndarray:
        return self.at(np.arange(self.bias + 1)).astype(np.float32)
