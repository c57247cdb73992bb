"""Sparse multinomial logistic regression with FTRL-Proximal, calibrated by temperature scaling.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013), and Guo et al., "On
Calibration of Modern Neural Networks" (2017).
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# A sparse vector: unique feature indices and their values.
Vector = tuple[np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with elastic-net regularisation and per-coordinate learning rates.

    Attributes:
        alpha, beta: A weight's learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        l1: L1 penalty. A weight stays at exactly zero until its accumulated gradient exceeds this.
        l2: L2 penalty, which shrinks the non-zero weights.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def fit(
        self, examples: Iterable[tuple[Vector, int]], features: int, classes: int
    ) -> np.ndarray:
        """Train on (vector, label) pairs in order and return weights with one row per feature."""
        # As in McMahan et al., z accumulates adjusted gradients and n squared gradients.
        z, n = np.zeros((2, features, classes), np.float32)
        for (indices, values), label in examples:
            active_z = z.take(indices, axis=0)
            active_n = n.take(indices, axis=0)
            weights = self._leader(active_z, active_n)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradients = np.outer(values, errors)
            updated_n = active_n + gradients**2
            sigma = (np.sqrt(updated_n) - np.sqrt(active_n)) / self.alpha
            z[indices], n[indices] = active_z + gradients - sigma * weights, updated_n
        return self._leader(z, n)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        denominator = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / denominator


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out rows, or 1 if there are none.

    As in Platt scaling, targets are smoothed with one pseudocount per class, so that perfect
    accuracy on the held-out rows does not drive the temperature to zero.
    """
    num_rows, num_classes = logits.shape
    if not num_rows or num_classes < 2:
        return 1.0
    targets = (num_rows * np.eye(num_classes)[labels] + 1) / (num_rows + num_classes)
    low, high = 0.01, 100.0
    # The loss is convex in 1 / temperature, so bisect on the sign of its gradient.
    while high / low > 1 + 1e-6:
        mid = (low * high) ** 0.5
        is_overconfident = np.sum((softmax(logits / mid) - targets) * logits) > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return low
