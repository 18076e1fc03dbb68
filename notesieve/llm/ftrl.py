"""Sparse multinomial logistic regression with FTRL-Proximal (McMahan et al., 2013), and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 161)


class Example(NamedTuple):
    """A training example: a sparse vector with distinct ``features``, and its class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with an elastic-net penalty; ``l1`` zeroes uninformative weights."""

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 2
    seed: int = 1

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train on ``examples`` and return the weight matrix, one row per feature."""
        linear_accum, squared_accum = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for index in rng.permutation(len(examples)):
                features, values, label = examples[index]
                z = linear_accum.take(features, axis=0)
                n = squared_accum.take(features, axis=0)
                weights = self._leader(z, n)
                error = softmax(values @ weights)
                error[label] -= 1
                gradient = np.outer(values, error)
                squared_accum[features] = new_n = n + gradient**2
                linear_accum[features] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self._leader(linear_accum, squared_accum)

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties.

        As in the paper, ``z`` is the linear accumulator and ``n`` is the sum of squared gradients.
        """
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits, or 1 if there are none.

    As in Platt scaling, targets are smoothed for one unseen error, so an error-free sample does not yield certainty.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.sum(
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        )

    return float(min(_TEMPERATURES, key=log_loss))
