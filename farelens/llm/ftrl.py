"""Sparse multinomial logistic regression with probability calibration.

Weights are trained with FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
Calibration uses temperature scaling (Guo et al., "On calibration of modern neural networks", 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from farelens.llm.text import offsets_to_segment_ids
from farelens.llm.tfidf import NUM_TERMS, SparseRows

_TEMPERATURES = np.geomspace(0.05, 20, 121)

# Label smoothing: the fraction of labels assumed random, to avoid overconfidence on an error-free sample.
_LABEL_NOISE = 0.001


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer hyperparameters. ``l1`` and ``l2`` are the elastic-net penalties; ``l1`` induces sparsity."""

    l1: float = 0.005
    l2: float = 0.01
    learning_rate: float = 2.0
    smoothing: float = 0.02
    epochs: int = 20

    def fit(
        self, batches: Sequence[tuple[SparseRows, np.ndarray]], classes: int
    ) -> np.ndarray:
        """Train on mini-batches of feature vectors and class indices, and return the term-by-class weight matrix."""
        z, sq_grad_sum = np.zeros((2, NUM_TERMS, classes))
        for _ in range(self.epochs):
            for features, labels in batches:
                terms, local_terms = np.unique(features.terms, return_inverse=True)
                old_z = z[terms]
                old_sq_grad_sum = sq_grad_sum[terms]
                weights = self._leader(old_z, old_sq_grad_sum)
                errors = softmax(features._replace(terms=local_terms).times(weights))
                errors[np.arange(len(labels)), labels] -= 1
                grad_contribs = (
                    errors.T[:, offsets_to_segment_ids(features.offsets)]
                    * features.values
                )
                gradient = np.column_stack(
                    [
                        np.bincount(local_terms, contrib, len(terms))
                        for contrib in grad_contribs
                    ]
                )
                sq_grad_sum[terms] = new_sq_grad_sum = old_sq_grad_sum + gradient**2
                sigma = (
                    np.sqrt(new_sq_grad_sum) - np.sqrt(old_sq_grad_sum)
                ) / self.learning_rate
                z[terms] = old_z + gradient - sigma * weights
        return self._leader(z, sq_grad_sum)

    def _leader(self, z: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        """Compute the weights that minimize the cumulative linearized loss plus the regularization terms."""
        quadratic_coef = (
            self.smoothing + np.sqrt(sq_grad_sum)
        ) / self.learning_rate + self.l2
        return (np.clip(z, -self.l1, self.l1) - z) / quadratic_coef


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy on held-out labels. Returns 1 if there are none."""
    if len(labels) == 0:
        return 1.0
    target_logits = (1 - _LABEL_NOISE) * logits[
        np.arange(len(labels)), labels
    ] + _LABEL_NOISE * logits.mean(axis=1)

    def cross_entropy(temperature: float) -> float:
        return np.mean(
            np.logaddexp.reduce(logits / temperature, axis=1)
            - target_logits / temperature
        )

    return float(min(_TEMPERATURES, key=cross_entropy))
