"""A second-order factorization machine (Rendle, 2010) for binary classification of sparse data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse feature vector: (unique indices, values).
Features = tuple[np.ndarray, np.ndarray]

_LEARNING_RATE = 0.3
_REGULARIZATION = 1e-3
_INIT_SCALE = 0.02


@dataclass
class FactorizationMachine:
    """A weight and latent vector per feature, with dot products modelling pairwise interactions."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[Features],
        labels: Sequence[int],
        num_features: int,
        rank: int,
        epochs: int,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimise L2-regularized log loss with AdaGrad. Unseen features have no effect."""
        rng = np.random.default_rng(seed)
        prior_odds = (sum(labels) + 1) / (len(labels) - sum(labels) + 1)
        params = np.zeros((num_features, 1 + rank), np.float32)
        model = cls(math.log(prior_odds), params[:, 0], params[:, 1:])
        for indices, _ in examples:
            model.factors[indices] = rng.normal(0, _INIT_SCALE, (len(indices), rank))
        grad_sq_sum = np.ones_like(params)
        for _ in range(epochs):
            for row in rng.permutation(len(examples)):
                indices, values = examples[row]
                error = model.probability(indices, values) - labels[row]
                scaled = model.factors[indices] * values[:, None]
                partials = np.column_stack(
                    [np.ones_like(values), scaled.sum(axis=0) - scaled]
                )
                gradient = (
                    error * values[:, None] * partials
                    + _REGULARIZATION * params[indices]
                )
                grad_sq_sum[indices] += gradient**2
                params[indices] -= (
                    _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[indices])
                )
        return model

    def log_odds(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Compute log odds in linear time: interactions = (square of sum - sum of squares) / 2."""
        scaled = self.factors[indices] * values[:, None].astype(float)
        interactions = (
            np.square(scaled.sum(axis=0)).sum() - np.square(scaled).sum()
        ) / 2
        return self.bias + float(
            (self.weights[indices] * values).sum(dtype=float) + interactions
        )

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        return (1 + math.tanh(self.log_odds(indices, values) / 2)) / 2
