"""Two-way factorization machines over sparse binary features.

A row's score is bias + sum of its features' weights + sum over feature pairs
of the dot product of their factors. The pair sum is computed in linear time
as half of (squared sum of factors - sum of squared factors).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # features x rank

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row; row i has features[bounds[i]:bounds[i + 1]]."""
        weights = _row_sums(self.weights[features], bounds)
        factors = self.factors[features]
        pairs = (_row_sums(factors, bounds) ** 2 - _row_sums(factors**2, bounds)).sum(1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + weights + pairs, -30, 30)))


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def fit(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    size: int,
    rank: int = 4,
    epochs: int = 30,
    rate: float = 0.1,
    penalty: float = 1e-4,
    batch: int = 256,
    seed: int = 1,
) -> FactorizationMachine:
    """Fit by mini-batch AdaGrad on the log loss."""
    random = np.random.default_rng(seed)
    n = len(labels)
    share = min(max(labels.mean() if n else 0.5, 1 / (n + 2)), 1 - 1 / (n + 2))
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size), random.normal(0, 0.01, (size, rank)))
    steps = [1e-8, np.full(size, 1e-8), np.full((size, rank), 1e-8)]
    for _ in range(epochs if n else 0):
        order = random.permutation(n)
        for rows in np.split(order, range(batch, n, batch)):
            lengths = bounds[rows + 1] - bounds[rows]
            ends = np.append(0, np.cumsum(lengths))
            taken = features[np.repeat(bounds[rows] - ends[:-1], lengths) + np.arange(ends[-1])]
            error = (model.scores(taken, ends) - labels[rows]) / len(rows)
            each = np.repeat(error, lengths)
            factors = model.factors[taken]
            sums = np.repeat(_row_sums(factors, ends), lengths, axis=0)
            slopes = [
                error.sum(),
                np.bincount(taken, each, size) + penalty * model.weights,
                np.stack([np.bincount(taken, g, size) for g in (each[:, None] * (sums - factors)).T], 1)
                + penalty * model.factors,
            ]
            steps = [s + g**2 for s, g in zip(steps, slopes)]
            model.bias -= rate * slopes[0] / np.sqrt(steps[0])
            model.weights -= rate * slopes[1] / np.sqrt(steps[1])
            model.factors -= rate * slopes[2] / np.sqrt(steps[2])
    return model
