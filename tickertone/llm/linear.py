"""Logistic regression over sparse binary features, fitted on a bounded set of rows."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def bucket(feature: str, size: int) -> int:
    """The hashed number of a feature, below ``size``, a power of two."""
    return zlib.crc32(feature.encode("utf-8", "surrogatepass")) & (size - 1)


class SparseRows:
    """Rows of feature numbers, stored end to end."""

    def __init__(self, rows: Sequence[np.ndarray]):
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.features = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(rows)), self.lengths)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.features], len(self.lengths))

    def back(self, errors: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.features, errors[self.row], size)


@dataclass
class LinearScorer:
    """Weights by feature number; a row's score is the logistic value of bias plus their sum."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[features].sum(), -50, 50))))


def fit(rows: Sequence[np.ndarray], targets: np.ndarray, size: int, swapped: dict[int, np.ndarray] | None = None,
        fairness: float = 1.0, decay: float = 1e-4, steps: int = 400, rate: float = 0.05) -> LinearScorer:
    """Minimize log loss to (soft) targets, plus ``fairness`` times the squared change of score under a swap.

    ``swapped`` holds, by row number, the features that the row has after the swap.
    Without rows the scorer gives one half for everything.
    """
    weights, bias = np.zeros(size), 0.0
    if not len(rows):
        return LinearScorer(weights, bias)
    data, swapped = SparseRows(rows), swapped or {}
    chosen = np.array(list(swapped), np.int64)
    other = SparseRows(list(swapped.values()))
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        score = data.dot(weights)
        error = (1 / (1 + np.exp(-np.clip(score + bias, -50, 50))) - targets) / len(rows)
        pull = np.zeros(len(rows))
        gradient = 2 * decay * weights
        if len(chosen):
            change = 2 * fairness * (score[chosen] - other.dot(weights)) / len(chosen)
            pull[chosen] = change
            gradient -= other.back(change, size)
        gradient = np.append(gradient + data.back(error + pull, size), error.sum())
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return LinearScorer(weights, float(bias))
