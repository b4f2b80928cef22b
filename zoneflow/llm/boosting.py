"""Small gradient-boosted trees that are applied as Spark column expressions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Split:
    """Rows with ``feature`` up to ``limit`` go left; a side is another split or a value."""

    feature: int
    limit: float
    left: "Split | float"
    right: "Split | float"


def _grow(x: np.ndarray, n: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, rate: float) -> Split | float:
    """The tree that lowers the logistic loss most, level by level."""
    value = rate * gradient.sum() / (weight.sum() + 1.0)
    best = (1e-6, 0, 0.0)
    base = gradient.sum() ** 2 / (weight.sum() + 1.0)
    for f in range(x.shape[1]) if depth else ():
        for limit in np.unique(np.quantile(x[:, f], np.linspace(0, 1, 17)[:-1], method="inverted_cdf", weights=n)) if len(x) else ():
            low = x[:, f] <= limit
            g, w = gradient[low].sum(), weight[low].sum()
            gain = g * g / (w + 1.0) + (gradient.sum() - g) ** 2 / (weight.sum() - w + 1.0) - base
            if gain > best[0]:
                best = (gain, f, float(limit))
    if best[0] <= 1e-6:
        return float(value)
    low = x[:, best[1]] <= best[2]
    return Split(best[1], best[2], _grow(x[low], n[low], gradient[low], weight[low], depth - 1, rate),
                 _grow(x[~low], n[~low], gradient[~low], weight[~low], depth - 1, rate))


def _apply(tree: Split | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(x), tree)
    return np.where(x[:, tree.feature] <= tree.limit, _apply(tree.left, x), _apply(tree.right, x))


def fit_trees(x: np.ndarray, y: np.ndarray, n: np.ndarray, rounds: int = 12, depth: int = 2, rate: float = 0.5) -> list[Split | float]:
    """Boost ``rounds`` trees for the log-odds of ``y``, the share of true ones among the ``n`` rows with features ``x``."""
    trees, odds = [], np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        trees.append(_grow(x, n, n * (y - p), n * p * (1 - p), depth, rate))
        odds += _apply(trees[-1], x)
    return trees


def log_odds(trees: list[Split | float], x: np.ndarray) -> np.ndarray:
    return sum((_apply(t, x) for t in trees), np.zeros(len(x)))


def as_column(tree: Split | float, features: Column) -> Column:
    """The tree's value for an array of features."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    return (F.when(F.get(features, F.lit(tree.feature)) <= tree.limit, as_column(tree.left, features))
            .otherwise(as_column(tree.right, features)))
