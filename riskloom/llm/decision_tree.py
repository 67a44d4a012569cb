"""A binary classification tree for small training sets, with vectorized prediction."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Internal node routing rows with ``feature`` <= ``threshold`` to ``low``. Leaves are bools."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def _gini_impurity(n_positives: np.ndarray, n_rows: np.ndarray | int) -> np.ndarray:
    return n_positives * (n_rows - n_positives) / n_rows


def _find_best_split(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, int, float]:
    """Return (impurity, feature, threshold) for the split with the lowest Gini impurity.

    Ties are broken by the lowest feature index.
    """
    best = (np.inf, 0, 0.0)
    for feature, column in enumerate(features.T):
        order = np.argsort(column)
        values = column[order]
        cum_pos = np.cumsum(labels[order])
        if len(splits := np.flatnonzero(np.diff(values))):
            low_gini = _gini_impurity(cum_pos[splits], splits + 1)
            gini = low_gini + _gini_impurity(
                cum_pos[-1] - cum_pos[splits], len(labels) - splits - 1
            )
            split = splits[gini.argmin()]
            best = min(
                best,
                (gini.min(), feature, float(values[split] + values[split + 1]) / 2),
            )
    return best


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_gain: float
) -> Tree:
    """Fit a tree, splitting while impurity weighted by row count drops by at least ``min_gain``."""
    impurity, feature, threshold = _find_best_split(features, labels)
    if not max_depth or _gini_impurity(labels.sum(), len(labels)) - impurity < min_gain:
        return bool(2 * labels.sum() > len(labels))
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_gain)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_low = features[:, tree.feature] <= tree.threshold
    labels = np.empty(len(features), bool)
    labels[is_low] = predict(tree.low, features[is_low])
    labels[~is_low] = predict(tree.high, features[~is_low])
    return labels
