"""Gradient-boosted trees (Friedman, 2001) that are fitted on a small table and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from creditloom.functions.sql import literal
from creditloom.llm.optimiser import sigmoid

LEARNING_RATE = 0.5
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 0.5


class Split(NamedTuple):
    """A tree node that routes rows with feature <= threshold to ``low``. Each child is a split or a leaf value."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log odds of label 1."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, n_trees: int, depth: int
    ) -> BoostedTrees:
        """Fit trees sequentially, each as one Newton step on the current ensemble's logistic loss."""
        binned = [np.unique(column, return_inverse=True) for column in features.T]
        trees, logits = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = sigmoid(logits)
            trees.append(
                _grow_tree(
                    binned,
                    np.arange(len(labels)),
                    probs - labels,
                    probs * (1 - probs),
                    depth,
                )
            )
            logits += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def logits(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)

    def sql(self, columns: Sequence[str]) -> str:
        """Return a SQL expression that computes :meth:`logits` from the given feature columns."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return literal(node)
            return f"IF({columns[node.feature]} <= {literal(node.threshold)}, {to_sql(node.low)}, {to_sql(node.high)})"

        return " + ".join(map(to_sql, self.trees))


def _grow_tree(
    binned: list, rows: np.ndarray, grads: np.ndarray, hessians: np.ndarray, depth: int
) -> Split | float:
    grad_sum = grads[rows].sum()
    hess_sum = hessians[rows].sum()
    best_score = grad_sum**2 / (hess_sum + LEAF_L2_PENALTY) + MIN_GAIN
    best_split = None
    for feature, (values, bins) in enumerate(binned if depth else []):
        low_grad, low_hess = (
            np.bincount(bins[rows], weights[rows]).cumsum()[:-1]
            for weights in (grads, hessians)
        )
        scores = low_grad**2 / (low_hess + LEAF_L2_PENALTY)
        scores += (grad_sum - low_grad) ** 2 / (hess_sum - low_hess + LEAF_L2_PENALTY)
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            split_bin = scores.argmax()
            best_split = (
                feature,
                float(values[split_bin : split_bin + 2].mean()),
                bins[rows] <= split_bin,
            )
    if best_split is None:
        return float(-LEARNING_RATE * grad_sum / (hess_sum + LEAF_L2_PENALTY))
    feature, threshold, low_mask = best_split
    children = (
        _grow_tree(binned, rows[mask], grads, hessians, depth - 1)
        for mask in (low_mask, ~low_mask)
    )
    return Split(feature, threshold, *children)


def _predict_tree(node: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(node, Split):
        return np.full(len(features), node)
    low_mask = features[:, node.feature] <= node.threshold
    return np.where(
        low_mask, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )
