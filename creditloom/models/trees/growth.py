"""Node splitting rules shared by distributed passes and task-local training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from creditloom.functions.sql import exprs
from creditloom.models.draws import splitmix64
from creditloom.models.trees.pieces import ROWS_PER_BATCH
from creditloom.operators.columns import unpivot_columns
from creditloom.operators.quantiles import ColumnRange, exact_percentiles
from creditloom.operators.sampling import SEED

MAX_DEPTH = 30
UNPAID, PAID = 0, 1
# Hundreds of quantiles are refined at once, so each uses a coarser histogram than a single quantile would.
BINS_PER_QUANTILE = 1_024

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class BestSplits(NamedTuple):
    """Per node: the split feature, the last bin sent to the left child, and whether a valid split exists."""

    feature: np.ndarray
    cut: np.ndarray
    possible: np.ndarray


@dataclass(frozen=True)
class TreeConfig:
    """Tree training parameters. ``thresholds`` holds the upper bin edges of each feature, at most 255 per feature."""

    thresholds: list[np.ndarray]
    features_per_split: int
    trees: int = 1
    bootstrap: bool = False
    min_leaf: int = 1
    seed: int = SEED

    @property
    def bins(self) -> int:
        return max(map(len, self.thresholds)) + 1

    def weights(self, tree: int, hashes: np.ndarray) -> np.ndarray:
        """Return each row's sample weight for a tree: its bootstrap count, or 1 without bootstrapping."""
        return (
            bootstrap_weights(self.seed, tree, hashes)
            if self.bootstrap
            else np.ones(len(hashes), np.uint8)
        )

    def feature_order(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Return a random feature permutation per node, one column each, that is the same on the driver and in any task."""
        num_features = len(self.thresholds)
        return _random_bits(
            self.seed, tree, nodes * num_features + np.arange(num_features)[:, None]
        ).argsort(axis=0)

    def histograms(
        self,
        bins: np.ndarray,
        status: np.ndarray,
        weights: np.ndarray | None = None,
        node_indices: np.ndarray | int = 0,
        num_nodes: int = 1,
    ) -> np.ndarray:
        """Sum row weights by status, bin, feature and node. ``node_indices`` maps each row to its node."""
        shape, weights = (2, self.bins, num_nodes), (
            np.ones(len(status)) if weights is None else weights.astype(float)
        )
        offsets = status.astype(np.intp) * (self.bins * num_nodes) + node_indices
        counts = (
            np.bincount(
                offsets + feature_bins * np.intp(num_nodes), weights, math.prod(shape)
            )
            for feature_bins in bins
        )
        return np.stack([count.reshape(shape) for count in counts], axis=2, dtype=float)

    def best_splits(
        self, histograms: np.ndarray, tree: int, nodes: np.ndarray
    ) -> BestSplits:
        """Find the split with the largest Gini impurity decrease for each node. Pure nodes are not split.

        Each feature is evaluated on the rows where it is not null. A node considers the first ``features_per_split``
        features in its :meth:`feature_order`. If none has a valid split, it falls back to the next one that does.
        """
        unpaid, paid = histograms.cumsum(axis=1)
        left_weight = unpaid + paid
        right_weight = left_weight[-1] - left_weight
        with np.errstate(invalid="ignore"):
            impurity = (
                unpaid * paid / left_weight
                + (unpaid[-1] - unpaid) * (paid[-1] - paid) / right_weight
            )
            parent_impurity = unpaid[-1] * paid[-1] / left_weight[-1]
        impurity[np.minimum(left_weight, right_weight) < self.min_leaf] = np.inf

        ranks = np.arange(len(self.thresholds))[:, None]
        node_indices = np.arange(len(nodes))
        order = self.feature_order(tree, nodes)
        deltas = np.where(
            parent_impurity > 0, impurity.min(axis=0) - parent_impurity, np.inf
        )[order, node_indices]
        deltas[
            ranks
            > np.maximum(
                np.isfinite(deltas).argmax(axis=0), self.features_per_split - 1
            )
        ] = np.inf
        feature = order[deltas.argmin(axis=0), node_indices]
        return BestSplits(
            feature,
            impurity[:, feature, node_indices].argmin(axis=0),
            np.isfinite(deltas.min(axis=0)),
        )


def row_hash(seed: int, keys: Sequence[str]) -> str:
    """Return the SQL expression for the hash that determines a row's weight in every bootstrap sample."""
    return f"xxhash64({', '.join([str(seed), *keys])})"


def bootstrap_weights(seed: int, tree: int, hashes: np.ndarray) -> np.ndarray:
    """Return each row's count in a tree's bootstrap sample, as a Poisson draw that is deterministic across passes."""
    weights = np.zeros(len(hashes), np.uint8)
    for start in range(0, len(hashes), ROWS_PER_BATCH):
        batch = slice(start, start + ROWS_PER_BATCH)
        weights[batch] = (
            _random_bits(seed, tree, hashes[batch]) / 2.0**64 > _POISSON_CDF[:, None]
        ).sum(axis=0, dtype=np.uint8)
    return weights


def _random_bits(seed: int, tree: int, values: np.ndarray) -> np.ndarray:
    """Return 64 pseudorandom bits per value, determined only by the seed, the tree and that value."""
    return splitmix64(
        splitmix64(np.array([tree + (seed << 32)])) + values.astype(np.uint64)
    )


def encode(thresholds: Sequence[Sequence[float]], values: np.ndarray) -> np.ndarray:
    """Convert values to bin indices, returning an array of shape (features, rows)."""
    return np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, values.T)],
        np.uint8,
    )


def candidate_thresholds(
    train_df: DataFrame, features: Sequence[str], num_bins: int
) -> list[np.ndarray]:
    """Return the distinct exact quantiles of each feature, computed over all its non-null values."""
    values_df = (
        unpivot_columns(train_df, features).dropna().selectExpr("*", "1 AS weight")
    )
    ranges = (
        values_df.groupBy("column_name")
        .agg(*exprs("count(value)", "min(value)", "max(value)"))
        .collect()
    )
    probabilities = [edge / num_bins for edge in range(1, num_bins)]
    quantiles = exact_percentiles(
        values_df, map(ColumnRange._make, ranges), probabilities, BINS_PER_QUANTILE
    )
    return [np.unique(quantiles.get(feature, [])) for feature in features]
