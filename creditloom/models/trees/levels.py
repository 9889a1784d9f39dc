"""Vectorized, task-local splitting of many nodes of one tree, using the same rules as :meth:`TreeConfig.best_splits`.

Most nodes of an unpruned tree contain only a few rows, so histograms are built only for a node's candidate
features, and only non-empty bins are evaluated.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from creditloom.models.trees.growth import TreeConfig
from creditloom.models.trees.pieces import LEAF

# A packed count stores the total weight in its low bits and the paid weight in its high bits, so one sum yields both.
# It is exact as a double as long as the total weight is below MAX_WEIGHT.
_WEIGHT_BITS = 26
MAX_WEIGHT = 2**_WEIGHT_BITS


def unpack_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack counts into the total weight and the weight of paid rows."""
    return (counts & MAX_WEIGHT - 1).astype(float), (counts >> _WEIGHT_BITS).astype(
        float
    )


class TreeLevel(NamedTuple):
    """A batch of ``nodes`` at one depth, with the per-node ``totals`` of their rows' packed ``counts``.

    ``slots`` holds each row's index into ``nodes``, and ``starts`` its offset in the flattened bin matrix.
    """

    nodes: np.ndarray
    totals: np.ndarray
    slots: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, root: int, weights: np.ndarray, status: np.ndarray, num_features: int
    ) -> TreeLevel:
        """Create a level with a single root node that contains all rows."""
        counts = weights * (status * float(MAX_WEIGHT) + 1)
        rows = np.arange(len(weights))
        return cls(
            np.array([root]),
            np.array([int(counts.sum())]),
            np.zeros_like(rows),
            rows * num_features,
            counts,
        )

    def only(self, mask: np.ndarray) -> TreeLevel:
        """Filter to the nodes selected by a boolean mask, along with their rows."""
        if mask.all():
            return self
        rows = np.flatnonzero(mask.take(self.slots))
        slots = (np.cumsum(mask) - 1).take(self.slots.take(rows))
        return TreeLevel(
            self.nodes[mask],
            self.totals[mask],
            slots,
            self.starts.take(rows),
            self.counts.take(rows),
        )

    def split(
        self, config: TreeConfig, tree: int, bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, TreeLevel]:
        """Split impure nodes, returning their features (``LEAF`` if unsplittable), split bins and the child level."""
        candidates, fallbacks = np.split(
            config.feature_order(tree, self.nodes), [config.features_per_split]
        )
        deltas, *split_stats = self._best_cuts(config, bins, candidates)
        best = deltas.argmin(axis=0), np.arange(len(self.nodes))
        can_split, (features, cuts, left_totals) = np.isfinite(deltas[best]), (
            arr[best] for arr in (candidates, *split_stats)
        )
        if len(fallbacks) and (unsplit := ~can_split).any():
            deltas, *split_stats = self.only(unsplit)._best_cuts(
                config, bins, fallbacks[:, unsplit]
            )
            best = np.isfinite(deltas).argmax(axis=0), np.arange(unsplit.sum())
            features[unsplit], cuts[unsplit], left_totals[unsplit] = (
                arr[best] for arr in (fallbacks[:, unsplit], *split_stats)
            )
            can_split[unsplit] = np.isfinite(deltas[best])

        slots = 2 * self.slots
        slots += self._bins_of(bins, features) > cuts.astype(np.uint8).take(self.slots)
        nodes = 2 * self.nodes[:, None] + [0, 1]
        totals = np.column_stack([left_totals, self.totals - left_totals])
        children = TreeLevel(
            nodes.ravel(), totals.ravel(), slots, self.starts, self.counts
        ).only(can_split.repeat(2))
        return np.where(can_split, features, LEAF), cuts * can_split, children

    def _bins_of(self, bins: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Look up each row's bin for the feature assigned to its node."""
        flat_indices = features.take(self.slots)
        flat_indices += self.starts
        return bins.take(flat_indices)

    def _best_cuts(
        self, config: TreeConfig, bins: np.ndarray, candidates: np.ndarray
    ) -> list[np.ndarray]:
        """Return the best split's impurity change, bin and packed left count for each candidate feature and node."""
        offsets = self.slots * config.bins
        size = len(self.nodes) * config.bins
        bin_counts = [
            np.bincount(offsets + self._bins_of(bins, features), self.counts, size)
            for features in candidates
        ]
        histograms = np.concatenate(bin_counts)
        nonempty_bins = np.flatnonzero(histograms > 0)
        histogram_ids = nonempty_bins // config.bins
        totals = np.tile(self.totals, len(candidates))
        left_counts = histograms.take(nonempty_bins).astype(np.int64).cumsum() - (
            totals.cumsum() - totals
        ).take(histogram_ids)
        (left, left_paid), (right, right_paid) = unpack_counts(
            left_counts
        ), unpack_counts(totals.take(histogram_ids) - left_counts)
        with np.errstate(invalid="ignore"):
            impurity = (left - left_paid) * left_paid / left + (
                right - right_paid
            ) * right_paid / right
        impurity[np.minimum(left, right) < config.min_leaf] = np.inf

        min_impurity = np.full(len(totals), np.inf)
        best = np.full(len(totals), len(nonempty_bins))
        np.minimum.at(min_impurity, histogram_ids, impurity)
        ties = np.flatnonzero(impurity == min_impurity.take(histogram_ids))
        np.minimum.at(best, histogram_ids.take(ties), ties)
        weight, paid = unpack_counts(totals)
        results = (
            min_impurity - (weight - paid) * paid / weight,
            nonempty_bins[best] % config.bins,
            left_counts[best],
        )
        return [arr.reshape(candidates.shape) for arr in results]
