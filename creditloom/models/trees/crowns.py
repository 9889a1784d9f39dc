"""Level-wise training of a small tree from histograms aggregated across the cluster.

Features may have missing values. Each feature is evaluated on its non-missing rows, and rows missing
the split feature follow surrogate splits (Breiman, Friedman, Olshen and Stone, 1984, section 5.3).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np

from creditloom.models.blocks import RowBlocks
from creditloom.models.trees.growth import MAX_DEPTH, TreeConfig, encode


class SplitRule(NamedTuple):
    """Routes values above the threshold to the upper child, or to the lower child if ``reversed`` is set.

    ``agreeing`` counts the node's training rows that have the primary split feature and that this rule
    routes to the same child as the primary split.
    """

    feature: int
    threshold: float
    reversed: bool
    agreeing: int


class NodeSplit(NamedTuple):
    """A primary split and its surrogates, best first. Rows missing all their features go to the larger of ``sides``."""

    questions: list[SplitRule]
    sides: tuple[int, int]

    @property
    def upper_is_larger(self) -> bool:
        return self.sides[1] > self.sides[0]

    def sends_up(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the rows routed to the upper child. Missing values are NaN."""
        upper_mask = np.full(len(values), self.upper_is_larger)
        for feature, threshold, is_reversed, _ in reversed(self.questions):
            upper_mask = np.where(
                np.isnan(values[:, feature]),
                upper_mask,
                (values[:, feature] > threshold) != is_reversed,
            )
        return upper_mask


@dataclass
class TreeTop:
    """The splits in a tree's top levels, and the unpaid and paid row counts for each node."""

    forks: dict[int, NodeSplit] = field(default_factory=dict)
    counts: dict[int, np.ndarray] = field(default_factory=dict)


def grow_tree_top(
    blocks: RowBlocks,
    growth: TreeConfig,
    should_split: Callable[[TreeTop, int], bool],
    max_surrogates: int,
) -> TreeTop:
    """Grow a small tree from blocks of status and features, splitting only the nodes that ``should_split`` accepts.

    Each level takes one pass to choose its splits and, unless ``max_surrogates`` is 0, another to find surrogates.
    """
    tree, level_nodes = TreeTop(), [1]
    while level_nodes:
        by_status = blocks.sum(
            partial(_count_by_status, growth, tree.forks, level_nodes)
        )
        tree.counts |= dict(zip(level_nodes, by_status[:, :, 0].sum(axis=1).T))
        non_missing, split_nodes = by_status[:, :-1], []
        best_splits = growth.best_splits(non_missing, 0, np.array(level_nodes))
        for i, (node, feature, split_bin, is_valid) in enumerate(
            zip(level_nodes, *best_splits)
        ):
            if is_valid and node < 2 ** MAX_DEPTH and should_split(tree, node):
                child_sizes = tuple(
                    int(side.sum())
                    for side in np.hsplit(
                        non_missing[:, :, feature, i], [split_bin + 1]
                    )
                )
                primary_rule = SplitRule(
                    int(feature),
                    float(growth.thresholds[feature][split_bin]),
                    False,
                    sum(child_sizes),
                )
                tree.forks[node] = NodeSplit([primary_rule], child_sizes)
                split_nodes.append(node)
        if split_nodes and max_surrogates:
            by_side = blocks.sum(
                partial(_count_by_side, growth, tree.forks, split_nodes)
            )[:, :-1]
            for i, node in enumerate(split_nodes):
                surrogates = _find_surrogate_splits(
                    tree.forks[node], by_side[..., i], growth.thresholds
                )
                tree.forks[node].questions.extend(surrogates[:max_surrogates])
        level_nodes = [
            child for node in split_nodes for child in (2 * node, 2 * node + 1)
        ]
    return tree


def _find_surrogate_splits(
    split: NodeSplit, by_side: np.ndarray, thresholds: list[np.ndarray]
) -> list[SplitRule]:
    """Return each other feature's best surrogate if it beats the majority rule, sorted by descending agreement."""
    candidates = []
    for feature, edges in enumerate(thresholds):
        if feature != split.questions[0].feature and len(edges):
            lower, upper = by_side[:, :, feature].cumsum(axis=1)
            agreement = np.array(
                [lower + upper[-1] - upper, upper + lower[-1] - lower]
            )[:, : len(edges)]
            is_reversed, split_bin = np.unravel_index(
                agreement.argmax(), agreement.shape
            )
            candidates.append(
                SplitRule(
                    feature,
                    float(edges[split_bin]),
                    bool(is_reversed),
                    int(agreement.max()),
                )
            )
    return sorted(
        (rule for rule in candidates if rule.agreeing > max(split.sides)),
        key=lambda rule: -rule.agreeing,
    )


def _rows_by_node(
    forks: dict[int, NodeSplit], block: np.ndarray, node: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node with the rows of the block that are routed to it."""
    yield node, block
    if node in forks:
        upper_mask = forks[node].sends_up(block[:, 1:])
        yield from _rows_by_node(forks, block[~upper_mask], 2 * node)
        yield from _rows_by_node(forks, block[upper_mask], 2 * node + 1)


def _count_by_status(
    growth: TreeConfig, forks: dict[int, NodeSplit], nodes: list[int], block: np.ndarray
) -> np.ndarray:
    node_rows = dict(_rows_by_node(forks, block))
    return np.stack(
        [
            _build_histogram(growth, node_rows[node][:, 1:], node_rows[node][:, 0])
            for node in nodes
        ],
        axis=3,
    )


def _count_by_side(
    growth: TreeConfig, forks: dict[int, NodeSplit], nodes: list[int], block: np.ndarray
) -> np.ndarray:
    """Build histograms by split side, skipping rows that lack the primary feature, as their agreement is undefined."""
    node_rows = dict(_rows_by_node(forks, block))
    histograms = []
    for node in nodes:
        values = node_rows[node][:, 1:]
        values = values[~np.isnan(values[:, forks[node].questions[0].feature])]
        histograms.append(
            _build_histogram(growth, values, forks[node].sends_up(values))
        )
    return np.stack(histograms, axis=3)


def _build_histogram(
    growth: TreeConfig, values: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Count rows by binary class, bin and feature. An extra last bin holds the missing values."""
    counts = np.zeros((2, growth.bins + 1, values.shape[1]))
    bins = np.where(
        np.isnan(values), np.intp(growth.bins), encode(growth.thresholds, values).T
    )
    np.add.at(
        counts, (classes.astype(np.intp)[:, None], bins, np.arange(values.shape[1])), 1
    )
    return counts
