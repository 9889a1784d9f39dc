"""Spatial partitioning into regions with similar point counts, using a k-d tree (Bentley, 1975)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class _SplitNode(NamedTuple):
    axis: int
    position: float
    below: _SplitNode | int
    above: _SplitNode | int


class SpatialPartitioner:
    """A k-d tree whose leaves cover the whole space, each with at least ``min_leaf_size`` points if enough exist."""

    def __init__(self, points: np.ndarray, min_leaf_size: int):
        self.members: list[np.ndarray] = []
        self._root = self._halve(points, np.arange(len(points)), min_leaf_size)

    def visit(
        self, query_points: np.ndarray, radius: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region's ID and the indices of the ``query_points`` inside it, or within ``radius`` of it."""
        # Each entry tracks the squared distance to the node's bounding box, per row and axis.
        stack = [
            (self._root, np.arange(len(query_points)), np.zeros_like(query_points))
        ]
        while stack:
            node, indices, sq_distances = stack.pop()
            if isinstance(node, int):
                yield node, indices
                continue
            offsets = query_points[indices, node.axis] - node.position
            for child, inside in (
                (node.below, offsets <= 0),
                (node.above, offsets > 0),
            ):
                child_sq_distances = sq_distances.copy()
                child_sq_distances[~inside, node.axis] = offsets[~inside] ** 2
                in_range = (
                    inside
                    if radius is None
                    else child_sq_distances.sum(axis=1) <= radius[indices] ** 2
                )
                if in_range.any():
                    stack.append(
                        (child, indices[in_range], child_sq_distances[in_range])
                    )

    def _halve(
        self, points: np.ndarray, indices: np.ndarray, min_leaf_size: int
    ) -> _SplitNode | int:
        """Split recursively at the median of the highest-variance axis where ties leave both sides large enough."""
        for axis in (
            np.argsort(-points[indices].var(axis=0))
            if len(indices) >= 2 * min_leaf_size
            else []
        ):
            values = points[indices, axis]
            median = np.median(values)
            for below in (values <= median, values < median):
                if min_leaf_size <= below.sum() <= len(indices) - min_leaf_size:
                    low = values[below].max()
                    high = values[~below].min()
                    children = [
                        self._halve(points, indices[mask], min_leaf_size)
                        for mask in (below, ~below)
                    ]
                    return _SplitNode(
                        axis, min((low + high) / 2, np.nextafter(high, low)), *children
                    )
        self.members.append(indices)
        return len(self.members) - 1
