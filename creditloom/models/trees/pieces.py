"""Tree fragments: connected parts of a tree, held as NumPy arrays in a task and serialized as table rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Arrays are serialized as binary, so Spark copies them in bulk instead of processing each of the ``size`` nodes.
FRAGMENT_SCHEMA = "tree bigint, root bigint, size bigint, nodes binary, features binary, cuts binary, p_paid binary"
LEAF = -1
# Sentinel index for a node that is not in the fragment.
NOT_FOUND = -1
# Rows traverse a tree in batches of this size, so their arrays fit in the CPU cache.
ROWS_PER_BATCH = 32_768
# Number of levels to traverse before filtering out rows that have reached a leaf.
LEVELS_PER_STEP = 4

_DTYPES = ("int64", "int32", "int32", "float64")
_STORAGE_DTYPES = ("<i4", "<i4", "u1", "<f8")


class TreeFragment(NamedTuple):
    """Sorted node IDs with their splits and training paid rates. Bins up to and including a node's cut go left."""

    nodes: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    p_paid: np.ndarray

    @classmethod
    def joined(cls, fragments: Iterable[TreeFragment]) -> TreeFragment:
        """Merge zero or more fragments of the same tree into one, sorted by node ID."""
        empty = cls(*(np.empty(0, dtype) for dtype in _DTYPES))
        merged = cls(*map(np.concatenate, zip(empty, *fragments)))
        return merged.only(merged.nodes.argsort(kind="stable"))

    @classmethod
    def from_row(cls, table: pa.Table, row_index: int) -> TreeFragment:
        """Deserialize one row of a table with ``FRAGMENT_SCHEMA``."""
        arrays = (
            np.frombuffer(table[name][row_index].as_buffer(), dtype)
            for name, dtype in zip(cls._fields, _STORAGE_DTYPES)
        )
        return cls(*(values.astype(dtype) for values, dtype in zip(arrays, _DTYPES)))

    def as_row(self, tree: int) -> pa.Table:
        """Serialize to a single-row table. This is the inverse of :meth:`from_row`."""
        packed = {
            name: [values.astype(dtype).tobytes()]
            for name, values, dtype in zip(self._fields, self, _STORAGE_DTYPES)
        }
        return pa.table(
            {
                "tree": [tree],
                "root": self.nodes[:1],
                "size": [len(self.nodes)],
                **packed,
            }
        )

    def only(self, indexer: np.ndarray) -> TreeFragment:
        """Select nodes by index array or boolean mask."""
        return TreeFragment(*(values[indexer] for values in self))

    def leaves(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf index for each of the ``rows``, or ``NOT_FOUND``. ``bins`` has shape (rows, features)."""
        # Leaves point to themselves, as does an extra trailing sentinel entry, which ``NOT_FOUND`` (-1) indexes.
        split_indices = np.flatnonzero(
            is_split := np.append(self.features != LEAF, False)
        )
        children = (
            np.append(np.arange(len(self.nodes)), NOT_FOUND).repeat(2).reshape(-1, 2)
        )
        children[split_indices] = find_node_indices(
            self.nodes, 2 * self.nodes[split_indices, None] + [0, 1]
        )
        features = np.append(self.features.clip(0), 0)
        cuts = np.append(self.cuts, 0).astype(np.uint8)
        leaf_indices = np.full(len(rows), find_node_indices(self.nodes, 1))
        for start in range(0, len(rows), ROWS_PER_BATCH):
            active = np.arange(start, min(start + ROWS_PER_BATCH, len(rows)))
            offsets = rows[active] * bins.shape[1]
            node_indices = leaf_indices[active]
            while len(active):
                for _ in range(LEVELS_PER_STEP):
                    goes_right = bins.take(
                        offsets + features.take(node_indices)
                    ) > cuts.take(node_indices)
                    node_indices = children.take(2 * node_indices + goes_right)
                leaf_indices[active], remaining = node_indices, np.flatnonzero(
                    is_split.take(node_indices)
                )
                active = active.take(remaining)
                offsets = offsets.take(remaining)
                node_indices = node_indices.take(remaining)
        return leaf_indices

    def divide(
        self, bins: np.ndarray, rows: np.ndarray, target_nodes: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route ``rows`` through this tree top, yielding each non-empty node directly below it with its rows.

        ``bins`` has shape (features, rows). If ``target_nodes`` is given, only the paths to those nodes are followed.
        """
        splits = dict(
            zip(self.nodes.tolist(), zip(self.features.tolist(), self.cuts.tolist()))
        )
        stack = [(1, rows)]
        path_nodes = (
            None
            if target_nodes is None
            else {
                node >> shift
                for node in target_nodes.tolist()
                for shift in range(node.bit_length())
            }
        )
        while stack:
            node, rows = stack.pop()
            if path_nodes is not None and node not in path_nodes:
                continue
            if node not in splits and len(rows):
                yield node, rows
            elif len(rows) and splits[node][0] != LEAF:
                feature, cut = splits[node]
                goes_right = bins[feature].take(rows) > cut
                stack += [
                    (2 * node, rows.compress(~goes_right)),
                    (2 * node + 1, rows.compress(goes_right)),
                ]


def empty_fragment_table() -> pa.Table:
    """Return an empty table with ``FRAGMENT_SCHEMA``."""
    int_fields = dict.fromkeys(["tree", "root", "size"], pa.int64())
    return pa.schema(
        int_fields | dict.fromkeys(TreeFragment._fields, pa.binary())
    ).empty_table()


def find_node_indices(sorted_nodes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the index of each node in ``sorted_nodes``, or ``NOT_FOUND`` if it is absent."""
    indices = np.searchsorted(sorted_nodes, nodes)
    return np.where(np.append(sorted_nodes, 0)[indices] == nodes, indices, NOT_FOUND)
