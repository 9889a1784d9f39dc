"""Distributed training of unpruned trees from a single checkpointed table of binned rows.

Bootstrap samples are never materialized: a row's weight in a tree is recomputed from its hash when needed.
The tree tops (``crowns``) of many trees are grown in shared histogram passes. The remaining subtrees are then built
in waves of a few tree groups (``teams``). Each row is shuffled once per group and shared by that group's trees,
so no shuffle holds more than a few copies of the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditloom.models.blocks import as_matrix, choose_num_partitions
from creditloom.models.trees.forest import Forest
from creditloom.models.trees.growth import (
    MAX_DEPTH,
    TreeConfig,
    candidate_thresholds,
    encode,
    row_hash,
)
from creditloom.models.trees.levels import MAX_WEIGHT, TreeLevel, unpack_counts
from creditloom.models.trees.pieces import (
    LEAF,
    FRAGMENT_SCHEMA,
    ROWS_PER_BATCH,
    TreeFragment,
    empty_fragment_table,
)
from creditloom.operators.columns import union_all
from creditloom.operators.sampling import SEED
from creditloom.runtime import (
    checkpoint,
    get_parallelism,
    map_concurrently,
    materialize,
)

FOREST_SIZE = 500
ROWS_PER_SUBTREE = 250_000
FEWEST_ROWS_PER_TASK = 20_000
ROWS_PER_TASK = 2_000_000
# Each wave shuffles this many copies of the binned table, or more if needed to keep every core busy.
TEAMS_PER_WAVE = 16
# Overlap waves so the next one can use the cores left idle while stragglers finish.
WAVES_AT_ONCE = 2
CROWNS_AT_ONCE = 256
# Maximum number of nodes whose histograms a task holds in memory at once.
NODES_AT_ONCE = 4_096


def decision_tree(
    train: DataFrame,
    features: Sequence[str],
    bins: int = 128,
    rows_per_subtree: int = ROWS_PER_SUBTREE,
) -> Forest:
    """Train one tree on rows without nulls, choosing thresholds from the ``bins`` quantiles of the full training set."""
    growth = TreeConfig(candidate_thresholds(train, features, bins), len(features))
    return _grow_forest(train, features, [], growth, rows_per_subtree)


def random_forest(
    train: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("loan_id",),
    trees: int = FOREST_SIZE,
    bins: int = 32,
    seed: int = SEED,
    rows_per_subtree: int = ROWS_PER_SUBTREE,
) -> Forest:
    """Train a random forest on bootstrap samples of rows without nulls.

    Thresholds are chosen from the ``bins`` quantiles of the full training set. Each split considers
    sqrt(number of features) candidates and tries the others only if none has a valid split.
    A row's count in each bootstrap sample is a Poisson draw derived from a hash of its ``keys``.
    """
    thresholds = candidate_thresholds(train, features, bins)
    growth = TreeConfig(
        thresholds, round(math.sqrt(len(features))), trees, bootstrap=True, seed=seed
    )
    return _grow_forest(train, features, list(keys), growth, rows_per_subtree)


def _grow_forest(
    train: DataFrame,
    features: Sequence[str],
    keys: list[str],
    growth: TreeConfig,
    rows_per_subtree: int,
) -> Forest:
    """Train all trees. The result does not depend on how the work is partitioned."""
    spark = train.sparkSession
    n = train.count()
    num_cores = get_parallelism(spark)
    hashed_df = train.selectExpr(
        f"{row_hash(growth.seed, keys)} AS hash",
        "status",
        *(f"double({f})" for f in features),
    )
    repartitioned_df = hashed_df.repartition(
        max(choose_num_partitions(spark, n, FEWEST_ROWS_PER_TASK), 2)
    )
    binned = checkpoint(
        repartitioned_df.mapInArrow(partial(_bin_rows, growth), "packed binary")
    )

    # If there are too few trees to saturate the cluster, split them into enough subtrees to do so.
    subtrees_per_tree = (
        1 if growth.trees >= max(num_cores, 2) else max(num_cores / growth.trees / 2, 2)
    )
    max_subtree_weight = min(rows_per_subtree, n / subtrees_per_tree, MAX_WEIGHT / 2)
    # Trees without a tree top all need the same rows, so a group of them can share one copy.
    teams = list(
        batched(
            range(growth.trees),
            1 if n > max_subtree_weight else math.ceil(growth.trees / num_cores),
        )
    )
    teams_per_wave = max(
        TEAMS_PER_WAVE, math.ceil(num_cores * max_subtree_weight / max(n, 1))
    )
    crowns = dict.fromkeys(range(growth.trees), TreeFragment.joined([]))
    if n > max_subtree_weight:
        for trees in batched(range(growth.trees), CROWNS_AT_ONCE):
            crowns |= _grow_tree_tops(binned, growth, trees, max_subtree_weight)
    grow_wave = partial(_grow_subtrees, binned, growth, crowns, n)
    wave_dfs = map_concurrently(
        spark, grow_wave, batched(teams, teams_per_wave), at_once=WAVES_AT_ONCE
    )
    thresholds = [edges.tolist() for edges in growth.thresholds]
    return Forest(
        list(features), thresholds, growth.trees, keys, growth.seed, union_all(wave_dfs)
    )


def _grow_tree_tops(
    binned: DataFrame,
    growth: TreeConfig,
    trees: Sequence[int],
    max_subtree_weight: float,
) -> dict[int, TreeFragment]:
    """Split all nodes whose weight exceeds ``max_subtree_weight``, growing every tree by one level per pass."""
    crowns = dict.fromkeys(trees, TreeFragment.joined([]))
    opened = dict.fromkeys(trees, np.array([1]))
    while opened:
        build_histograms = partial(_build_partial_histograms, growth, crowns, opened)
        by_node = binned.mapInArrow(
            build_histograms, "tree bigint, root bigint, counts binary"
        ).groupBy("tree", "root")
        splits = by_node.applyInArrow(
            lambda group: _split_node(growth, group),
            f"{FRAGMENT_SCHEMA}, sides array<double>",
        ).toArrow()
        crowns, opened = _extend_tree_tops(crowns, splits, max_subtree_weight)
    return crowns


def _grow_subtrees(
    binned: DataFrame,
    growth: TreeConfig,
    crowns: dict[int, TreeFragment],
    n: int,
    teams: Sequence[tuple],
) -> DataFrame:
    """Build the subtrees below the tree tops for one wave of tree groups, each within a single task."""
    spark, crowns = binned.sparkSession, {
        tree: crowns[tree] for team in teams for tree in team
    }
    builder = _SubtreeBuilder(growth, teams, crowns)
    num_tasks = max(get_parallelism(spark), n * len(teams) // ROWS_PER_TASK)
    blocks_df = binned.mapInArrow(
        builder.parcels, "team bigint, root bigint, lines binary, hashes binary"
    )
    # Assign groups to tasks round-robin, since hash partitioning so few keys would leave some tasks idle.
    partitioned_df = blocks_df.selectExpr(
        "*", f"int(pmod(team + hash(root), {num_tasks})) AS task"
    ).repartitionById(num_tasks, "task")
    fragments_df = partitioned_df.groupBy("task", "team", "root").applyInArrow(
        lambda group: builder.subtrees(group), FRAGMENT_SCHEMA
    )
    if top_rows := [
        tree_top.as_row(tree)
        for tree, tree_top in crowns.items()
        if len(tree_top.nodes)
    ]:
        fragments_df = fragments_df.unionByName(
            spark.createDataFrame(pa.concat_tables(top_rows))
        )
    return materialize(fragments_df)


def _extend_tree_tops(
    crowns: dict[int, TreeFragment], splits: pa.Table, max_subtree_weight: float
) -> tuple[dict, dict[int, np.ndarray]]:
    """Add one level to the tree tops and return them with the child nodes that are still too large for one task."""
    fragments = {tree: [tree_top] for tree, tree_top in crowns.items()}
    oversized = {}
    for row_index, split in enumerate(
        splits.select(["tree", "root", "sides"]).to_pylist()
    ):
        fragments[split["tree"]].append(TreeFragment.from_row(splits, row_index))
        for child, weight in enumerate(split["sides"], 2 * split["root"]):
            if weight > max_subtree_weight:
                oversized.setdefault(split["tree"], []).append(child)
    return {tree: TreeFragment.joined(parts) for tree, parts in fragments.items()}, {
        tree: np.sort(nodes) for tree, nodes in oversized.items()
    }


def _build_partial_histograms(
    growth: TreeConfig,
    crowns: dict[int, TreeFragment],
    opened: dict[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's partial class histogram for each node in ``opened``, the nodes to split next."""
    hashes, lines = _unpack_binned_rows(growth, batches)
    for tree, nodes in opened.items():
        weights = growth.weights(tree, hashes)
        partial_histograms = []
        feature_orders = dict(zip(nodes.tolist(), growth.feature_order(tree, nodes).T))
        for node, rows in crowns[tree].divide(
            lines[1:], np.flatnonzero(weights > 0), nodes
        ):
            counts = _build_candidate_histogram(
                growth, feature_orders[node], lines, rows, weights
            )
            partial_histograms.append(
                {"tree": tree, "root": node, "counts": counts.tobytes()}
            )
        if partial_histograms:
            yield pa.RecordBatch.from_pylist(partial_histograms)


def _build_candidate_histogram(
    growth: TreeConfig,
    order: np.ndarray,
    lines: np.ndarray,
    rows: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum the weights of a node's ``rows`` by status, bin and feature, leaving non-candidate features at 0.

    A feature that can split this partition's rows can also split the whole node, so the node never needs
    fallback features that come later in ``order``.
    """
    counts = np.zeros((2, growth.bins, len(order)))
    can_split = False
    offsets = lines[0].take(rows) * np.intp(growth.bins)
    weights = weights.take(rows).astype(float)
    for num_tried, feature in enumerate(order, 1):
        feature_counts = np.bincount(
            offsets + lines[1 + feature].take(rows), weights, 2 * growth.bins
        ).reshape(2, -1)
        counts[:, :, feature] = feature_counts
        can_split |= (feature_counts.sum(axis=0) >= growth.min_leaf).sum() > 1
        if can_split and num_tried >= growth.features_per_split:
            break
    return counts


@dataclass(frozen=True)
class _SubtreeBuilder:
    """Executor-side logic that builds the subtrees for groups of trees whose tops are complete."""

    growth: TreeConfig
    teams: Sequence[tuple[int, ...]]
    crowns: dict[int, TreeFragment]

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack this partition's rows into one block per tree group and subtree root.

        Groups of several trees need the row hashes to derive each tree's weights. A single-tree group receives
        only its sampled rows and their weights.
        """
        hashes, lines = _unpack_binned_rows(self.growth, batches)
        for team_id, (tree, *other_trees) in enumerate(self.teams):
            weights = (
                np.ones(len(hashes), np.uint8)
                if other_trees
                else self.growth.weights(tree, hashes)
            )
            blocks = []
            for root, rows in self.crowns[tree].divide(
                lines[1:], np.flatnonzero(weights > 0)
            ):
                packed_rows = np.vstack(
                    [weights.take(rows), lines.take(rows, axis=1)]
                ).tobytes()
                packed_hashes = hashes[rows].tobytes() if other_trees else b""
                blocks.append(
                    {
                        "team": team_id,
                        "root": root,
                        "lines": packed_rows,
                        "hashes": packed_hashes,
                    }
                )
            if blocks:
                yield pa.RecordBatch.from_pylist(blocks)

    def subtrees(self, blocks: pa.Table) -> pa.Table:
        """Build the subtree under one node for each tree in a group, skipping trees that sampled none of its rows."""
        arrays = (
            np.frombuffer(packed.as_buffer(), np.uint8) for packed in blocks["lines"]
        )
        lines = np.hstack(
            [arr.reshape(len(self.growth.thresholds) + 2, -1) for arr in arrays]
        )
        hashes = np.frombuffer(b"".join(blocks["hashes"].to_pylist()), np.int64)
        fragments = [empty_fragment_table()]
        for tree in self.teams[blocks["team"][0].as_py()]:
            sample = lines
            if len(hashes):
                lines[0] = self.growth.weights(tree, hashes)
                sample = lines.compress(lines[0] > 0, axis=1)
            if sample.size:
                fragments.append(
                    _grow_local_subtree(
                        self.growth, tree, blocks["root"][0].as_py(), sample
                    ).as_row(tree)
                )
        return pa.concat_tables(fragments)


def _record(growth: TreeConfig) -> np.dtype:
    return np.dtype(
        [
            ("hash", np.int64),
            ("status", np.uint8),
            ("bins", np.uint8, (len(growth.thresholds),)),
        ]
    )


def _bin_rows(
    growth: TreeConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and pack a partition's rows, sorted by status and bins so that later shuffles compress well."""
    chunks = [np.empty(0, _record(growth))]
    for batch in batches:
        records = np.empty(len(batch), _record(growth))
        records["hash"], records["status"] = (
            batch["hash"].to_numpy(),
            batch["status"].to_numpy(),
        )
        records["bins"] = encode(
            growth.thresholds, as_matrix(batch.drop_columns(["hash", "status"]))
        ).T
        chunks.append(records)
    records = np.concatenate(chunks)
    features_by_bin_count = np.argsort([-len(edges) for edges in growth.thresholds])
    records = records[
        np.lexsort([*records["bins"].T[features_by_bin_count], records["status"]])
    ]
    for start in range(0, len(records), ROWS_PER_BATCH):
        yield pa.record_batch(
            {"packed": [records[start : start + ROWS_PER_BATCH].tobytes()]}
        )


def _unpack_binned_rows(
    growth: TreeConfig, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's row hashes and a (1 + features, rows) matrix of status followed by feature bins."""
    packed = b"".join(
        chunk for batch in batches for chunk in batch["packed"].to_pylist()
    )
    records = np.frombuffer(packed, _record(growth))
    return records["hash"].copy(), np.ascontiguousarray(
        np.vstack([records["status"], records["bins"].T])
    )


def _split_node(growth: TreeConfig, partial_histograms: pa.Table) -> pa.Table:
    """Merge a large node's partial histograms and return its best split as a single-node fragment.

    The extra ``sides`` column holds the weights of the left and right children, which are 0 for a leaf.
    """
    tree = partial_histograms["tree"][0].as_py()
    node = partial_histograms["root"].to_numpy()[:1]
    histogram = sum(
        np.frombuffer(counts.as_buffer()) for counts in partial_histograms["counts"]
    ).reshape(2, growth.bins, -1, 1)
    best = growth.best_splits(histogram, tree, node)
    unpaid, paid = histogram[:, :, growth.feature_order(tree, node)[0, 0]].sum(axis=1)
    is_split = best.possible & (node < 2**MAX_DEPTH)
    child_weights = is_split * [
        side.sum() for side in np.hsplit(histogram[:, :, best.feature[0]], best.cut + 1)
    ]
    fragment = TreeFragment(
        node, np.where(is_split, best.feature, LEAF), best.cut, paid / (unpaid + paid)
    )
    return fragment.as_row(tree).append_column("sides", [[child_weights]])


def _grow_local_subtree(
    growth: TreeConfig, tree: int, root: int, lines: np.ndarray
) -> TreeFragment:
    """Grow the subtree under ``root`` in memory, splitting nodes in batches.

    ``lines`` is a (2 + features, rows) matrix of weight, status and feature bins.
    """
    bins = np.ascontiguousarray(lines[2:].T)
    stack = [TreeLevel.of(root, *lines[:2], len(lines) - 2)]
    fragments = []
    while stack:
        level = stack.pop()
        weight, paid = unpack_counts(level.totals)
        needs_split = (paid > 0) & (paid < weight) & (level.nodes < 2**MAX_DEPTH)
        if needs_split.sum() > NODES_AT_ONCE:
            in_first_half = np.arange(len(needs_split)) < len(needs_split) // 2
            stack += [level.only(in_first_half), level.only(~in_first_half)]
            continue
        features = np.full(len(needs_split), LEAF)
        cuts = np.zeros(len(needs_split), np.intp)
        fragments.append(TreeFragment(level.nodes, features, cuts, paid / weight))
        if needs_split.any():
            features[needs_split], cuts[needs_split], children = level.only(
                needs_split
            ).split(growth, tree, bins)
            stack.append(children)
    return TreeFragment.joined(fragments)
