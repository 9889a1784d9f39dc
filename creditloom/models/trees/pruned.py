"""A small, interpretable decision tree using cost-complexity pruning (Breiman, Friedman, Olshen and Stone, 1984)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from creditloom.functions.sql import literal
from creditloom.models.blocks import RowBlocks
from creditloom.models.trees.crowns import TreeTop, NodeSplit, SplitRule, grow_tree_top
from creditloom.models.trees.growth import (
    PAID,
    UNPAID,
    TreeConfig,
    candidate_thresholds,
)
from creditloom.operators.sampling import train_rows
from creditloom.runtime import create_local_df

# Minimum rows to split a node, minimum rows per leaf, and the fraction of the root's errors a split must eliminate.
MIN_SAMPLES_SPLIT = 20
MIN_SAMPLES_LEAF = 7
COMPLEXITY_PARAMETER = Fraction(1, 100)
# Maximum surrogates per split for trees that must handle loans with missing features.
MAX_SURROGATES = 5


@dataclass(frozen=True)
class PrunedTree:
    """A pruned decision tree.

    ``forks`` maps each internal node to its split, which refers to ``features`` by zero-based index.
    ``leaves`` maps each leaf to its (unpaid, paid) training row counts.
    """

    features: list[str]
    forks: dict[int, NodeSplit]
    leaves: dict[int, tuple[int, int]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        min_split: int = MIN_SAMPLES_SPLIT,
        min_leaf: int = MIN_SAMPLES_LEAF,
        complexity: Fraction | float = COMPLEXITY_PARAMETER,
        bins: int = 128,
        surrogates: int = 0,
    ) -> PrunedTree:
        """Fit on labelled training rows, keeping subtrees that eliminate ``complexity`` of the root's errors per split.

        Features may be null and are not imputed. Each split keeps up to ``surrogates`` surrogate splits, used when
        its primary feature is missing. A node with fewer errors than one split must eliminate is never split,
        so each level has at most 2 / complexity nodes regardless of table size.
        """
        train_df = train_rows(rows).filter("status IS NOT NULL")
        if not (num_rows := train_df.count()):
            return cls(list(features), {}, {1: (0, 0)})

        def can_split(tree_top: TreeTop, node: int) -> bool:
            return tree_top.counts[node].sum() >= min_split and _count_errors(
                tree_top, node
            ) >= complexity * _count_errors(tree_top, 1)

        config = TreeConfig(
            candidate_thresholds(train_df, features, bins),
            len(features),
            min_leaf=min_leaf,
        )
        unpruned = grow_tree_top(
            RowBlocks(train_df, ["status", *features], num_rows),
            config,
            can_split,
            surrogates,
        )
        _, split_nodes = _prune(unpruned, 1, complexity * _count_errors(unpruned, 1))
        leaves = {
            node: (int(counts[UNPAID]), int(counts[PAID]))
            for node, counts in sorted(unpruned.counts.items())
            if node not in split_nodes and (node == 1 or node // 2 in split_nodes)
        }
        return cls(
            list(features),
            {node: unpruned.forks[node] for node in sorted(split_nodes)},
            leaves,
        )

    @property
    def splits(self) -> dict[int, tuple[str, float]]:
        """The primary feature and threshold of each internal node."""
        primary_rules = {node: split.questions[0] for node, split in self.forks.items()}
        return {
            node: (self.features[rule.feature], rule.threshold)
            for node, rule in primary_rules.items()
        }

    def score(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``leaf`` and ``p_paid``, the paid rate of that leaf's training rows.

        If a split's feature is null, the row follows the best available surrogate, or else goes to the larger child.
        """
        rates_sql = ", ".join(
            f"{leaf}L, {literal(self._paid_share(leaf))}" for leaf in self.leaves
        )
        return rows.withColumn("leaf", expr(self._leaf_under(1))).withColumn(
            "p_paid", expr(f"map({rates_sql})[leaf]")
        )

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return each leaf's SQL predicate (for rows without nulls), training row count and paid rate."""
        records = [
            (
                leaf,
                " AND ".join(self._conditions(leaf)) or "true",
                sum(counts),
                self._paid_share(leaf),
            )
            for leaf, counts in self.leaves.items()
        ]
        return create_local_df(
            spark, records, "leaf bigint, rule string, train_rows bigint, p_paid double"
        )

    def surrogate_report(self, spark: SparkSession) -> DataFrame:
        """List each primary split (``place`` 0) and its surrogates, with the left-child predicate in ``goes_lower``.

        Among training rows with a non-null primary feature, ``agreement`` is the fraction routed the same way as the
        primary split, and ``larger_side`` is the baseline agreement from always choosing the larger child.
        """
        records = [
            (
                node,
                rank,
                self._goes_lower(rule),
                rule.agreeing / sum(split.sides),
                max(split.sides) / sum(split.sides),
            )
            for node, split in self.forks.items()
            for rank, rule in enumerate(split.questions)
        ]
        schema = "node bigint, place int, goes_lower string, agreement double, larger_side double"
        return create_local_df(spark, records, schema)

    def _leaf_under(self, node: int) -> str:
        if node in self.leaves:
            return f"{node}L"
        predicates = [
            *map(self._goes_lower, self.forks[node].questions),
            str(not self.forks[node].upper_is_larger),
        ]
        return f"IF(coalesce({', '.join(predicates)}), {self._leaf_under(2 * node)}, {self._leaf_under(2 * node + 1)})"

    def _goes_lower(self, rule: SplitRule) -> str:
        return f"{self.features[rule.feature]} {'>' if rule.reversed else '<='} {rule.threshold!r}D"

    def _conditions(self, node: int) -> list[str]:
        if node == 1:
            return []
        feature, threshold = self.splits[node // 2]
        return [
            *self._conditions(node // 2),
            f"{feature} {'>' if node % 2 else '<='} {threshold!r}",
        ]

    def _paid_share(self, leaf: int) -> float | None:
        unpaid, paid = self.leaves[leaf]
        return paid / (unpaid + paid) if unpaid + paid else None


def _count_errors(tree_top: TreeTop, node: int) -> int:
    """Count the training rows misclassified by predicting the node's majority class."""
    return int(min(tree_top.counts[node][UNPAID], tree_top.counts[node][PAID]))


def _prune(
    tree_top: TreeTop, node: int, split_penalty: Fraction | float
) -> tuple[int, set[int]]:
    """Return the error count and internal nodes of the optimally pruned subtree rooted at ``node``."""
    if node in tree_top.forks:
        left_errors, left_splits = _prune(tree_top, 2 * node, split_penalty)
        right_errors, right_splits = _prune(tree_top, 2 * node + 1, split_penalty)
        errors = left_errors + right_errors
        split_nodes = {node, *left_splits, *right_splits}
        if _count_errors(tree_top, node) - errors >= split_penalty * len(split_nodes):
            return errors, split_nodes
    return _count_errors(tree_top, node), set()
