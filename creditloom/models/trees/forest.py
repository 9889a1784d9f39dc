"""Unpruned trees stored as a DataFrame, so a forest can be saved and scored without collecting it to one machine."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, get, lit

from creditloom.functions.sql import array_sql
from creditloom.models.trees.growth import row_hash
from creditloom.models.trees.pieces import LEAF, FRAGMENT_SCHEMA, TreeFragment
from creditloom.models.trees.votes import VoteAggregator
from creditloom.runtime import get_parallelism, create_local_df
from creditloom.sources.settings import read_settings, write_settings

# About 50 MB. Larger forests are never collected to the driver, and no task receives many more nodes than this.
NODES_PER_BROADCAST = 2_000_000


@dataclass(frozen=True)
class Forest:
    """One or more ``trees`` stored as bounded-size fragments (``pieces``), with each feature's upper bin edges.

    Bootstrap samples are derived from ``seed`` and each row's ``keys``. Without keys, every tree was fit on all rows.
    """

    features: list[str]
    thresholds: list[list[float]]
    trees: int
    keys: list[str]
    seed: int
    pieces: DataFrame

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``p_paid``, the mean paid rate of a row's leaves, and ``leaf``, its leaf ID in the first tree.

        Both are null if any feature is null or the training set was empty. A small forest is broadcast.
        A large one is joined to the rows in groups of trees, which does not preserve row order.
        """
        votes_df = self._votes(rows, [self.trees], out_of_bag=False)
        score_columns = {
            "leaf": col("_votes.leaf"),
            "p_paid": _mean("_votes.paid[0]", "_votes.voters[0]"),
        }
        return votes_df.withColumns(score_columns).drop("_votes")

    def out_of_bag(
        self, rows: DataFrame, sizes: Sequence[int] | None = None
    ) -> DataFrame:
        """Score each training row using only the trees that did not sample it, so no holdout set is needed.

        Returns one row per input row and forest size in ``sizes``: ``trees`` is that size, ``voters`` is how many of
        the first ``trees`` trees did not sample the row, and ``p_paid`` is their mean prediction (null if there
        are none). The input must contain the ``keys`` columns.
        """
        sizes = sorted(set(sizes or [self.trees]))
        if not self.keys or not 0 < sizes[0] <= sizes[-1] <= self.trees:
            raise ValueError(
                f"Out-of-bag scores need bootstraps, and sizes from 1 to {self.trees}."
            )
        explode_sql = f"inline(arrays_zip({array_sql('{0}', sizes)}, _votes.voters, _votes.paid)) AS (trees, voters, _paid)"
        votes_df = (
            self._votes(rows, sizes, out_of_bag=True)
            .drop("trees", "voters")
            .selectExpr("*", explode_sql)
        )
        return votes_df.withColumn("p_paid", _mean("_paid", "voters")).drop(
            "_votes", "_paid"
        )

    def first(self, trees: int) -> Forest:
        """Keep the first ``trees`` trees, which is equivalent to training a forest of that size."""
        return replace(
            self,
            trees=min(trees, self.trees),
            pieces=self.pieces.filter(f"tree < {trees}"),
        )

    def cut_to(self, depth: int) -> Forest:
        """Truncate every tree to ``depth``, which is equivalent to training with that maximum depth."""

        def truncate(tree: int, piece: TreeFragment) -> pa.Table:
            top = piece.only(piece.nodes < 2 ** (depth + 1))
            return top._replace(
                features=np.where(top.nodes < 2**depth, top.features, LEAF)
            ).as_row(tree)

        return replace(
            self,
            pieces=_map_fragments(
                self.pieces.filter(f"root < {2 ** (depth + 1)}"),
                truncate,
                FRAGMENT_SCHEMA,
            ),
        )

    def nodes(self) -> DataFrame:
        """Return one row per tree node with its training paid rate. Leaves have a null ``feature`` and ``threshold``."""
        nodes_df = _map_fragments(
            self.pieces,
            _fragment_to_table,
            "tree bigint, nodes bigint, features int, cuts int, p_paid double",
        )
        feature = get(lit(self.features), "features").alias("feature")
        threshold = get(get(lit(self.thresholds), "features"), "cuts").alias(
            "threshold"
        )
        return nodes_df.select(
            "tree", col("nodes").alias("node"), feature, threshold, "p_paid"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``, overwriting any existing one."""
        self.pieces.write.mode("overwrite").parquet(f"{path}/pieces")
        settings = {
            name: value for name, value in vars(self).items() if name != "pieces"
        }
        write_settings(spark, f"{path}/settings", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        """Load a model written by :meth:`save`, including the legacy format that stored nodes in array columns."""
        pieces = spark.read.parquet(f"{path}/pieces")
        if "size" not in pieces.columns:
            pieces = pieces.mapInArrow(_arrays_to_fragments, FRAGMENT_SCHEMA)
        return cls(**read_settings(spark, f"{path}/settings"), pieces=pieces)

    def _votes(self, rows: DataFrame, sizes: list[int], out_of_bag: bool) -> DataFrame:
        """Add a ``_votes`` struct: the ``leaf`` and, per forest size, the ``voters`` count and summed ``paid`` rates."""
        features_sql = ", ".join(f"double({feature})" for feature in self.features)
        inputs = expr(f"struct({features_sql})"), expr(
            row_hash(self.seed, self.keys if out_of_bag else [])
        )
        aggregator = VoteAggregator(
            self.thresholds, sizes, self.seed if out_of_bag else None
        )
        pieces = self.first(sizes[-1]).pieces
        node_counts = dict(pieces.groupBy("tree").agg(F.sum("size")).collect())
        if sum(node_counts.values()) <= NODES_PER_BROADCAST:
            return aggregator.in_place(rows, *inputs, pieces.toArrow())
        return aggregator.joined(rows, *inputs, *_group_fragments(pieces, node_counts))


def _map_fragments(
    pieces: DataFrame, transform: Callable[[int, TreeFragment], pa.Table], schema: str
) -> DataFrame:
    """Apply ``transform`` to each tree index and fragment, and return the resulting rows."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, tree in enumerate(batch["tree"].to_pylist()):
                yield from transform(
                    tree, TreeFragment.from_row(batch, row_index)
                ).to_batches()

    return pieces.mapInArrow(transform_batches, schema)


def _fragment_to_table(tree: int, piece: TreeFragment) -> pa.Table:
    return pa.table({"tree": np.full(len(piece.nodes), tree), **piece._asdict()})


def _arrays_to_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, tree in enumerate(batch["tree"].to_pylist()):
            yield from TreeFragment(
                *(batch[name][i].values.to_numpy() for name in TreeFragment._fields)
            ).as_row(tree).to_batches()


def _group_fragments(
    pieces: DataFrame, node_counts: dict[int, int]
) -> tuple[DataFrame, int]:
    """Assign fragments to groups of bounded size and return them with the number of groups.

    A ``group`` holds either several trees or one ``part`` of a large tree.
    """
    spark = pieces.sparkSession
    assignments = []
    num_groups = 0
    capacity = 0
    for tree, size in sorted(node_counts.items()):
        num_parts = math.ceil(size / NODES_PER_BROADCAST)
        if size > capacity:
            num_groups = num_groups + num_parts
            capacity = min(
                NODES_PER_BROADCAST,
                sum(node_counts.values()) / get_parallelism(spark) + size,
            )
        assignments.append((tree, num_groups - num_parts, num_parts))
        capacity -= size
    assigned_df = pieces.join(
        broadcast(
            create_local_df(spark, assignments, "tree bigint, first int, parts int")
        ),
        "tree",
    )
    part_sql = "explode(IF(root = 1, sequence(0, parts - 1), array(pmod(xxhash64(root), parts)))) AS part"
    return (
        assigned_df.selectExpr("*", part_sql).selectExpr(
            *pieces.columns, "part", "first + part AS group"
        ),
        num_groups,
    )


def _mean(sum_sql: str, count_sql: str) -> Column:
    """Return the mean, rounded to remove floating-point differences caused by how trees were grouped for summing."""
    return expr(f"round(try_divide({sum_sql}, {count_sql}), 14)")
