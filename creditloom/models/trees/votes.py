"""Aggregate tree votes per row, with a UDF for small forests or a distributed join for forests of any size."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id

from creditloom.models.blocks import matrix_to_lists, as_matrix
from creditloom.models.trees.growth import bootstrap_weights, encode
from creditloom.models.trees.pieces import NOT_FOUND, LEAF, TreeFragment
from creditloom.runtime import checkpoint

# Approximate number of binned rows (about 60 MB) a task holds in addition to its group of trees.
ROWS_PER_LOT = 4_000_000

_VOTES_SCHEMA = "leaf bigint, voters array<int>, paid array<double>"
_VOTE_COUNTS_SCHEMA = "block bigint, rows bigint, group bigint, size bigint, leaves binary, voters binary, paid binary"


class _VoteCounts(NamedTuple):
    """Per-row leaf ID in the first tree (or 0), number of voting trees, and sum of their paid probabilities."""

    leaves: np.ndarray
    voters: np.ndarray
    paid: np.ndarray

    @classmethod
    def empty(cls, rows: int) -> _VoteCounts:
        return cls(np.zeros(rows, np.int64), np.zeros(rows, np.int32), np.zeros(rows))


@dataclass(frozen=True)
class VoteAggregator:
    """Aggregate votes for several forest sizes. With a bootstrap seed, only out-of-bag votes are counted."""

    thresholds: list[list[float]]
    sizes: list[int]
    bootstrap_seed: int | None

    def in_place(
        self, rows: DataFrame, values: Column, hashes: Column, fragments: pa.Table
    ) -> DataFrame:
        """Add a ``_votes`` column using a forest small enough to send to every task."""
        trees = _assemble_trees(fragments)

        def count_votes(values: pa.Array, hashes: pa.Array) -> pa.Array:
            return self._votes(
                self._count(trees, self._records(values, hashes)), len(values)
            )

        return rows.withColumn(
            "_votes", arrow_udf(count_votes, _VOTES_SCHEMA)(values, hashes)
        )

    def joined(
        self,
        rows: DataFrame,
        values: Column,
        hashes: Column,
        fragments: DataFrame,
        n_groups: int,
    ) -> DataFrame:
        """Add a ``_votes`` column using tree fragments labelled with their ``group`` and the ``part`` of their tree.

        Each task scores one shard of binned rows against one tree group, and returns only per-block partial sums.
        """
        indexed = checkpoint(rows.withColumn("_row", monotonically_increasing_id()))
        n_shards = max(math.ceil(indexed.count() / ROWS_PER_LOT), 1)
        inputs = indexed.select("_row", values.alias("values"), hashes.alias("hash"))
        blocks = inputs.mapInArrow(self._blocks, "block bigint, records binary")

        def group_by_task(
            df: DataFrame, group_expr: str, shard_expr: str
        ) -> GroupedData:
            keyed = df.withColumn("group", expr(group_expr)).withColumn(
                "lot", expr(shard_expr)
            )
            partitioned = keyed.selectExpr(
                "*", f"int(group * {n_shards} + lot) AS task"
            ).repartitionById(n_groups * n_shards, "task")
            return partitioned.groupBy("task")

        task_fragments = group_by_task(
            fragments, "group", f"explode(sequence(0, {n_shards - 1}))"
        )
        task_blocks = group_by_task(
            blocks,
            f"explode(sequence(0, {n_groups - 1}))",
            f"pmod(xxhash64(block), {n_shards})",
        )
        partials = task_fragments.cogroup(task_blocks).applyInArrow(
            lambda group, shard: self._meet(group, shard), _VOTE_COUNTS_SCHEMA
        )
        votes = partials.groupBy("block").applyInArrow(
            lambda table: self._add_up(table), f"_row bigint, {_VOTES_SCHEMA}"
        )
        return indexed.join(
            votes.selectExpr("_row", "struct(leaf, voters, paid) AS _votes"), "_row"
        ).drop("_row")

    @property
    def _record(self) -> np.dtype:
        hash_fields = [] if self.bootstrap_seed is None else [("hash", np.int64)]
        return np.dtype(
            [
                ("complete", bool),
                ("bins", np.uint8, (len(self.thresholds),)),
                *hash_fields,
            ]
        )

    def _records(self, values: pa.Array, hashes: pa.Array) -> np.ndarray:
        matrix = as_matrix(pa.RecordBatch.from_struct_array(values))
        records = np.empty(len(values), self._record)
        records["complete"], records["bins"] = (
            ~np.isnan(matrix).any(axis=1),
            encode(self.thresholds, matrix).T,
        )
        if self.bootstrap_seed is not None:
            records["hash"] = hashes.to_numpy()
        return records

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialise each batch into a block. Row IDs are consecutive within a batch, so only the first is stored."""
        for batch in batches:
            records = self._records(batch["values"], batch["hash"])
            yield pa.record_batch(
                {"block": batch["_row"][:1], "records": [records.tobytes()]}
            )

    def _count(
        self, trees: dict[int, TreeFragment], records: np.ndarray
    ) -> dict[int, _VoteCounts]:
        """Count votes, keyed by the index of the smallest forest size that includes each tree."""
        bins = np.ascontiguousarray(records["bins"])
        complete_idx = np.flatnonzero(records["complete"])
        hashes = None if self.bootstrap_seed is None else records["hash"][complete_idx]
        counts_by_size = defaultdict(lambda: _VoteCounts.empty(len(records)))
        for tree_id, fragment in trees.items():
            row_idx = complete_idx
            counts = counts_by_size[bisect_right(self.sizes, tree_id)]
            if hashes is not None:
                row_idx = row_idx.compress(
                    bootstrap_weights(self.bootstrap_seed, tree_id, hashes) == 0
                )
            leaf_idx = fragment.leaves(bins, row_idx)
            row_idx = row_idx[leaf_idx != NOT_FOUND]
            leaf_idx = leaf_idx[leaf_idx != NOT_FOUND]
            counts.voters[row_idx] += 1
            counts.paid[row_idx] += fragment.p_paid[leaf_idx]
            if tree_id == 0:
                counts.leaves[row_idx] = fragment.nodes[leaf_idx]
        return counts_by_size

    def _meet(self, fragments: pa.Table, blocks: pa.Table) -> pa.Table:
        """Count one tree group's votes for each block of a shard. All-zero arrays are serialised as empty bytes."""
        records = [
            np.frombuffer(packed.as_buffer(), self._record)
            for packed in blocks["records"]
        ]
        output_rows = []
        block_ends = np.cumsum([len(block_records) for block_records in records])
        if records and len(fragments):
            trees = _assemble_trees(
                fragments, with_crown_leaves=fragments["part"][0].as_py() == 0
            )
            for size_idx, counts in self._count(trees, np.concatenate(records)).items():
                for block_id, *arrays in zip(
                    blocks["block"].to_pylist(),
                    *(np.split(arr, block_ends) for arr in counts),
                ):
                    packed = (arr.tobytes() if arr.any() else b"" for arr in arrays)
                    metadata = {
                        "block": block_id,
                        "rows": len(arrays[0]),
                        "group": fragments["group"][0].as_py(),
                        "size": size_idx,
                    }
                    output_rows.append(
                        metadata | dict(zip(_VoteCounts._fields, packed))
                    )
        return pa.Table.from_pylist(output_rows)

    def _add_up(self, partials: pa.Table) -> pa.Table:
        """Sum the partial counts of all tree groups into the votes for each row of a block."""
        n = partials["rows"][0].as_py()
        first_row_id = partials["block"][0].as_py()
        counts_by_size = defaultdict(lambda: _VoteCounts.empty(n))
        for i in partials["group"].to_numpy().argsort():
            for name, total in (
                counts_by_size[partials["size"][i].as_py()]._asdict().items()
            ):
                if packed := partials[name][i].as_py():
                    total += np.frombuffer(packed, total.dtype)
        return pa.Table.from_struct_array(self._votes(counts_by_size, n)).add_column(
            0, "_row", [first_row_id + np.arange(n)]
        )

    def _votes(self, counts_by_size: dict[int, _VoteCounts], n: int) -> pa.StructArray:
        ordered_counts = (
            counts_by_size.get(size_idx) or _VoteCounts.empty(n)
            for size_idx in range(len(self.sizes))
        )
        leaves, *counts = map(np.column_stack, zip(*ordered_counts))
        leaves = leaves.sum(axis=1)
        cumulative = (
            matrix_to_lists(arr.cumsum(axis=1, dtype=arr.dtype)) for arr in counts
        )
        return pa.StructArray.from_arrays(
            [pa.array(leaves, mask=leaves == 0), *cumulative],
            ["leaf", "voters", "paid"],
        )


def _assemble_trees(
    fragments: pa.Table, with_crown_leaves: bool = True
) -> dict[int, TreeFragment]:
    """Merge fragments by tree. All parts of a large tree need the root fragment's splits; only one keeps its leaves."""
    by_tree = defaultdict(list)
    for i, tree_id in enumerate(fragments["tree"].to_pylist()):
        fragment = TreeFragment.from_row(fragments, i)
        by_tree[tree_id].append(
            fragment
            if with_crown_leaves or fragment.nodes[0] > 1
            else fragment.only(fragment.features != LEAF)
        )
    return {
        tree_id: TreeFragment.joined(by_tree[tree_id]) for tree_id in sorted(by_tree)
    }
