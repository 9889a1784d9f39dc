"""Approximate nearest-neighbour search for high-dimensional vectors with a multi-probe inverted file (IVF) index.

Each candidate is hashed to the cell of its nearest k-means centroid (Paulevé, Jégou and Amsaleg, 2010). The centroids
are fitted on a sample of bounded size and then used to assign all candidates. A query probes cells in order of
centroid distance. Each round therefore shuffles each candidate once, and cell size grows with the table, which keeps
the number of probes low. An oversized cell is split into blocks, each of which counts as one probe (or visit).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, explode_outer, lit

from creditloom.models.blocks import matrix_to_lists, lists_to_matrix
from creditloom.models.draws import splitmix64
from creditloom.models.neighbours import approx_squared_distances
from creditloom.runtime import (
    get_parallelism,
    materialize,
    release_materialized,
    create_local_df,
)

FEWEST_CELLS = 64
MOST_CELLS = 2_048
MOST_ROWS_PER_CELL = 16_384
# Approximate number of candidates sampled per cell to fit the centroids, capped at MOST_SAMPLED in total.
SAMPLE_PER_CELL = 128
MOST_SAMPLED = 65_536
CENTRE_STEPS = 10
VISITORS_PER_TASK = 50_000
QUERIES_PER_MERGE = 20_000
DISTANCES_AT_ONCE = 4_000_000

NearestNeighbourFn = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]

_LISTS = "id bigint, neighbour_id array<bigint>, distance array<double>"


def iter_cell_search_rounds(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    closest: NearestNeighbourFn,
    probes_per_round: int,
    seed: int,
) -> Iterator[DataFrame]:
    """Yield each query's ``k`` nearest neighbours so far after each round, until all blocks have been probed.

    Both inputs have ``id`` and ``vector`` columns. ``closest`` returns neighbour indices and distances within a block.
    """
    index = _CellIndex.fit(candidates, k, seed)
    top_k_df = None
    num_partitions = max(
        math.ceil(queries.count() / QUERIES_PER_MERGE),
        get_parallelism(queries.sparkSession),
    )
    indexed_df = candidates.select(
        "id", "vector", lit(False).alias("asks"), index.visits([0])[0].alias("block")
    )
    for start in range(0, index.blocks.sum(), probes_per_round):
        probe_blocks = index.visits(
            range(start, min(start + probes_per_round, index.blocks.sum()))
        )
        probes_df = queries.select(
            "id",
            "vector",
            lit(True).alias("asks"),
            explode_outer(probe_blocks).alias("block"),
        )
        neighbours_df = _cogroup_search(
            probes_df, indexed_df, partial(_search_block, k, closest)
        )
        neighbours_df = (
            neighbours_df if top_k_df is None else neighbours_df.unionByName(top_k_df)
        )
        partitioned_df = neighbours_df.selectExpr(
            "*", f"int(pmod(xxhash64(id), {num_partitions})) AS task"
        ).repartitionById(num_partitions, "task")
        previous_df = top_k_df
        top_k_df = materialize(
            partitioned_df.groupBy("task").applyInArrow(
                lambda group: _merge_top_k(k, group), _LISTS
            )
        )
        if previous_df is not None:
            release_materialized(previous_df)
        pairs_df = top_k_df.selectExpr(
            "id", "posexplode(arrays_zip(neighbour_id, distance)) AS (place, pair)"
        )
        yield pairs_df.selectExpr("id", "pair.*", "place + 1 AS neighbour_no").filter(
            col("distance") != math.inf
        )


class _CellIndex(NamedTuple):
    """The cell centroids (``centres``) and the number of ``blocks`` that each cell's candidates are split into."""

    centres: np.ndarray
    blocks: np.ndarray

    @classmethod
    def fit(cls, candidates: DataFrame, k: int, seed: int) -> _CellIndex:
        """Fit cells with more than ``k`` candidates each. Candidates in smaller cells move to the next nearest cell."""
        n = candidates.count()
        target_size = max(min(n // FEWEST_CELLS, MOST_ROWS_PER_CELL), 8 * (k + 1))
        n_cells = min(math.ceil(n / target_size), MOST_CELLS)
        sample_df = candidates.filter(
            f"pmod(xxhash64({seed}, id), {n}) < {min(n_cells * SAMPLE_PER_CELL, MOST_SAMPLED)}"
        )
        sample = lists_to_matrix(
            sample_df.select("id", "vector").toArrow().sort_by("id")["vector"]
        )
        centres = np.unique(
            sample[np.random.default_rng(seed).permutation(len(sample))[:n_cells]],
            axis=0,
        )
        for _ in range(CENTRE_STEPS):
            assignments = _nearest_centres(sample, centres, 1)[:, 0]
            centres = np.array(
                [
                    sample[assignments == cell].mean(axis=0)
                    for cell in np.unique(assignments)
                ]
            )
        cell = cls(centres, np.ones(len(centres), int)).visits([0])[0].alias("cell")
        counts_df = (
            candidates.select(cell).groupBy("cell").count().filter(f"count > {k}")
        )
        valid_cells, sizes = np.array(sorted(counts_df.collect())).T
        return cls(centres[valid_cells], np.maximum(sizes // target_size, 1))

    def visits(self, probes: range | list[int]) -> Column:
        """Return each row's block ids for the given probe numbers. A candidate is indexed in the block of probe 0."""

        def compute_block_ids(ids: pa.Array, vectors: pa.Array) -> pa.Array:
            order = _nearest_centres(
                lists_to_matrix(vectors), self.centres, probes[-1] + 1
            )
            rows = np.arange(len(ids))
            cumulative_blocks = self.blocks[order].cumsum(axis=1)
            block_offsets = self.blocks.cumsum() - self.blocks
            cells = np.column_stack(
                [
                    order[rows, (cumulative_blocks > probe).argmax(axis=1)]
                    for probe in probes
                ]
            )
            # Each row starts at a hash-determined block of the cell and probes the rest round-robin.
            rotations = (splitmix64(ids.to_numpy()) >> 2).astype(np.int64)[
                :, None
            ] + np.array(probes)
            return matrix_to_lists(
                block_offsets[cells] + rotations % self.blocks[cells]
            )

        return arrow_udf(compute_block_ids, "array<bigint>")("id", "vector")


def _nearest_centres(
    vectors: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    chunks = np.array_split(
        vectors, math.ceil(len(vectors) * len(centres) / DISTANCES_AT_ONCE)
    )
    return np.vstack(
        [
            approx_squared_distances(chunk, centres)[0]
            .argsort(axis=1)[:, :count]
            .copy()
            for chunk in chunks
        ]
    )


def _cogroup_search(
    probes_df: DataFrame,
    indexed_df: DataFrame,
    search_fn: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Search each block in its own task. Hot blocks are salted across tasks, with their candidates replicated."""
    task_ranges, num_tasks = [], 0
    for block, count in sorted(probes_df.groupBy("block").count().collect()):
        task_ranges.append((block, num_tasks, math.ceil(count / VISITORS_PER_TASK)))
        num_tasks += task_ranges[-1][-1]
    task_ranges_df = broadcast(
        create_local_df(
            probes_df.sparkSession, task_ranges, "block bigint, first int, parts int"
        )
    )
    salt_expr = "explode(IF(asks, array(int(pmod(xxhash64(id), parts))), sequence(0, parts - 1))) AS part"
    salted_df = (
        probes_df.unionByName(indexed_df)
        .join(task_ranges_df, "block")
        .selectExpr("*", salt_expr)
    )
    partitioned_df = salted_df.selectExpr(
        "id", "vector", "asks", "first + part AS task"
    ).repartitionById(num_tasks, "task")
    return partitioned_df.groupBy("task").applyInArrow(
        lambda block: search_fn(block.sort_by("id")), _LISTS
    )


def _search_block(k: int, closest: NearestNeighbourFn, block: pa.Table) -> pa.Table:
    """Return each query's k nearest candidates in a block, padded with infinite distances if there are fewer."""
    is_query = block["asks"].to_numpy()
    queries = block.filter(is_query)
    candidates = block.filter(~is_query)
    ids = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), np.inf)
    if len(candidates):
        for start in range(
            0,
            len(queries),
            chunk_size := math.ceil(DISTANCES_AT_ONCE / len(candidates)),
        ):
            indices, chunk_distances = closest(
                queries.slice(start, chunk_size), candidates
            )
            out_slice = slice(start, start + chunk_size), slice(indices.shape[1])
            ids[out_slice], distances[out_slice] = (
                candidates["id"].to_numpy()[indices],
                chunk_distances,
            )
    return pa.table(
        {
            "id": queries["id"],
            "neighbour_id": matrix_to_lists(ids),
            "distance": matrix_to_lists(distances),
        }
    )


def _merge_top_k(k: int, neighbours: pa.Table) -> pa.Table:
    """Merge each query's neighbour lists into its top k. Assumes every query has the same number of disjoint lists."""
    neighbours = neighbours.sort_by("id")
    query_ids = np.unique(neighbours["id"].to_numpy())
    matrices = {
        name: lists_to_matrix(neighbours[name]).reshape(len(query_ids), -1)
        for name in ("neighbour_id", "distance")
    }
    top_k = np.lexsort(list(matrices.values()))[:, :k]
    return pa.table(
        {"id": query_ids}
        | {
            name: matrix_to_lists(np.take_along_axis(matrix, top_k, 1))
            for name, matrix in matrices.items()
        }
    )
