"""Approximate nearest-neighbour search by locality-sensitive hashing (LSH), with measured recall.

Spatial pruning is ineffective in hundreds of dimensions. Instead, each hash table maps a row to a sequence of
symbols. Each leading symbol identifies the nearest of a random set of anchor rows (Voronoi hashing; Kang and Jung,
2012). The rest are random projection bits, most significant first, which subdivide dense clusters (Tao et al.,
2009). Nearby rows tend to share long prefixes, so sorting by hash places them close together.

The sorted rows are split into equal-sized blocks, and only rows in the same block are compared. This avoids
bucket skew regardless of the data distribution. Hash tables are added until the target recall is reached on a
sample of probe rows, whose exact neighbours are computed by a full scan.

When queries and candidates come from different DataFrames, they are sorted together and only the candidates set
the block boundaries. A block with too many queries is split into parts, and its candidates are replicated to each.

Each random hash table shuffles every vector, and more candidates require more tables. Beyond a few dozen blocks,
a single learned table is used instead, and queries search more of its blocks until the same recall is reached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit, xxhash64

from creditloom.models.blocks import matrix_to_lists, lists_to_matrix
from creditloom.models.cell_search import FEWEST_CELLS, iter_cell_search_rounds
from creditloom.models.neighbours import NEIGHBOURS, approx_squared_distances
from creditloom.operators.ordering import running_sums
from creditloom.operators.sampling import SEED
from creditloom.runtime import (
    checkpoint,
    get_parallelism,
    materialize,
    release_materialized,
    create_local_df,
)

PROBES = 1_000
ROWS_PER_BLOCK = 512
BLOCKS_PER_TASK = 100
TABLES_PER_ROUND = 4
MOST_TABLES = 256
# A symbol encodes one of 2**6 anchors, or one bit from each of 6 projections. Ten symbols are packed into a long.
BITS_PER_SYMBOL = 6
SYMBOLS = 10

_PAIRS = "id bigint, neighbour_id bigint, distance double"


@dataclass(frozen=True)
class NeighbourResult:
    """Neighbour ``pairs`` (key, ``neighbour_no``, ``neighbour_id``, ``distance``) and probe recall by table count.

    A query searches one block per random hash table. With a learned table, each block searched counts as a table.
    """

    pairs: DataFrame
    recall_by_tables: dict[int, float]


def find_lsh_neighbours(
    rows: DataFrame,
    key: str,
    vector: str,
    k: int = NEIGHBOURS,
    recall: float = 0.95,
    rows_per_block: int = ROWS_PER_BLOCK,
    seed: int = SEED,
    among: DataFrame | None = None,
) -> NeighbourResult:
    """Find ``k`` approximate nearest neighbours per row (all candidates if fewer), ranked by distance and then key.

    Candidates are the other rows, or the rows of ``among`` if given, whose keys may overlap with those of ``rows``.
    Each input needs a unique integer ``key`` and equal-length arrays of doubles, and is read several times.
    Distances are exact Euclidean. A neighbour counts towards recall if it is no farther than the true k-th nearest.
    The result is deterministic for the same data and seed. Raises ``ArithmeticError`` if ``recall`` is not reached.
    """
    inputs = _SearchInputs(rows, among, key, vector)
    pairs = create_local_df(rows.sparkSession, [], f"{_PAIRS}, neighbour_no int")
    recalls = {}
    if inputs.n_queries and (k := min(k, inputs.n_candidates - inputs.one_table)) > 0:
        probes = _sample_points(inputs.queries, seed)
        radii = checkpoint(
            _exact_kth_distances(inputs.candidates, probes, k, inputs.one_table)
        )
        if inputs.n_candidates > FEWEST_CELLS * (
            block_size := max(rows_per_block, 2 * (k + 1))
        ):
            find_nearest = partial(_nearest_candidates, k=k, one_table=inputs.one_table)
            rounds = iter_cell_search_rounds(
                inputs.queries,
                inputs.candidates,
                k,
                find_nearest,
                TABLES_PER_ROUND,
                seed,
            )
        else:
            anchors = lists_to_matrix(
                (
                    probes
                    if inputs.one_table
                    else _sample_points(inputs.candidates, seed)
                )["vector"]
            )
            rounds = _iter_lsh_rounds(inputs, pairs, anchors, k, block_size, seed)
        for n_tables, pairs in zip(
            range(TABLES_PER_ROUND, MOST_TABLES + 1, TABLES_PER_ROUND), rounds
        ):
            hits = pairs.join(broadcast(radii), "id").filter(
                "distance <= radius * (1 + 1e-12)"
            )
            recalls[n_tables] = hits.count() / (k * len(probes))
            if recalls[n_tables] >= recall:
                break
        else:
            raise ArithmeticError(
                f"{n_tables} tables reach a recall of {recalls[n_tables]:.3f}; use larger blocks."
            )
    return NeighbourResult(
        pairs.selectExpr(f"id AS {key}", "neighbour_no", "neighbour_id", "distance"),
        recalls,
    )


class _SearchInputs:
    """The ``queries``, ``candidates`` and combined ``points``. ``asks`` flags a query, ``answers`` a candidate."""

    def __init__(self, rows: DataFrame, among: DataFrame | None, key: str, vector: str):
        def to_points(df: DataFrame, is_query: bool, is_candidate: bool) -> DataFrame:
            role_flags = f"{is_query:d} AS asks", f"{is_candidate:d} AS answers"
            return df.selectExpr(
                f"bigint({key}) AS id", f"{vector} AS vector", *role_flags
            )

        self.one_table = among is None
        self.queries = self.candidates = self.points = to_points(
            rows, is_query=True, is_candidate=self.one_table
        )
        self.n_queries = self.n_candidates = rows.count()
        if not self.one_table:
            self.candidates = to_points(among, is_query=False, is_candidate=True)
            self.n_candidates = among.count()
            self.points = self.queries.unionByName(self.candidates)

    def blocks(self, hashes: DataFrame, size: int) -> GroupedData:
        """Group points adjacent in hash order, with at most ``size`` queries and ``size`` candidates per group.

        Only ids and hashes are sorted; the vectors are joined back afterwards.
        """
        n_parts = math.ceil(self.n_queries / size)
        n_blocks = math.ceil(self.n_candidates / size)
        ranked = running_sums(
            hashes, ["table_no"], ["coarse", "fine", "id", "asks"], ["asks", "answers"]
        )
        block_sql = (
            f"greatest(running_answers - 1, 0) * {n_blocks}BD DIV {self.n_candidates}L"
        )
        part_sql = f"greatest(running_asks - 1, 0) * {n_parts}BD DIV {self.n_queries}L"
        assigned = ranked.selectExpr(
            "id",
            "asks",
            f"table_no * {n_blocks}L + {block_sql} AS block",
            f"{part_sql} AS part",
        )
        range_sql = "array(part, part)"
        if not self.one_table:
            assigned = checkpoint(assigned)
            part_ranges = (
                assigned.filter("asks = 1")
                .groupBy("block")
                .agg(expr("array(min(part), max(part)) AS visitors"))
            )
            matched_candidates = assigned.filter("asks = 0").join(part_ranges, "block")
            assigned = assigned.filter("asks = 1").unionByName(
                matched_candidates, allowMissingColumns=True
            )
            range_sql = f"nvl(visitors, {range_sql})"

        point_blocks = assigned.groupBy("id", "asks").agg(
            expr(f"collect_list(struct(block, {range_sql} AS parts)) AS places")
        )
        members = (
            self.points.join(point_blocks, ["id", "asks"])
            .selectExpr(*self.points.columns, "inline(places)")
            .selectExpr(
                *self.points.columns,
                "block",
                "explode(sequence(parts[0], parts[1])) AS part",
            )
        )
        # Blocks are small but expensive to process, so set the partition count to stop AQE coalescing them by size.
        n_partitions = max(
            get_parallelism(hashes.sparkSession),
            TABLES_PER_ROUND * max(n_blocks, n_parts) // BLOCKS_PER_TASK,
        )
        return members.repartition(n_partitions, "block", "part").groupBy(
            "block", "part"
        )


def _iter_lsh_rounds(
    inputs: _SearchInputs,
    pairs: DataFrame,
    anchors: np.ndarray,
    k: int,
    size: int,
    seed: int,
) -> Iterator[DataFrame]:
    """Yield each query's ``k`` nearest neighbours so far, after each round of new random hash tables."""
    rng = np.random.default_rng(seed)
    find_nearest = partial(_nearest, k, inputs.one_table)
    while True:
        blocks = inputs.blocks(_compute_lsh_hashes(inputs.points, anchors, rng), size)
        new_pairs = blocks.applyInArrow(
            lambda block: find_nearest(block.sort_by("id")), _PAIRS
        )
        previous = pairs
        pairs = materialize(
            _top_k_neighbours(new_pairs.unionByName(pairs.drop("neighbour_no")), k)
        )
        release_materialized(previous)
        yield pairs


def _sample_points(points: DataFrame, seed: int) -> pa.Table:
    return (
        points.select("id", "vector")
        .orderBy(xxhash64(lit(seed), "id"), "id")
        .limit(PROBES)
        .toArrow()
    )


def _exact_kth_distances(
    candidates: DataFrame, probes: pa.Table, k: int, one_table: bool
) -> DataFrame:
    """Compute each probe's exact distance to its k-th nearest candidate. Each task keeps only its top k per probe."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = np.full((len(probes), k), np.inf)
        for batch in batches:
            _, distances = _nearest_candidates(probes, batch, k, one_table)
            top_k = np.sort(np.hstack([top_k, distances]))[:, :k]
        yield pa.record_batch(
            {"id": probes["id"].to_numpy().repeat(k), "radius": top_k.ravel()}
        )

    rank_sql = "row_number() OVER (PARTITION BY id ORDER BY radius) AS place"
    return (
        candidates.mapInArrow(scan_partition, "id bigint, radius double")
        .selectExpr("*", rank_sql)
        .filter(f"place = {k}")
    )


def _compute_lsh_hashes(
    points: DataFrame, anchors: np.ndarray, rng: np.random.Generator
) -> DataFrame:
    """Compute each point's ``coarse`` and ``fine`` hash for every hash table in one round."""
    anchor_indices = rng.integers(
        len(anchors), size=(TABLES_PER_ROUND, SYMBOLS, 2**BITS_PER_SYMBOL)
    )
    directions = rng.normal(size=(TABLES_PER_ROUND, anchors.shape[1], BITS_PER_SYMBOL))

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        codes = _hash_by_anchors(
            lists_to_matrix(vectors), anchors, anchor_indices
        ), _hash_by_projections(lists_to_matrix(vectors), anchors, directions)
        return pa.StructArray.from_arrays(
            [matrix_to_lists(_pack_symbols(symbols).T) for symbols in codes],
            ["coarse", "fine"],
        )

    hashed = points.withColumn(
        "own",
        arrow_udf(hash_vectors, "coarse array<bigint>, fine array<bigint>")("vector"),
    )
    per_table = hashed.selectExpr(
        "*", "posexplode(arrays_zip(own.coarse, own.fine)) AS (table_no, hash)"
    )
    return checkpoint(per_table.select("table_no", "hash.*", "id", "asks", "answers"))


def _hash_by_anchors(
    vectors: np.ndarray, anchors: np.ndarray, anchor_indices: np.ndarray
) -> np.ndarray:
    """Return symbols indexed by (table, vector, position), each identifying the nearest of that position's anchors."""
    sq_distances, _ = approx_squared_distances(vectors, anchors)
    return np.array(
        [
            sq_distances[:, table_indices].argmin(axis=2)
            for table_indices in anchor_indices
        ]
    )


def _hash_by_projections(
    vectors: np.ndarray, anchors: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Return symbols indexed by (table, vector, position): one bit per projection, quantised to the anchors' range."""
    low = (anchors @ directions).min(axis=1, keepdims=True)
    span = np.ptp(anchors @ directions, axis=1, keepdims=True)
    scaled = (vectors @ directions - low) / np.where(span > 0, span, 1)
    quantised = (scaled.clip(0, 1) * (2**SYMBOLS - 1)).astype(np.int64)
    return (quantised[:, :, None] >> np.arange(SYMBOLS)[::-1, None] & 1) @ (
        1 << np.arange(BITS_PER_SYMBOL)
    )


def _pack_symbols(symbols: np.ndarray) -> np.ndarray:
    return (symbols << BITS_PER_SYMBOL * np.arange(SYMBOLS)[::-1]).sum(axis=2)


def _nearest(k: int, one_table: bool, block: pa.Table) -> pa.Table:
    """Find each query's k nearest candidates within a block, which must contain at least k candidates."""
    queries, candidates = (
        block.filter(block[role].to_numpy() == 1) for role in ("asks", "answers")
    )
    indices, distances = _nearest_candidates(queries, candidates, k, one_table)
    ids = queries["id"].to_numpy().repeat(k)
    neighbour_ids = candidates["id"].to_numpy()[indices]
    return pa.table(
        {
            "id": ids,
            "neighbour_id": neighbour_ids.ravel(),
            "distance": distances.ravel(),
        }
    )


def _nearest_candidates(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int, one_table: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of up to k nearest candidates per query. Self-matches get infinite distance."""
    query_vectors = lists_to_matrix(queries["vector"])
    candidate_vectors = lists_to_matrix(candidates["vector"])
    is_self_match = one_table & (
        queries["id"].to_numpy()[:, None] == candidates["id"].to_numpy()
    )
    sq_distances, _ = approx_squared_distances(query_vectors, candidate_vectors)
    sq_distances[is_self_match] = np.inf
    indices = np.argpartition(sq_distances, min(k, len(candidate_vectors)) - 1, axis=1)[
        :, :k
    ]
    distances = np.column_stack(
        [
            np.sqrt(((query_vectors - candidate_vectors[idx]) ** 2).sum(axis=1))
            for idx in indices.T
        ]
    )
    return indices, np.where(
        np.take_along_axis(is_self_match, indices, axis=1), np.inf, distances
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Deduplicate the candidate pairs from all hash tables and keep each row's k nearest neighbours."""
    deduplicated = (
        pairs.repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.min("distance").alias("distance"))
    )
    rank_sql = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS neighbour_no"
    return deduplicated.selectExpr("*", rank_sql).filter(f"neighbour_no <= {k}")
