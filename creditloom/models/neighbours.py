"""Exact k-nearest-neighbour join that avoids a cross join.

The feature space is partitioned into regions with similar candidate counts. The first pass
searches each query's own region for an upper bound on the distance to its k-th nearest neighbour.
The second pass searches only the regions within that radius. Each task partitions its region
into patches and prunes them in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from creditloom.models.blocks import as_matrix
from creditloom.models.regions import SpatialPartitioner
from creditloom.operators.sampling import SEED
from creditloom.runtime import checkpoint, get_parallelism

NEIGHBOURS = 5

CANDIDATES_PER_REGION = 100_000
# Caps the size of the collected sample and the broadcast region table. Past this limit, regions get larger.
MOST_REGIONS = 50_000
REGIONS_PER_TASK = 4
PROBES_PER_REGION = 32
CANDIDATES_PER_PATCH = 256
# Approximate number of queries a task processes at a time, even in a skewed region.
QUERIES_PER_GROUP = 5_000
# Number of distance buckets per query. Only candidates in the nearest buckets are sorted.
RINGS = 128

_QUERY_COLUMNS = ["loan_id", "status"]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    features: Sequence[str],
    k: int = NEIGHBOURS,
    *,
    tie_break: Sequence[str] = ("loan_id",),
    reach: float = 1.0,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates by Euclidean distance, or all of them if there are fewer.

    Queries must be unique by ``loan_id`` and candidates by ``tie_break``, which orders equal distances.
    The result has the query's ``loan_id`` and ``status``, ``neighbour_no``, ``distance``, and the
    candidate's ``tie_break`` and ``status`` prefixed by ``neighbour_``. A ``reach`` below 1 gives a faster,
    approximate search that skips regions beyond that fraction of the radius. Each returned distance is
    then at most 1 / reach times the true one.
    """
    axes = [f"x{i}" for i in range(len(features))]
    order = [f"neighbour_{key}" for key in tie_break]
    search = _RegionSearch(axes, order, k, max(CANDIDATES_PER_PATCH, 4 * k), reach)
    coordinates = [
        f"double({feature}) AS {axis}" for feature, axis in zip(features, axes)
    ]
    queries = queries.selectExpr(*_QUERY_COLUMNS, *coordinates, "0D AS radius")
    candidates = candidates.selectExpr(
        *(f"{key} AS neighbour_{key}" for key in (*tie_break, "status")), *coordinates
    )

    # Among candidates with identical coordinates, only the first k can appear in any result.
    candidates = checkpoint(
        _top_k_per_group(candidates, k, per=axes, order=order).drop("neighbour_no")
    )
    partitioner = _build_spatial_partitioner(candidates.select(axes), search.patch_size)
    region_candidates = _assign_regions(candidates, partitioner, axes)
    num_partitions = max(
        get_parallelism(queries.sparkSession),
        len(partitioner.members) // REGIONS_PER_TASK,
    )

    with_radius = _meet(
        _assign_regions(queries, partitioner, axes),
        region_candidates,
        num_partitions,
        search.bound_radius,
        queries.schema,
    )
    pair_fields = [
        *queries.select(_QUERY_COLUMNS).schema,
        *candidates.drop(*axes).schema,
    ]
    pair_schema = StructType(pair_fields).add("distance", "double")
    pairs = _meet(
        _assign_regions(with_radius, partitioner, axes, reach),
        region_candidates,
        num_partitions,
        search.nearest,
        pair_schema,
    )
    # Each task holds few of a query's regions, so a partial top-k before the shuffle would add a sort and drop few rows.
    return _top_k_per_group(
        pairs.repartition("loan_id"), k, per=["loan_id"], order=["distance", *order]
    )


def _top_k_per_group(
    rows: DataFrame, k: int, per: Sequence[str], order: Sequence[str]
) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(per)} ORDER BY {', '.join(order)}) AS neighbour_no"
    return rows.selectExpr("*", rank_expr).filter(f"neighbour_no <= {k}")


def _build_spatial_partitioner(
    points: DataFrame, patch_size: int
) -> SpatialPartitioner:
    """Build a partitioner from a few sampled points per region. Its splits affect search speed, never the result."""
    n = max(points.count(), 1)
    min_regions = min(2 * get_parallelism(points.sparkSession), n // (2 * patch_size))
    num_regions = min(
        max(min_regions, math.ceil(n / CANDIDATES_PER_REGION)), MOST_REGIONS
    )
    sample = points.sample(min(PROBES_PER_REGION * num_regions / n, 1.0), SEED)
    return SpatialPartitioner(as_matrix(sample.toArrow()), PROBES_PER_REGION // 2)


def _assign_regions(
    points: DataFrame,
    partitioner: SpatialPartitioner,
    axes: Sequence[str],
    reach: float | None = None,
) -> DataFrame:
    """Add each point's ``region``. If ``reach`` is set, emit one row per region within ``reach`` times its radius."""

    def add_region(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            radius = None if reach is None else reach * batch["radius"].to_numpy()
            region_ids, row_indices = zip(
                *partitioner.visit(as_matrix(batch.select(axes)), radius)
            )
            region = np.repeat(region_ids, [len(indices) for indices in row_indices])
            yield batch.take(np.concatenate(row_indices)).append_column(
                "region", pa.array(region)
            )

    return points.mapInArrow(
        add_region, StructType(list(points.schema)).add("region", "long")
    )


def _meet(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    num_partitions: int,
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Cogroup queries and candidates by region and apply ``func``, salting skewed regions into several groups."""
    queries_df = checkpoint(queries_df)
    num_salts = expr(f"int(ceil(count(*) / {QUERIES_PER_GROUP})) AS shifts")
    salts_per_region = broadcast(queries_df.groupBy("region").agg(num_salts))

    def group_with_salt(rows: DataFrame, salt_expr: str) -> GroupedData:
        salted = (
            rows.join(salts_per_region, "region")
            .withColumn("shift", expr(salt_expr))
            .drop("shifts")
        )
        # The groups are small but expensive to process, so AQE must not coalesce partitions by size.
        return salted.repartition(num_partitions, "region", "shift").groupBy(
            "region", "shift"
        )

    cogrouped = group_with_salt(queries_df, "pmod(hash(loan_id), shifts)").cogroup(
        group_with_salt(candidates_df, "explode(sequence(0, shifts - 1))")
    )
    return cogrouped.applyInArrow(
        lambda queries, candidates: func(queries, candidates), schema
    )


@dataclass(frozen=True)
class _RegionSearch:
    """Local nearest-neighbour search over the queries and candidates of one region."""

    axes: list[str]
    order: list[str]
    k: int
    patch_size: int
    reach: float

    def bound_radius(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Set each query's ``radius`` to the distance to the k-th nearest candidate in its own patch."""
        query_points = as_matrix(queries.select(self.axes))
        points = as_matrix(candidates.select(self.axes))
        radius = np.full(len(query_points), np.inf)
        if len(points) >= self.k:
            patches = SpatialPartitioner(points, self.patch_size)
            for patch, indices in patches.visit(query_points):
                sq_distances, error_bound = approx_squared_distances(
                    query_points[indices], points[patches.members[patch]]
                )
                radius[indices] = np.sqrt(
                    np.partition(sq_distances, self.k - 1)[:, self.k - 1]
                    + 2 * error_bound
                )
        return queries.select([*_QUERY_COLUMNS, *self.axes]).append_column(
            "radius", pa.array(radius)
        )

    def nearest(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's k nearest candidates within its radius."""
        candidates = candidates.sort_by(
            [(column, "ascending") for column in self.order]
        )
        query_points = as_matrix(queries.select(self.axes))
        points = as_matrix(candidates.select(self.axes))
        radius = queries["radius"].to_numpy()
        patches = SpatialPartitioner(points, self.patch_size)
        pairs = []
        for patch, indices in patches.visit(query_points, self.reach * radius):
            sq_distances, error_bound = approx_squared_distances(
                query_points[indices], points[patches.members[patch]]
            )
            near_query, near_point = np.nonzero(
                sq_distances <= (radius[indices] ** 2 + error_bound)[:, None]
            )
            pairs.append([indices[near_query], patches.members[patch][near_point]])

        # Sum axis by axis so that identical points get bit-identical distances in every task.
        query_idx, point_idx = np.hstack(pairs)
        distance = np.sqrt(
            sum(
                (a[query_idx] - b[point_idx]) ** 2
                for a, b in zip(query_points.T.copy(), points.T.copy())
            )
        )
        selected = _prefilter_nearest_pairs(
            query_idx, distance, len(query_points), self.k
        )
        query_idx, point_idx, distance = (
            query_idx[selected],
            point_idx[selected],
            distance[selected],
        )
        sort_order = np.lexsort((point_idx, distance, query_idx))
        rank_in_query = np.arange(len(sort_order)) - np.searchsorted(
            query_idx[sort_order], query_idx[sort_order]
        )
        top_k = sort_order[rank_in_query < self.k]
        return pa.table(
            {
                column: queries[column].take(query_idx[top_k])
                for column in _QUERY_COLUMNS
            }
            | {
                column: candidates[column].take(point_idx[top_k])
                for column in [*self.order, "neighbour_status"]
            }
            | {"distance": distance[top_k]}
        )


def _prefilter_nearest_pairs(
    query: np.ndarray, distance: np.ndarray, num_queries: int, k: int
) -> np.ndarray:
    """Return the indices of pairs in the distance buckets that cover each query's k nearest. Ties share a bucket."""
    max_distance = np.zeros(num_queries)
    np.maximum.at(max_distance, query, distance)
    with np.errstate(invalid="ignore"):
        buckets = query * RINGS + np.fmin(
            distance / max_distance[query] * RINGS, RINGS - 1
        ).astype(np.intp)
    counts = np.bincount(buckets, minlength=num_queries * RINGS).reshape(
        num_queries, RINGS
    )
    return np.flatnonzero((counts.cumsum(axis=1) - counts < k).take(buckets))


def approx_squared_distances(
    query_points: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return squared distances computed by matrix multiplication, and a rounding error bound per query."""
    origin = points[0] if len(points) else 0
    query_points = query_points - origin
    points = points - origin
    query_sq_norms = (query_points**2).sum(axis=1)
    point_sq_norms = (points**2).sum(axis=1)
    left = np.column_stack(
        [-2 * query_points, query_sq_norms, np.ones(len(query_points))]
    )
    right = np.column_stack([points, np.ones(len(points)), point_sq_norms])
    return left @ right.T, 1e-13 * (query_sq_norms + point_sq_norms.max(initial=0))
