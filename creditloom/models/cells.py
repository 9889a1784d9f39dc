"""Bounded-size summaries of any number of points, built by aggregating them into grid cells.

Each point belongs to exactly one cell. A cell's count, centroid and scatter are sufficient statistics
for sums of squares (the clustering features of BIRCH; Zhang, Ramakrishnan and Livny, 1996).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.sql import array_sql, exprs, literal

# Candidate grid resolutions, as the number of bins along the widest coordinate. A double can distinguish
# 2 ** 52 bins, and at the last resolution each distinct point gets its own cell.
GRID_STEPS = [0, *(2 ** (level / 2) for level in range(106))]
GRIDS_PER_SCAN = 11


@dataclass(frozen=True)
class GridSummary:
    """Per-cell statistics: id, ``group``, point count, centroid, and sum of squared distances to the centroid.

    ``columns`` and ``cell_of_row`` are the SQL expressions for a row's coordinates and its cell id.
    """

    columns: list[str]
    cell_of_row: str
    ids: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    centres: np.ndarray
    scatter: np.ndarray

    @property
    def n(self) -> int:
        return int(self.sizes.sum())


def coordinate_exprs(columns: Sequence[str]) -> list[str]:
    """Return SQL casting the columns to double. Nulls, such as a single row's undefined component, become 0."""
    return [f"nvl(double({column}) + 0D, 0D)" for column in columns]


def summarise_on_grid(
    points: DataFrame, columns: Sequence[str], max_cells: int, group: str = "0"
) -> GridSummary:
    """Aggregate points on the finest grid with up to about ``max_cells`` occupied cells, each within one ``group``."""
    coordinates = coordinate_exprs(columns)
    extent_exprs = array_sql("nvl(min({0}), 0)", coordinates), array_sql(
        "nvl(max({0}) - min({0}), 0)", coordinates
    )
    minimums, ranges = points.selectExpr(*extent_exprs).first()

    def build_cell_id_sql(resolution: str) -> str:
        scaled = {
            x: f"({x} - {literal(minimum)}) / {literal(max(ranges) or 1)}"
            for x, minimum in zip(coordinates, minimums)
        }
        bins = (
            f"IF({resolution} < {literal(GRID_STEPS[-1])}, floor({scaled[x]} * {resolution}), {x})"
            for x in coordinates
        )
        return f"xxhash64({group}, {', '.join(bins)})"

    cell_id_sql = build_cell_id_sql(
        literal(_find_finest_grid(points, build_cell_id_sql, max_cells))
    )

    # Pass through coordinates that are constant within a cell, to avoid rounding error.
    variance_sql = " + ".join(
        f"IF(min({x}) = max({x}), 0, var_pop({x}))" for x in coordinates
    )
    centre_sql = array_sql("IF(min({0}) = max({0}), min({0}), avg({0}))", coordinates)
    agg_exprs = exprs(
        f"max({group})",
        "count(*)",
        f"count(*) * ({variance_sql})",
        f"{centre_sql} AS centre",
    )
    cell_stats = points.groupBy(expr(f"{cell_id_sql} AS id")).agg(*agg_exprs).toArrow()
    centres = np.array(cell_stats["centre"].to_pylist()).reshape(-1, len(columns))
    # Sort cells by centroid so that seeded algorithms initialise deterministically.
    order = np.lexsort(centres.T[::-1])
    ids, groups, sizes, scatter = (
        column.to_numpy()[order] for column in cell_stats.columns[:4]
    )
    return GridSummary(
        coordinates, cell_id_sql, ids, groups, sizes, centres[order], scatter
    )


def _find_finest_grid(
    points: DataFrame, build_cell_id_sql: Callable[[str], str], max_cells: int
) -> float:
    """Return the last resolution before one that exceeds ``max_cells``, using a coarse-to-fine search."""
    finest, remaining = GRID_STEPS[0], GRID_STEPS[1:]
    while remaining:
        resolutions = remaining[:: -(len(remaining) // GRIDS_PER_SCAN + 1)]
        exploded_df = points.selectExpr(
            "*", f"explode(array({', '.join(map(literal, resolutions))})) AS _steps"
        )
        cell_counts = (
            exploded_df.groupBy("_steps")
            .agg(expr(f"approx_count_distinct({build_cell_id_sql('_steps')})"))
            .collect()
        )
        upper_bound = min(
            (resolution for resolution, n_cells in cell_counts if n_cells > max_cells),
            default=math.inf,
        )
        finest = max(
            [
                finest,
                *(resolution for resolution in resolutions if resolution < upper_bound),
            ]
        )
        remaining = [
            resolution for resolution in remaining if finest < resolution < upper_bound
        ]
    return finest
