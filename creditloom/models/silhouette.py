"""Mean silhouette score (Rousseeuw, 1987) using Euclidean distance, without computing pairwise distances.

Spark's evaluator only supports the squared form of this distance. This module instead compares each
point with the cells of a grid summary. A point's mean distance to a cell's members is bounded below
by its distance to their centroid and above by its root mean squared distance to them. This bounds
each silhouette score, and the grid is refined until the bounds on the means are within tolerance.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from creditloom.models.blocks import RowBlocks
from creditloom.models.cells import GridSummary, summarise_on_grid
from creditloom.runtime import create_local_df

TOLERANCE = 0.015
CELL_BUDGETS = (1_024, 4_096, 16_384, 65_536, 262_144)
DISTANCES_AT_ONCE = 250_000


def silhouette(
    points: DataFrame, columns: Sequence[str], group: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each group's size ``n`` and mean ``silhouette``, accurate to within ``tolerance``.

    ``group`` must be a low-cardinality integer column. The score is null if there is only one group.
    """
    schema = f"{group} int, n bigint, silhouette double"
    blocks = None
    for max_cells in CELL_BUDGETS:
        cells = summarise_on_grid(points, columns, max_cells, group)
        labels = np.unique(cells.groups)
        if len(labels) < 2:
            return create_local_df(
                points.sparkSession,
                [(label, cells.n, None) for label in labels],
                schema,
            )
        members = (cells.groups[:, None] == labels) * cells.sizes[:, None].astype(float)
        blocks = blocks or RowBlocks(points, [group, *columns], cells.n)
        group_sizes = members.sum(axis=0)
        lower, upper = (
            blocks.sum(partial(_sum_silhouette_bounds, cells, labels, members))
            / group_sizes
        )
        if (upper - lower).max() <= 2 * tolerance:
            return create_local_df(
                points.sparkSession,
                zip(labels, map(int, group_sizes), (lower + upper) / 2),
                schema,
            )
    raise ArithmeticError(
        f"No grid of up to {CELL_BUDGETS[-1]} cells gives the silhouette within {tolerance}."
    )


def _sum_silhouette_bounds(
    cells: GridSummary, names: np.ndarray, members: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Sum the lower and upper bounds of the silhouette scores in one block, per group.

    ``members`` holds the point count for each cell and each group label in ``names``.
    """
    # Centre on the median so that an extreme outlier does not reduce the precision of the other distances.
    sums = np.zeros((2, len(names)))
    origin = np.median(cells.centres, axis=0)
    centres = cells.centres - origin
    variances = cells.scatter / cells.sizes
    chunk_size = DISTANCES_AT_ONCE // len(centres) + 1
    for chunk in np.split(block, range(chunk_size, len(block), chunk_size)):
        group_mask = chunk[:, :1] == names
        points = chunk[:, 1:] - origin
        sq_distances = np.maximum(
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ centres.T
            + (centres**2).sum(axis=1),
            0,
        )
        other_counts = members.sum(axis=0) - group_mask
        lower, upper = (
            np.sqrt(bound) @ members / np.maximum(other_counts, 1)
            for bound in (sq_distances, sq_distances + variances)
        )
        for bound_idx, (within, between) in enumerate([(upper, lower), (lower, upper)]):
            a = within[group_mask]
            b = np.where(group_mask, np.inf, between).min(axis=1)
            is_defined = (other_counts[group_mask] > 0) & (np.maximum(a, b) > 0)
            sums[bound_idx] += (
                np.divide(
                    b - a, np.maximum(a, b), out=np.zeros_like(a), where=is_defined
                )
                @ group_mask
            )
    return sums
