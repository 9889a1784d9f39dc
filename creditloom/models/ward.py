"""Ward's hierarchical clustering (Ward, 1963), initialised from the cells of a grid summary.

Merging individual points would require comparing all pairs, so regardless of input size, clustering starts from
the finest grid with about ``start_groups`` non-empty cells. The result is exact if each distinct point has its own
cell. Otherwise Ward's method is applied to the cells, and the merges can differ substantially from point-level ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from creditloom.models.cells import GridSummary, summarise_on_grid
from creditloom.models.kmeans import CLUSTERS
from creditloom.runtime import create_local_df

INITIAL_CLUSTERS = 2_048


class Merge(NamedTuple):
    """A merge of two clusters, each identified by one of its cells. ``cost`` is the increase in the sum of squares."""

    cost: float
    kept: int
    absorbed: int
    smaller_size: int
    larger_size: int


@dataclass(frozen=True)
class WardHierarchy:
    """All merges from individual cells to a single cluster, in ascending order of cost."""

    cells: GridSummary
    merges: list[Merge]

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        columns: Sequence[str],
        start_groups: int = INITIAL_CLUSTERS,
    ) -> WardHierarchy:
        """Build the hierarchy with the nearest-neighbour chain algorithm (Murtagh, 1983)."""
        cells = summarise_on_grid(points, columns, start_groups)
        centroids = cells.centres.copy()
        sizes = cells.sizes.astype(float)
        merges, chain = [], []
        while len(merges) < len(sizes) - 1:
            chain = chain or [int(np.flatnonzero(sizes)[0])]
            current = chain[-1]
            costs = (
                sizes
                * sizes[current]
                / (sizes + sizes[current])
                * ((centroids - centroids[current]) ** 2).sum(axis=1)
            )
            costs[current] = costs[sizes == 0] = np.inf
            if len(chain) == 1 or costs.min() < costs[chain[-2]]:
                chain.append(int(costs.argmin()))
                continue
            target, chain = chain[-2], chain[:-2]
            merges.append(
                Merge(
                    float(costs[target]),
                    target,
                    current,
                    *sorted(map(int, sizes[[target, current]])),
                )
            )
            centroids[target] = np.average(
                centroids[[target, current]], axis=0, weights=sizes[[target, current]]
            )
            sizes[target], sizes[current] = sizes[target] + sizes[current], 0
        return cls(cells, sorted(merges, key=lambda merge: merge.cost))

    def transform(self, points: DataFrame, n_clusters: int = CLUSTERS) -> DataFrame:
        """Add ``cluster`` to the fitted points, numbered from 1 in order of the centroids' first coordinate."""
        cells = self.cells
        assignments = np.arange(len(self.cells.ids))
        for merge in self.merges[: max(len(assignments) - n_clusters, 0)]:
            assignments[assignments == assignments[merge.absorbed]] = assignments[
                merge.kept
            ]

        def compute_centroid(cluster_id: int) -> list[float]:
            return np.average(
                cells.centres[assignments == cluster_id],
                axis=0,
                weights=cells.sizes[assignments == cluster_id],
            ).tolist()

        label_by_id = {
            cluster_id: label
            for label, cluster_id in enumerate(
                sorted(set(assignments), key=compute_centroid), start=1
            )
        }
        labels = zip(cells.ids, map(label_by_id.get, assignments))
        cell_labels = create_local_df(
            points.sparkSession, labels, "_cell bigint, cluster int"
        )
        with_cell = points.withColumn("_cell", expr(cells.cell_of_row))
        return with_cell.join(broadcast(cell_labels), "_cell").drop("_cell")

    def top_merges(self, spark: SparkSession, count: int) -> DataFrame:
        """Return the last ``count`` merges of the dendrogram, with the ``clusters`` and ``wcss`` after each.

        ``start_groups`` is the initial cluster count and ``start_wcss`` the initial WCSS, 0 if the clustering is exact.
        """
        start_groups = len(self.cells.ids)
        start_wcss = self.cells.scatter.sum()
        wcss = start_wcss + np.cumsum([merge.cost for merge in self.merges])
        records = [
            (
                n_clusters,
                merge.smaller_size,
                merge.larger_size,
                (2 * merge.cost) ** 0.5,
                total,
                start_groups,
                start_wcss,
            )
            for n_clusters, merge, total in zip(
                range(1, count + 1), self.merges[::-1], wcss[::-1]
            )
        ]
        schema = "clusters int, smaller_size bigint, larger_size bigint, height double, wcss double"
        return create_local_df(
            spark, records, f"{schema}, start_groups int, start_wcss double"
        )
