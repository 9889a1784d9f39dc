"""k-means clustering with multiple random initialisations.

Each start is seeded and run to convergence on all rows. All starts and values of k share the same data passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from creditloom.functions.sql import literal
from creditloom.models.blocks import RowBlocks
from creditloom.models.cells import coordinate_exprs
from creditloom.models.draws import splitmix64
from creditloom.operators.sampling import SEED
from creditloom.runtime import create_local_df

CLUSTERS = 4
STARTS = 25
ELBOW_STARTS = 10
ELBOW_MAX_K = 10
# A run has converged once at most this fraction of the points would be reassigned to another cluster.
SETTLED_SHARE = 0.005
MAX_STEPS = 1_000


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres, numbered from 1, and their within-cluster sum of squares (WCSS)."""

    columns: list[str]
    centres: np.ndarray
    wcss: float

    def transform(self, points: DataFrame) -> DataFrame:
        """Add a ``cluster`` column with the 1-based index of the nearest centre."""
        distances_sql = ", ".join(
            " + ".join(
                f"pow({column} - {literal(value)}, 2)"
                for column, value in zip(self.columns, centre)
            )
            for centre in self.centres
        )
        with_distances = points.selectExpr(
            "*", f"cast(array({distances_sql}) AS array<double>) AS _squares"
        )
        return with_distances.selectExpr(
            *points.columns,
            "int(array_position(_squares, array_min(_squares))) AS cluster",
        )


def fit_kmeans(
    points: DataFrame,
    columns: Sequence[str],
    ks: Sequence[int] = (CLUSTERS,),
    starts: int = STARTS,
    seed: int = SEED,
) -> list[KMeansModel]:
    """Run Lloyd's algorithm ``starts`` times for each k and return the model with the lowest WCSS per k.

    Clusters are ordered by mean first coordinate. With fewer than k distinct points, each is its own cluster.
    """
    coordinates = coordinate_exprs(columns)
    n = points.count()
    if not n:
        return [KMeansModel(coordinates, np.zeros((0, len(columns))), 0.0) for _ in ks]
    blocks = RowBlocks(points, coordinates, n)
    initial_centres = _init_centres(blocks, len(columns), max(ks), starts, seed)

    # Each pass assigns points to the previous pass's means. If few are reassigned, the previous model is final.
    means = {
        (k, start): initial_centres[start, :k] for k in ks for start in range(starts)
    }
    models = {
        run: KMeansModel(coordinates, centres, np.inf) for run, centres in means.items()
    }
    for step in range(MAX_STEPS):
        stats = blocks.sum(
            partial(
                _accumulate_cluster_stats,
                [(models[run].centres, centres) for run, centres in means.items()],
                max(ks),
            )
        )
        for run, run_stats in zip(list(means), stats):
            if step and run_stats[:, 0].sum() <= SETTLED_SHARE * n:
                del means[run]
            else:
                models[run], means[run] = _lloyd_step(
                    coordinates, means[run], run_stats[: len(means[run])]
                )
        if not means:
            return [
                min(
                    (models[k, start] for start in range(starts)),
                    key=lambda model: model.wcss,
                )
                for k in ks
            ]
    raise ArithmeticError(f"k-means did not settle in {MAX_STEPS} steps.")


def elbow_curve(
    points: DataFrame,
    columns: Sequence[str],
    max_k: int = ELBOW_MAX_K,
    starts: int = ELBOW_STARTS,
) -> DataFrame:
    """Return the WCSS for each k from 1 to ``max_k``, and its ``delta`` from the previous k."""
    ks, n = range(1, max_k + 1), points.count()
    wcss = [model.wcss for model in fit_kmeans(points, columns, ks, starts)]
    rows = [
        (k, n, current, current - previous)
        for k, current, previous in zip(ks, wcss, wcss[:1] + wcss)
        if n
    ]
    return create_local_df(
        points.sparkSession, rows, "k int, n bigint, wcss double, delta double"
    )


def _init_centres(
    blocks: RowBlocks, dimensions: int, k: int, starts: int, seed: int
) -> np.ndarray:
    """Choose k initial centres per start with k-means++ (Arthur and Vassilvitskii, 2007), one centre per pass."""

    def min_by_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(left[:, :1] <= right[:, :1], left, right)

    chosen = np.zeros((starts, 0, dimensions))
    for salts in np.random.default_rng(seed).integers(
        2**64, size=(k, starts), dtype=np.uint64
    ):
        samples = blocks.reduce(
            partial(_sample_next_centres, chosen, salts), min_by_key
        )
        chosen = np.concatenate([chosen, samples[:, None, 1:]], axis=1)
    return chosen


def _sample_next_centres(
    chosen: np.ndarray, salts: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """For each start, return the smallest sampling key in the block, followed by the point that has it.

    Each distinct point gets an exponentially distributed key derived from its hash, with a rate equal to its squared
    distance to the nearest chosen centre. Taking the minimum samples points in proportion to that squared distance.
    """
    hashes = reduce(
        lambda acc, column: splitmix64(acc + column),
        block.T.copy().view(np.uint64),
        np.uint64(0),
    )
    samples = []
    for centres, salt in zip(chosen, salts):
        rates = np.min(
            [((block - centre) ** 2).sum(axis=1) for centre in centres] or [1.0], axis=0
        )
        with np.errstate(divide="ignore"):
            sampling_keys = (
                -np.log(((splitmix64(hashes + salt) >> 12) + 0.5) / 2**52) / rates
            )
        samples.append([sampling_keys.min(), *block[sampling_keys.argmin()]])
    return np.array(samples)


def _accumulate_cluster_stats(
    clusterings: list[tuple[np.ndarray, np.ndarray]],
    most_centres: int,
    block: np.ndarray,
) -> np.ndarray:
    """Aggregate one block per run and centre: newly assigned count, size, and sums of squared distances and offsets."""
    stats = []
    for previous_centres, centres in clusterings:
        labels = _nearest(block, centres)
        reassigned = labels != _nearest(block, previous_centres)
        offsets = block - centres[labels]
        row_stats = np.column_stack(
            [reassigned, np.ones(len(block)), (offsets**2).sum(axis=1), offsets]
        )
        stats.append(np.eye(most_centres)[labels].T @ row_stats)
    return np.array(stats)


def _lloyd_step(
    columns: list[str], centres: np.ndarray, stats: np.ndarray
) -> tuple[KMeansModel, np.ndarray]:
    """Return the model for the current centres and the updated cluster means, dropping empty clusters."""
    non_empty = stats[:, 1] > 0
    centres = centres[non_empty]
    sizes = stats[non_empty, 1:2]
    sum_sq = stats[non_empty, 2]
    offsets = stats[non_empty, 3:]
    means = centres + offsets / sizes
    order = np.lexsort(means.T[::-1])
    return (
        KMeansModel(
            columns, centres[order], float(sum_sq.sum() - (offsets**2 / sizes).sum())
        ),
        means[order],
    )


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Use the centre with the smallest norm as the origin, so distant outliers do not reduce other clusters' precision.
    origin = centres[(centres**2).sum(axis=1).argmin()]
    shifted_centres = centres - origin
    return (
        (shifted_centres**2).sum(axis=1) / 2 - (points - origin) @ shifted_centres.T
    ).argmin(axis=1)
