"""Single-machine reference implementations of the models and metrics, used to verify the Spark versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from creditloom.plans.bank_sql import WITH_BANK
from tests.comparing import to_sorted_pandas, run_sql


def load_labelled_loans(bank_dir: str, features: list[str]) -> pd.DataFrame:
    """Load labelled loans with non-null features using DuckDB, sorted by ``loan_id``."""
    loans = to_sorted_pandas(
        run_sql(
            f"{WITH_BANK} SELECT *, draw >= 0.8 AS validation FROM labelled", bank_dir
        ),
        "loan_id",
    )
    return loans.dropna(subset=features).reset_index(drop=True)


def minmax(rows: pd.DataFrame, train: pd.DataFrame, features: list[str]) -> np.ndarray:
    low = train[features].min()
    high = train[features].max()
    return ((rows[features] - low) / (high - low).replace(0, np.inf)).to_numpy(float)


def standardise(
    rows: pd.DataFrame, train: pd.DataFrame, features: list[str], ddof: int = 0
) -> np.ndarray:
    mean = train[features].mean()
    std = train[features].std(ddof=ddof)
    return ((rows[features] - mean) / std.replace(0, np.inf)).to_numpy(float)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.nan_to_num(log_odds))) * np.where(
        np.isnan(log_odds), np.nan, 1
    )


def logistic(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, c: float, balanced: bool
) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps and return probabilities for ``x_test``."""
    x = np.column_stack([np.ones(len(x)), x])
    y = np.asarray(y, int)
    sample_weights = c * (
        len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y))
    )
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(80):
        p = sigmoid(x @ weights)
        gradient = x.T @ (sample_weights * (p - y)) + penalty @ weights
        weights -= 0.5 * np.linalg.solve(
            x.T * (sample_weights * p * (1 - p)) @ x + penalty, gradient
        )
    return sigmoid(weights[0] + x_test @ weights[1:])


def predict_tuned_logistic(
    train: pd.DataFrame, rows: pd.DataFrame, features: list[str], c: float
) -> np.ndarray:
    return logistic(
        minmax(train, train, features),
        train.status,
        minmax(rows, train, features),
        c,
        balanced=True,
    )


def naive_bayes(
    x: np.ndarray, y: np.ndarray, x_test: np.ndarray, sample: bool
) -> np.ndarray:
    def log_joint(rows: np.ndarray) -> np.ndarray:
        variance = (
            np.maximum(rows.var(axis=0, ddof=1), 1e-9)
            if sample
            else rows.var(axis=0) + 1e-9
        )
        return (
            np.log(len(rows))
            - ((x_test - rows.mean(axis=0)) ** 2 / variance + np.log(variance)).sum(
                axis=1
            )
            / 2
        )

    return sigmoid(log_joint(x[y == 1]) - log_joint(x[y == 0]))


def nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's k nearest neighbours, breaking ties by lowest index."""
    indices = []
    distances = []
    axes = candidates.T.copy()
    for point in queries:
        distance = np.sqrt(sum((value - axis) ** 2 for value, axis in zip(point, axes)))
        neighbours = np.flatnonzero(
            distance <= np.partition(distance, min(k, len(distance)) - 1)[:k].max()
        )
        indices.append(neighbours[np.argsort(distance[neighbours], kind="stable")[:k]])
        distances.append(distance[indices[-1]])
    return np.array(indices), np.array(distances)


def auc(status: pd.Series, score: pd.Series | np.ndarray) -> float:
    status = np.asarray(status)
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    num_positive = (status == 1).sum()
    num_negative = (status == 0).sum()
    return (ranks[status == 1].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def principal_components(
    rows: pd.DataFrame, features: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the PCA scores and loadings, computed by singular value decomposition."""
    x = standardise(rows, rows, features, ddof=1)
    loadings = np.linalg.svd(x, full_matrices=False)[2]
    loadings *= np.sign([row[np.abs(row).argmax()] for row in loadings])[:, None]
    return x @ loadings.T, loadings


def wcss(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def nearest_centre(points: np.ndarray, centres) -> np.ndarray:
    return np.argmin(
        [((points - centre) ** 2).sum(axis=1) for centre in centres], axis=0
    )


def nearest_centroid_labels(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_ids = np.unique(labels)
    return cluster_ids[
        nearest_centre(
            points, [points[labels == label].mean(axis=0) for label in cluster_ids]
        )
    ]


def best_kmeans_cost(points: np.ndarray, k: int, num_restarts: int) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_restarts):
        labels = nearest_centre(points, rng.choice(points, k, replace=False))
        while ((new_labels := nearest_centroid_labels(points, labels)) != labels).any():
            labels = new_labels
        costs.append(wcss(points, labels))
    return min(costs)


def ward(points: np.ndarray, num_clusters: int) -> np.ndarray:
    labels = np.arange(len(points))
    while len(cluster_ids := np.unique(labels)) > num_clusters:
        sizes = np.bincount(labels)[cluster_ids]
        means = np.array(
            [points[labels == label].mean(axis=0) for label in cluster_ids]
        )
        costs = ((means[:, None] - means) ** 2).sum(axis=2) / (
            1 / sizes[:, None] + 1 / sizes
        )
        np.fill_diagonal(costs, np.inf)
        first, second = cluster_ids[list(np.unravel_index(costs.argmin(), costs.shape))]
        labels[labels == second] = first
    return labels


def silhouette_widths(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    labels = np.unique(labels, return_inverse=True)[1]
    sizes = np.bincount(labels)
    widths = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels)):
        distance_sums = np.bincount(
            labels, np.sqrt(((points - point) ** 2).sum(axis=1))
        )
        a = distance_sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(distance_sums / sizes, label).min()
        widths[i] = (b - a) / max(a, b) if sizes[label] > 1 and max(a, b) else 0
    return widths


def integrate_density(log_density, start: float, end: float) -> float:
    """Integrate a density from ``start`` to ``end`` using Simpson's rule."""
    x = np.linspace(start, end, 200_001)
    y = np.exp(log_density(x))
    return (
        (x[1] - x[0]) / 3 * (y[0] + y[-1] + 4 * y[1:-1:2].sum() + 2 * y[2:-1:2].sum())
    )


def student_p_value(t: float, dof: int) -> float:
    log_norm = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 1 - 2 * integrate_density(
        lambda x: log_norm - (dof + 1) / 2 * np.log1p(x * x / dof), 0, abs(t)
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Compute the p-value by integrating over the statistic's square root, whose density is smooth for any dof."""
    log_norm = (1 - dof / 2) * math.log(2) - math.lgamma(dof / 2)
    root = statistic**0.5
    return integrate_density(
        lambda x: log_norm + (dof - 1) * np.log(x) - x * x / 2,
        root,
        root + dof**0.5 + 12,
    )
