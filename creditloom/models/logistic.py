"""L2-regularised logistic regression for the probability that a loan is paid.

The objective is ``c`` times the weighted sum of log losses plus half the sum of squared
coefficients; the intercept is not penalised. Newton's method converges in about ten passes over
the data, and each pass is shared by all values of ``c`` and all cross-validation folds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from creditloom.functions.labels import probability
from creditloom.functions.numbers import weighted_sum
from creditloom.functions.sql import literal
from creditloom.models.blocks import RowBlocks
from creditloom.models.scaling import Scaler, ScalerFactory
from creditloom.operators.sampling import NUM_FOLDS, class_sizes, stratified_folds
from creditloom.runtime import run_concurrently, create_local_df
from creditloom.sources.settings import read_settings, write_settings

C_GRID = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
# Stop when a step's predicted decrease is below this fraction of the objective, so the test is independent of row count.
CONVERGENCE_TOLERANCE = 1e-13
MAX_ITERATIONS = 200

_NO_FOLD = -1


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression and its feature scaler. A model that could not be trained scores every row as null."""

    scaler: Scaler
    c: float | None = None
    intercept: float | None = None
    coefficients: list[float] | None = None
    accuracy_by_c: list[list[float]] = field(default_factory=list)

    def log_odds(self) -> Column:
        """Return the log odds of paid as a column expression over the unscaled features."""
        if self.coefficients is None:
            return expr(literal(None))
        return weighted_sum(
            self.scaler.expressions(), self.coefficients, self.intercept
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``c``, ``p_paid`` and ``p_default`` to rows with unscaled features. A null feature gives null scores."""
        log_odds = self.log_odds()
        return rows.withColumns(
            {
                "c": expr(literal(self.c)),
                "p_paid": probability(log_odds),
                "p_default": probability(-log_odds),
            }
        )

    def tuning_report(self, spark: SparkSession) -> DataFrame:
        """Return the cross-validated accuracy for each ``c`` evaluated."""
        trials = [(c, accuracy, c == self.c) for c, accuracy in self.accuracy_by_c]
        return create_local_df(spark, trials, "c double, accuracy double, best boolean")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one line of JSON, overwriting any existing model at ``path``."""
        write_settings(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by :meth:`save`."""
        settings = read_settings(spark, path)
        return cls(**{**settings, "scaler": Scaler(**settings["scaler"])})


def fit_logistic(
    train: DataFrame,
    scaler: Scaler,
    c: float = 1.0,
    balanced: bool = False,
    weight: str = "1",
) -> LogisticModel:
    """Fit a single model. The training rows must have no nulls and include both classes.

    ``balanced`` weights the classes equally. ``weight`` is a SQL expression for an additional per-row sample weight.
    """
    return fit_logistic_path(train, scaler, [c], balanced, weight)[0]


def fit_logistic_path(
    train: DataFrame,
    scaler: Scaler,
    grid: Sequence[float],
    balanced: bool = False,
    weight: str = "1",
) -> list[LogisticModel]:
    """Fit a :func:`fit_logistic` model for each ``c`` in ``grid``, sharing passes over the data."""
    class_counts = class_sizes(train)
    if not all(class_counts):
        return [LogisticModel(scaler)] * len(grid)
    class_weights = np.outer(
        grid,
        _balanced_class_weights(np.array([class_counts])) if balanced else np.ones(2),
    )
    blocks = RowBlocks(
        train, ["status", "0", weight, *scaler.expressions()], sum(class_counts)
    )
    weights, _ = _solve_newton(
        blocks, len(scaler.features), np.full(len(grid), _NO_FOLD), class_weights
    )
    return [
        LogisticModel(scaler, c, params[0], params[1:])
        for c, params in zip(grid, weights.tolist())
    ]


def fit_univariate_logistic(
    train: DataFrame, features: Sequence[str]
) -> list[LogisticModel]:
    """Fit a separate :func:`fit_logistic` model for each unscaled feature, sharing passes over the data."""
    class_counts = class_sizes(train)
    scalers = [Scaler.unchanged(train, [feature]) for feature in features]
    if not all(class_counts):
        return [LogisticModel(scaler) for scaler in scalers]
    blocks = RowBlocks(train, ["status", "0", "1", *features], sum(class_counts))
    weights, _ = _solve_newton(
        blocks,
        1,
        np.full(len(features), _NO_FOLD),
        np.ones((len(features), 2)),
        _compute_univariate_derivatives,
    )
    return [
        LogisticModel(scaler, 1.0, params[0], params[1:])
        for scaler, params in zip(scalers, weights.tolist())
    ]


def tune_logistic(
    train: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = ("loan_id",),
    grid: Sequence[float] = C_GRID,
    folds: int = NUM_FOLDS,
    scaling: ScalerFactory = Scaler.minmax,
) -> LogisticModel:
    """Scale the features and fit with balanced class weights, selecting ``c`` by cross-validation.

    The best ``c`` has the highest mean accuracy over stratified folds, with ties going to the smallest.
    Rows must have no nulls and be unique on ``keys``, and each class needs at least two rows.
    """
    spark, grid = train.sparkSession, sorted(grid)
    scaler, class_counts = run_concurrently(
        spark, partial(scaling, train, features), partial(class_sizes, train)
    )
    if min(class_counts) < 2:
        return LogisticModel(scaler)

    # Each c has one model per fold, followed by a refit on all rows. Rows are assigned to folds round-robin.
    fold_ids = [*range(folds), _NO_FOLD]
    held_out_counts = np.array(
        [
            [len(range(fold, size, folds)) for size in class_counts]
            for fold in range(folds)
        ]
        + [[0, 0]]
    )
    class_weights = np.vstack(
        [
            c * _balanced_class_weights(np.array(class_counts) - held_out_counts)
            for c in grid
        ]
    )
    blocks = RowBlocks(
        stratified_folds(train, keys, folds),
        ["status", "fold", "1", *scaler.expressions()],
        sum(class_counts),
    )
    weights, correct_counts = _solve_newton(
        blocks, len(features), np.tile(fold_ids, len(grid)), class_weights
    )

    fold_sizes = {
        fold: int(size) for fold, size in enumerate(held_out_counts.sum(axis=1)) if size
    }
    accuracies = [
        sum(
            Fraction(int(correct_by_fold[fold]), size)
            for fold, size in fold_sizes.items()
        )
        / len(fold_sizes)
        for correct_by_fold in correct_counts.reshape(len(grid), len(fold_ids))
    ]
    best_index = accuracies.index(max(accuracies))
    intercept, *coefficients = weights.reshape(len(grid), len(fold_ids), -1)[
        best_index, -1
    ].tolist()
    trials = [[c, float(accuracy)] for c, accuracy in zip(grid, accuracies)]
    return LogisticModel(scaler, grid[best_index], intercept, coefficients, trials)


def _balanced_class_weights(class_counts: np.ndarray) -> np.ndarray:
    """For each pair of class counts, return the sample weights that give each class half of the total weight."""
    return class_counts.sum(axis=1, keepdims=True) / (2 * class_counts)


def _solve_newton(
    blocks: RowBlocks,
    n_features: int,
    held_out: np.ndarray,
    class_weights: np.ndarray,
    derivatives_fn: Callable | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one model by Newton's method per entry of ``held_out`` (its validation fold) and ``class_weights``.

    Returns each model's weights, intercept first, and its number of correct predictions on the held-out fold.
    """
    penalty_mask = np.array([0.0] + [1.0] * n_features)
    weights = np.zeros((len(held_out), n_features + 1))
    step = np.zeros_like(weights)
    best_objective = np.full(len(held_out), np.inf)
    for _ in range(MAX_ITERATIONS):
        trial_weights = weights + step
        sums = blocks.sum(
            partial(
                derivatives_fn or _compute_derivatives,
                trial_weights,
                held_out,
                class_weights,
            )
        )
        objective = sums[:, 1] + (penalty_mask * trial_weights**2).sum(axis=1) / 2
        gradient = sums[:, 2 : n_features + 3] + penalty_mask * trial_weights
        hessian = sums[:, n_features + 3 :].reshape(
            -1, n_features + 1, n_features + 1
        ) + np.diag(penalty_mask)

        # Backtracking: halve and retry steps that increased the objective; the other models take a new Newton step.
        accepted = objective <= best_objective * (1 + 1e-12)
        weights[accepted], best_objective[accepted] = (
            trial_weights[accepted],
            objective[accepted],
        )
        step /= 2
        step[accepted] = -np.linalg.solve(
            hessian[accepted], gradient[accepted, :, None]
        )[:, :, 0]
        if (
            np.abs((gradient * step).sum(axis=1))
            <= CONVERGENCE_TOLERANCE * best_objective
        ).all():
            return weights + step, sums[:, 0]
    raise ArithmeticError(
        f"Logistic regression did not converge in {MAX_ITERATIONS} passes."
    )


def _compute_derivatives(
    weights: np.ndarray,
    held_out: np.ndarray,
    class_weights: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Compute each model's count of correct held-out predictions, loss, gradient and Hessian over one block."""
    is_paid = block[:, :1] == 1
    is_held_out = block[:, 1:2] == held_out
    x = np.column_stack([np.ones(len(block)), block[:, 3:]])
    log_odds = x @ weights.T
    loss_if_paid = np.logaddexp(0, -log_odds)
    p_paid = np.exp(-loss_if_paid)
    sample_weights = (
        np.where(is_paid, class_weights[:, 1], class_weights[:, 0])
        * ~is_held_out
        * block[:, 2:3]
    )
    return np.column_stack(
        [
            (is_held_out & ((log_odds > 0) == is_paid)).sum(axis=0),
            (sample_weights * (loss_if_paid + log_odds * ~is_paid)).sum(axis=0),
            (sample_weights * (p_paid - is_paid)).T @ x,
            (sample_weights * p_paid * (1 - p_paid)).T
            @ (x[:, :, None] * x[:, None, :]).reshape(len(x), -1),
        ]
    )


def _compute_univariate_derivatives(
    weights: np.ndarray,
    held_out: np.ndarray,
    class_weights: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Apply :func:`_compute_derivatives` to univariate models, one per feature column of the block."""
    model_args = zip(weights[:, None], held_out[:, None], class_weights[:, None])
    return np.vstack(
        [
            _compute_derivatives(*args, block[:, [0, 1, 2, column]])
            for column, args in enumerate(model_args, 3)
        ]
    )
