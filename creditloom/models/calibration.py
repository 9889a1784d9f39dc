"""Platt scaling (Platt, 1999): a monotonic mapping from model scores to calibrated probabilities.

Class weights, labels from another model and pure leaves all produce scores that rank loans well but are not
repayment probabilities. Applying a 0.5 threshold or pricing a loan requires calibrated probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from creditloom.functions.labels import probability
from creditloom.models.logistic import fit_univariate_logistic
from creditloom.operators.sampling import class_sizes
from creditloom.runtime import checkpoint

# Added to both class probabilities, so that scores of 0 and 1 have finite log odds and distinct scores stay distinct.
SMOOTHING = 0.001


class Calibration(NamedTuple):
    """A linear map from a score's log odds to calibrated log odds. If ``slope`` is None, scores are unchanged."""

    slope: float | None = None
    offset: float | None = None

    @classmethod
    def fit(cls, scored_df: DataFrame) -> Calibration:
        """Fit on all rows with a non-null ``p_paid`` and a 1/0 ``status``, provided that both classes are present.

        The ranking is never reversed: if scores do not increase with repayment, all map to the base repayment rate.
        """
        return cls.fit_each(scored_df, ["p_paid"])[0]

    @classmethod
    def fit_each(
        cls, scored_df: DataFrame, columns: Sequence[str]
    ) -> list[Calibration]:
        """Run :meth:`fit` for several score columns, sharing passes over the rows where all of them are non-null."""
        log_odds = {
            f"log_odds_{i}": _log_odds(column) for i, column in enumerate(columns)
        }
        train_df = checkpoint(
            scored_df.withColumns(log_odds).select("status", *log_odds)
        ).dropna()
        models = fit_univariate_logistic(train_df, list(log_odds))
        if models[0].coefficients is None:
            return [cls()] * len(models)
        calibrations = [cls(model.coefficients[0], model.intercept) for model in models]
        if all(calibration.slope > 0 for calibration in calibrations):
            return calibrations
        n_unpaid, n_paid = class_sizes(train_df)
        return [
            (
                calibration
                if calibration.slope > 0
                else cls(0.0, math.log(n_paid / n_unpaid))
            )
            for calibration in calibrations
        ]

    def p_paid(self, column: str) -> Column:
        """Return the calibrated repayment probability for a score column."""
        return (
            col(column)
            if self.slope is None
            else probability(self.slope * _log_odds(column) + self.offset)
        )

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Set ``p_paid`` and ``p_default`` to the calibrated probabilities; null scores stay null."""
        if self.slope is None:
            return scored_df.withColumn("p_default", 1 - col("p_paid"))
        log_odds = self.slope * _log_odds("p_paid") + self.offset
        return scored_df.withColumns(
            {"p_paid": probability(log_odds), "p_default": probability(-log_odds)}
        )


def _log_odds(column: str) -> Column:
    return expr(f"ln((`{column}` + {SMOOTHING}D) / (1 - `{column}` + {SMOOTHING}D))")
