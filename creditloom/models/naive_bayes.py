"""Gaussian naive Bayes, fitted with a single aggregation and scored with a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from creditloom.functions.labels import probability
from creditloom.functions.sql import array_sql, exprs, literal
from creditloom.models.scaling import Scaler

# Prevents zero variance when a feature is constant within a class.
VARIANCE_FLOOR = 1e-9


@dataclass(frozen=True)
class NaiveBayesModel:
    """Per-class statistics: the row count ``n`` and the ``means`` and ``variances`` of the feature expressions."""

    terms: list[str]
    classes: dict[int, Row]

    @classmethod
    def fit_scaled(cls, train: DataFrame, scaler: Scaler) -> NaiveBayesModel:
        """Fit on scaled features, using population variances plus ``VARIANCE_FLOOR``."""
        return cls._fit(
            train, scaler.expressions(), f"var_pop({{}}) + {VARIANCE_FLOOR}"
        )

    @classmethod
    def fit_unscaled(cls, train: DataFrame, features: Sequence[str]) -> NaiveBayesModel:
        """Fit on unscaled features, using sample variances clamped to at least ``VARIANCE_FLOOR``."""
        return cls._fit(
            train, list(features), f"greatest(var_samp({{}}), {VARIANCE_FLOOR})"
        )

    @classmethod
    def _fit(
        cls, train: DataFrame, terms: list[str], variance_template: str
    ) -> NaiveBayesModel:
        means = array_sql("avg({0})", terms)
        variances = array_sql(variance_template, terms)
        agg_exprs = exprs(
            "count(*) AS n", f"{means} AS means", f"{variances} AS variances"
        )
        class_stats = (
            train.filter("status IN (0, 1)").groupBy("status").agg(*agg_exprs).collect()
        )
        return cls(terms, {row.status: row for row in class_stats})

    def log_odds(self) -> Column:
        """Return the log odds of paid, summed per feature in log space to avoid likelihood underflow."""
        if len(self.classes) < 2:
            return expr(literal(None))

        def deviance_sql(status: int, index: int) -> str:
            mean = self.classes[status].means[index]
            variance = self.classes[status].variances[index]
            squared_diff = f"pow({self.terms[index]} - {literal(mean)}, 2)"
            return f"({squared_diff} / {literal(variance)} + {literal(math.log(variance))})"

        deviance_diff = " + ".join(
            f"({deviance_sql(0, i)} - {deviance_sql(1, i)})"
            for i in range(len(self.terms))
        )
        return expr(
            f"{literal(math.log(self.classes[1].n / self.classes[0].n))} + ({deviance_diff}) / 2"
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``p_paid`` and ``p_default``. Both are null unless the training data contained both classes."""
        log_odds = self.log_odds()
        return rows.withColumns(
            {"p_paid": probability(log_odds), "p_default": probability(-log_odds)}
        )
