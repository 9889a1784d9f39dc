"""Feature scaling that is fitted on one DataFrame and applied to others without clipping."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.functions.sql import array_sql, literal


@dataclass(frozen=True)
class Scaler:
    """Maps each feature to ``(value - origin) / unit``.

    A constant feature has unit 0 and scales to 0. If fitted on an empty DataFrame, all outputs are null.
    """

    features: list[str]
    origins: list[float | None]
    units: list[float | None]

    @classmethod
    def minmax(cls, rows: DataFrame, features: Sequence[str]) -> Scaler:
        """Fit a min-max scaler that maps the given rows to [0, 1]."""
        return cls._fit(rows, features, "min({0})", "max({0}) - min({0})")

    @classmethod
    def standard(
        cls, rows: DataFrame, features: Sequence[str], sample: bool = False
    ) -> Scaler:
        """Fit a z-score scaler using the population standard deviation, or the sample one if ``sample`` is set."""
        stddev_func = "stddev_samp" if sample else "stddev_pop"
        return cls._fit(
            rows,
            features,
            "avg({0})",
            "IF(min({0}) = max({0}), 0, " + stddev_func + "({0}))",
        )

    @classmethod
    def unchanged(cls, rows: DataFrame, features: Sequence[str]) -> Scaler:
        """Return an identity scaler for features that were already scaled upstream."""
        return cls(list(features), [0.0] * len(features), [1.0] * len(features))

    @classmethod
    def _fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        origin_template: str,
        unit_template: str,
    ) -> Scaler:
        values = [f"double({feature})" for feature in features]
        return cls(
            list(features),
            *rows.selectExpr(
                array_sql(origin_template, values), array_sql(unit_template, values)
            ).first(),
        )

    def expressions(self) -> list[str]:
        """Return a SQL expression for each scaled feature."""
        return [
            (
                f"IF({feature} IS NULL, NULL, 0D)"
                if unit == 0
                else f"({feature} - {literal(origin)}) / {literal(unit)}"
            )
            for feature, origin, unit in zip(self.features, self.origins, self.units)
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the feature columns with their scaled values."""
        return rows.withColumns(dict(zip(self.features, map(expr, self.expressions()))))


ScalerFactory = Callable[[DataFrame, Sequence[str]], Scaler]
