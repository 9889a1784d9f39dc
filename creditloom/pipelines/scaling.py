"""Feature scaling as a pipeline stage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from creditloom.models.scaling import Scaler

SCALING_METHODS = {
    "minmax": Scaler.minmax,
    "standard": Scaler.standard,
    "sample": partial(Scaler.standard, sample=True),
}


class FeatureStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable stages that use the ``inputCols`` features and accept params as keyword arguments."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class FeatureScaler(FeatureStage, Estimator):
    """Fits min-max or standard scaling to each feature.

    Unlike MLlib's scalers, it needs no vector column, preserves nulls, and maps a constant feature to 0.
    """

    method = Param(
        Params._dummy(),
        "method",
        f"one of {', '.join(SCALING_METHODS)}",
        TypeConverters.toString,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(method="minmax")

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        scaler = SCALING_METHODS[self.getOrDefault(self.method)](
            dataset, self.getInputCols()
        )
        return FeatureScalerModel(
            inputCols=scaler.features, origins=scaler.origins, units=scaler.units
        )


class FeatureScalerModel(FeatureStage, Model):
    """Adds scaled features, named by :func:`scaled_column_names`, without clipping. Input columns are unchanged."""

    origins = Param(Params._dummy(), "origins", "what is taken off each feature")
    units = Param(Params._dummy(), "units", "what each feature is then divided by")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaler = Scaler(
            self.getInputCols(),
            self.getOrDefault(self.origins),
            self.getOrDefault(self.units),
        )
        return dataset.withColumns(
            dict(
                zip(
                    scaled_column_names(scaler.features),
                    map(expr, scaler.expressions()),
                )
            )
        )


def scaled_column_names(features: Sequence[str]) -> list[str]:
    """Return the output column names for the scaled features."""
    return [f"scaled_{feature}" for feature in features]
