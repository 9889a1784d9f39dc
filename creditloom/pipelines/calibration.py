"""Probability calibration as the final pipeline stage, following a creditloom or MLlib classifier."""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.models.calibration import Calibration
from creditloom.pipelines.tuning import with_p_paid


class ScoreCalibrator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Calibrates scores against the 1/0 ``status``. Fit it on rows the upstream classifier was not trained on."""

    def _fit(self, dataset: DataFrame) -> ScoreCalibratorModel:
        return ScoreCalibratorModel(**Calibration.fit(with_p_paid(dataset))._asdict())


class ScoreCalibratorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Outputs calibrated ``p_paid`` and ``p_default``, and keeps the uncalibrated score as ``raw_p_paid``."""

    slope = Param(
        Params._dummy(),
        "slope",
        "what the log odds are multiplied by, or None if nothing was learned",
    )
    offset = Param(Params._dummy(), "offset", "what is then added to them")

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    @property
    def calibration(self) -> Calibration:
        """The linear transform that this stage applies to the log odds."""
        return Calibration(
            self.getOrDefault(self.slope), self.getOrDefault(self.offset)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.calibration.apply(
            with_p_paid(dataset).withColumn("raw_p_paid", col("p_paid"))
        )


def calibrated(model: PipelineModel, holdout_df: DataFrame) -> PipelineModel:
    """Return a pipeline of the unchanged fitted stages plus a calibration stage fitted on labelled holdout rows."""
    return Pipeline(stages=[*model.stages, ScoreCalibrator()]).fit(holdout_df)
