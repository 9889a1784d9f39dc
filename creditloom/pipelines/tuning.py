"""Cross-validation of creditloom and MLlib pipelines on a shared set of folds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from creditloom.functions.labels import predicted_status
from creditloom.operators.columns import union_all
from creditloom.operators.sampling import NUM_FOLDS, SEED
from creditloom.pipelines.scaling import FeatureScaler, scaled_column_names
from creditloom.pipelines.units import MODEL_FAMILIES, build_pipeline
from creditloom.runtime import checkpoint, map_concurrently

MAX_CONCURRENT_FITS = 6
# Built-in MLlib classifiers by family name: (estimator, fixed params, param to tune).
MLLIB_FAMILIES = {
    "lasso": (
        LogisticRegression,
        {"elasticNetParam": 1.0, "standardization": False},
        "regParam",
    ),
    "boosting": (GBTClassifier, {"seed": SEED}, "maxDepth"),
}


@dataclass(frozen=True)
class SearchSpace:
    """A pipeline that outputs ``p_paid`` or MLlib's ``probability``, the param to tune and its candidate values."""

    pipeline: Pipeline
    param: Param
    settings: Sequence[float]

    @classmethod
    def of(
        cls, family: str, features: Sequence[str], settings: Sequence[float]
    ) -> SearchSpace:
        """Build the search space for the main hyperparameter of a family in ``MODEL_FAMILIES`` or ``MLLIB_FAMILIES``."""
        if family in MODEL_FAMILIES:
            pipeline = build_pipeline(family, features)
            param_name = MODEL_FAMILIES[family][0].SETTING
        else:
            classifier_cls, fixed_params, param_name = MLLIB_FAMILIES[family]
            scaler = FeatureScaler(inputCols=list(features), method="standard")
            assembler = VectorAssembler(
                inputCols=scaled_column_names(features), outputCol="features"
            )
            pipeline = Pipeline(
                stages=[
                    scaler,
                    assembler,
                    classifier_cls(labelCol="status", **fixed_params),
                ]
            )
        return cls(pipeline, pipeline.getStages()[-1].getParam(param_name), settings)


@dataclass(frozen=True)
class TuningResult:
    """The ``best`` hyperparameter value, its ``model`` refitted on all rows, and ``out_of_fold`` scores for every value."""

    best: float
    model: PipelineModel
    out_of_fold: DataFrame


def cross_validate(
    rows: DataFrame, search_space: SearchSpace, folds: int = NUM_FOLDS
) -> TuningResult:
    """Cross-validate the whole pipeline, including scaling and weighting, for each hyperparameter value.

    The value with the highest mean validation accuracy is selected; ties go to the smallest value.
    Folds come from the ``fold`` column and must not be empty. ``out_of_fold`` holds the input
    columns plus ``setting`` and ``p_paid``.
    """
    settings = sorted(set(search_space.settings))
    pipeline = SharedPreprocessingPipeline(stages=search_space.pipeline.getStages())
    grid = ParamGridBuilder().addGrid(search_space.param, settings).build()
    cv_model = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=AccuracyEvaluator(),
        numFolds=folds,
        foldCol="fold",
        parallelism=MAX_CONCURRENT_FITS,
        collectSubModels=True,
    ).fit(rows)

    # Round so that floating-point error does not break ties between equal means.
    mean_accuracies = [round(mean, 12) for mean in cv_model.avgMetrics]
    best_index = mean_accuracies.index(max(mean_accuracies))
    can_reuse_best_model = best_index == cv_model.avgMetrics.index(
        max(cv_model.avgMetrics)
    )

    def score_validation_fold(fold_and_index: tuple[int, int]) -> DataFrame:
        fold, grid_index = fold_and_index
        scored_df = with_p_paid(
            cv_model.subModels[fold][grid_index].transform(
                rows.filter(f"fold = {fold}")
            )
        )
        return scored_df.select(
            *rows.columns, lit(float(settings[grid_index])).alias("setting"), "p_paid"
        )

    scores = map_concurrently(
        rows.sparkSession,
        score_validation_fold,
        product(range(folds), range(len(grid))),
        MAX_CONCURRENT_FITS,
    )
    model = (
        cv_model.bestModel
        if can_reuse_best_model
        else pipeline.fit(rows, grid[best_index])
    )
    return TuningResult(settings[best_index], model, checkpoint(union_all(scores)))


def with_p_paid(scored_df: DataFrame) -> DataFrame:
    """Add ``p_paid``, the probability of status 1, to a classifier's output if the column is missing."""
    return (
        scored_df
        if "p_paid" in scored_df.columns
        else scored_df.withColumn("p_paid", vector_to_array("probability")[1])
    )


class AccuracyEvaluator(Evaluator):
    """Evaluator for the fraction of rows whose ``status`` is predicted correctly."""

    def _evaluate(self, dataset: DataFrame) -> float:
        is_correct = predicted_status().eqNullSafe(col("status"))
        return with_p_paid(dataset).agg(avg(is_correct.cast("int"))).first()[0]


class SharedPreprocessingPipeline(Pipeline):
    """A pipeline that fits its preprocessing stages once when the param maps only affect the last stage."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, PipelineModel]]:
        *preprocessing_stages, estimator = self.getStages()
        if any(
            param.parent != estimator.uid for params in paramMaps for param in params
        ):
            return super().fitMultiple(dataset, paramMaps)
        preprocessor = Pipeline(stages=preprocessing_stages).fit(dataset)
        # Use map because, unlike a generator, it can be advanced by several threads at once.
        return map(
            lambda indexed_model: (
                indexed_model[0],
                PipelineModel([*preprocessor.stages, indexed_model[1]]),
            ),
            estimator.fitMultiple(preprocessor.transform(dataset), paramMaps),
        )
