"""Build the pipeline for each model family, and save, load and describe fitted pipelines."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel

from creditloom.pipelines.classifiers import (
    ClassifierModel,
    ForestClassifier,
    LogisticClassifier,
    NeighbourClassifier,
    NetworkClassifier,
    Scorer,
    TreeClassifier,
)
from creditloom.pipelines.scaling import FeatureScaler, scaled_column_names

# Estimator and scaling method for each family. The order is used to break ties between families.
MODEL_FAMILIES = {
    "logistic": (LogisticClassifier, "minmax"),
    "knn": (NeighbourClassifier, "minmax"),
    "tree": (TreeClassifier, None),
    "forest": (ForestClassifier, None),
    "network": (NetworkClassifier, "standard"),
}


class ModelDescription(NamedTuple):
    """Metadata of a fitted pipeline. ``setting`` is None if there was no usable training data."""

    family: str
    features: list[str]
    setting: float | None
    scorer: Scorer


def build_pipeline(family: str, features: Sequence[str], **params) -> Pipeline:
    """Build a pipeline of the family's scaler, if it needs one, and its classifier with the given params."""
    classifier_cls, scaling_method = MODEL_FAMILIES[family]
    if scaling_method is None:
        return Pipeline(stages=[classifier_cls(inputCols=list(features), **params)])
    scaler = FeatureScaler(inputCols=list(features), method=scaling_method)
    return Pipeline(
        stages=[
            scaler,
            classifier_cls(inputCols=scaled_column_names(features), **params),
        ]
    )


def describe_model(model: PipelineModel) -> ModelDescription:
    """Return the family, unscaled features, main hyperparameter and scorer of a fitted :func:`build_pipeline` pipeline."""
    first_stage, (classifier,) = model.stages[0], (
        stage for stage in model.stages if isinstance(stage, ClassifierModel)
    )
    return ModelDescription(
        classifier.getOrDefault("family"),
        first_stage.getInputCols(),
        classifier.getOrDefault("setting"),
        classifier.scorer,
    )


def save_model(model: PipelineModel, folder: str, name: str) -> None:
    """Save a fitted pipeline to ``<folder>/models/<name>``, overwriting any existing model."""
    model.write().overwrite().save(f"{folder}/models/{name}")


def load_model(folder: str, name: str) -> PipelineModel:
    """Load a pipeline saved by :func:`save_model`."""
    return PipelineModel.load(f"{folder}/models/{name}")
