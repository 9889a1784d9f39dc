"""An estimator for each classifier family, and the model class that they share.

The estimators are trained on rows with no missing values to predict a 1/0 ``status``. Each has one main
hyperparameter, which is tuned automatically if it is unset and the family has a search grid for it.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from creditloom.models.knn import K_GRID, KnnModel, tune_knn
from creditloom.models.logistic import LogisticModel, fit_logistic_path, tune_logistic
from creditloom.models.network import WIDTHS, NetworkModel, tune_network
from creditloom.models.scaling import Scaler
from creditloom.models.trees import Forest, decision_tree, random_forest
from creditloom.models.trees.growth import MAX_DEPTH
from creditloom.models.trees.unpruned import FOREST_SIZE
from creditloom.pipelines.scaling import FeatureStage

Scorer = LogisticModel | KnnModel | Forest | NetworkModel
SCORERS = {
    "logistic": LogisticModel,
    "knn": KnnModel,
    "tree": Forest,
    "forest": Forest,
    "network": NetworkModel,
}


class ClassifierModel(FeatureStage, Model):
    """Adds ``p_paid`` and ``p_default``, which are null if any feature is null or there was no usable training data."""

    family = Param(
        Params._dummy(),
        "family",
        f"one of {', '.join(SCORERS)}",
        TypeConverters.toString,
    )
    setting = Param(
        Params._dummy(),
        "setting",
        "the family's main setting, or None if nothing was learned",
    )

    def __init__(self, scorer: Scorer | None = None, **params):
        super().__init__(**params)
        self.scorer = scorer

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough = struct(
            *(col(f"`{name}`") for name in dataset.drop("p_paid", "p_default").columns)
        )
        scored_df = self.scorer.score(
            dataset.select(passthrough.alias("_given"), *self.getInputCols())
        )
        # Prefer the scorer's own p_default, because 1 - p_paid loses precision when p_paid is close to 1.
        p_default = (
            col("p_default") if "p_default" in scored_df.columns else 1 - col("p_paid")
        )
        return scored_df.select("_given.*", "p_paid", p_default.alias("p_default"))


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.scorer.save(self.sparkSession, f"{path}/data")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> ClassifierModel:
        model = super().load(path)
        model.scorer = SCORERS[model.getOrDefault("family")].load(
            self.sparkSession, f"{path}/data"
        )
        return model


class Classifier(FeatureStage, Estimator):
    """Base class for the classifier estimators. ``SETTING`` names the param that holds the main hyperparameter."""

    FAMILY: str
    SETTING: str
    keys = Param(
        Params._dummy(),
        "keys",
        "the columns that tell the train rows apart",
        TypeConverters.toListString,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(keys=["loan_id"], **{self.SETTING: None})

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, ClassifierModel]]:
        """Fit one model per param map, sharing computation when the maps set only the main hyperparameter."""
        main_param = self.getParam(self.SETTING)
        if any(params.keys() != {main_param} for params in paramMaps):
            return super().fitMultiple(dataset, paramMaps)
        return enumerate(
            self._models(dataset, [params[main_param] for params in paramMaps])
        )

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        return self._models(dataset, [self.getOrDefault(self.SETTING)])[0]

    def _models(self, train_df: DataFrame, param_values: list) -> list[ClassifierModel]:
        features = self.getInputCols()
        return [
            ClassifierModel(
                scorer, inputCols=features, family=self.FAMILY, setting=param_value
            )
            for scorer, param_value in self._learn(
                train_df, features, self.getOrDefault(self.keys), param_values
            )
        ]

    @abstractmethod
    def _learn(
        self,
        train_df: DataFrame,
        features: list[str],
        keys: list[str],
        param_values: list,
    ) -> list[tuple]:
        """Return a ``(scorer, value)`` pair per hyperparameter value. None resolves to the tuned or default value."""


class LogisticClassifier(Classifier):
    """Logistic regression with balanced class weights. Tunes ``c`` by cross-validation."""

    FAMILY, SETTING = "logistic", "c"
    c = Param(
        Params._dummy(),
        "c",
        "the weight of the losses against the penalty",
        TypeConverters.toFloat,
    )

    def _learn(
        self,
        train_df: DataFrame,
        features: list[str],
        keys: list[str],
        param_values: list,
    ) -> list[tuple]:
        if param_values == [None]:
            models = [tune_logistic(train_df, features, keys, scaling=Scaler.unchanged)]
        else:
            models = fit_logistic_path(
                train_df,
                Scaler.unchanged(train_df, features),
                param_values,
                balanced=True,
            )
        return [(model, model.c) for model in models]


class NeighbourClassifier(Classifier):
    """A k-nearest neighbours classifier. Tunes ``k`` on the rows flagged ``validation``."""

    FAMILY, SETTING = "knn", "k"
    k = Param(Params._dummy(), "k", "how many neighbours vote", TypeConverters.toInt)
    refit = Param(
        Params._dummy(),
        "refit",
        "whether the validation rows vote after tuning",
        TypeConverters.toBoolean,
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(refit=True)

    def _learn(
        self,
        train_df: DataFrame,
        features: list[str],
        keys: list[str],
        param_values: list,
    ) -> list[tuple]:
        if param_values == [None]:
            models = [
                tune_knn(
                    train_df,
                    features,
                    keys,
                    K_GRID,
                    self.getOrDefault(self.refit),
                    Scaler.unchanged,
                )
            ]
        else:
            reference_df = train_df.select(*keys, "status", *features)
            models = [
                KnnModel(Scaler.unchanged(train_df, features), reference_df, k, keys)
                for k in param_values
            ]
        has_reference_rows = not models[0].voters.isEmpty()
        return [(model, model.k if has_reference_rows else None) for model in models]


class TreeClassifier(Classifier):
    """An unpruned decision tree. The full tree is trained once and truncated to each requested depth."""

    FAMILY, SETTING = "tree", "maxDepth"
    maxDepth = Param(
        Params._dummy(),
        "maxDepth",
        "the most splits on the way to a leaf",
        TypeConverters.toInt,
    )

    def _learn(
        self,
        train_df: DataFrame,
        features: list[str],
        keys: list[str],
        param_values: list,
    ) -> list[tuple]:
        tree = decision_tree(train_df, features)
        return [
            (tree, MAX_DEPTH) if depth is None else (tree.cut_to(depth), depth)
            for depth in param_values
        ]


class ForestClassifier(Classifier):
    """A random forest. The largest requested forest is trained once, and smaller ones reuse its first trees."""

    FAMILY, SETTING = "forest", "numTrees"
    numTrees = Param(
        Params._dummy(), "numTrees", "how many trees vote", TypeConverters.toInt
    )

    def _learn(
        self,
        train_df: DataFrame,
        features: list[str],
        keys: list[str],
        param_values: list,
    ) -> list[tuple]:
        sizes = [size or FOREST_SIZE for size in param_values]
        forest = random_forest(train_df, features, keys, max(sizes))
        return [(forest.first(size), size) for size in sizes]


class NetworkClassifier(Classifier):
    """A neural network with two hidden layers. Tunes ``width`` on the rows flagged ``validation``."""

    FAMILY, SETTING = "network", "width"
    width = Param(
        Params._dummy(),
        "width",
        "the units of the first hidden layer",
        TypeConverters.toInt,
    )
    observed = Param(
        Params._dummy(),
        "observed",
        "SQL for the rows with a real outcome, if others' were guessed",
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(observed=None)

    def _learn(
        self,
        train_df: DataFrame,
        features: list[str],
        keys: list[str],
        param_values: list,
    ) -> list[tuple]:
        fit_df = (
            train_df
            if param_values == [None]
            else train_df.withColumn("validation", lit(False))
        )
        grids = (WIDTHS if width is None else [width] for width in param_values)
        observed = self.getOrDefault(self.observed)
        models = [
            tune_network(
                fit_df,
                features,
                keys,
                grid,
                scaling=Scaler.unchanged,
                observed=observed,
            )
            for grid in grids
        ]
        return [(model, model.network and model.width) for model in models]
