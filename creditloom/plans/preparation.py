"""Preprocessing jobs for loan features: splitting, sampling, scaling and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.labels import binary_status
from creditloom.models.pca import PrincipalComponents, component_names
from creditloom.models.scaling import Scaler
from creditloom.operators import sampling
from creditloom.operators.accounts import loans_with_history
from creditloom.operators.features import (
    BASELINE_FEATURES,
    COMPARISON_FEATURES,
    MODEL_FEATURES,
)
from creditloom.operators.sampling import train_rows
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.runtime import checkpoint, map_concurrently
from creditloom.sources.outputs import Outputs

LABELS = ["loan_id", "split", "status"]


def train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the deterministic 80/20 split of labelled loans with no missing features, shared by all model jobs."""
    complete_loans = (
        Bank(spark, input_dir)
        .loan_features()
        .dropna(subset=[*MODEL_FEATURES, "status"])
    )
    return sampling.train_test_split(complete_loans).select(
        "loan_id", "status", "split", "validation"
    )


def undersample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Balance the classes by flagging all minority-class loans and an equally sized random majority-class sample."""
    bank = Bank(spark, input_dir)
    labelled = loans_with_history(
        bank.loans().filter("status IS NOT NULL"), bank.ledger()
    )
    return sampling.undersample(
        checkpoint(labelled.select("loan_id", binary_status().alias("status")))
    )


def stratified_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign the training loans to five stratified cross-validation folds."""
    train = train_rows(train_test_split(spark, input_dir)).select("loan_id", "status")
    return sampling.stratified_folds(checkpoint(train))


def minmax_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Min-max scale the model features using the training set's range; test values may fall outside [0, 1]."""
    loans = labelled_loans(Bank(spark, input_dir).loan_features(), MODEL_FEATURES)
    return (
        Scaler.minmax(train_rows(loans), MODEL_FEATURES)
        .transform(loans)
        .select(*LABELS, *MODEL_FEATURES)
    )


def standard_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardise the eight baseline features using the training set's mean and standard deviation."""
    loans = labelled_loans(Bank(spark, input_dir).loan_measures(), BASELINE_FEATURES)
    return (
        Scaler.standard(train_rows(loans), BASELINE_FEATURES)
        .transform(loans)
        .select(*LABELS, *BASELINE_FEATURES)
    )


def pca_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each loan's seven model features onto the first two principal components."""
    loans = labelled_loans(Bank(spark, input_dir).loan_features(), MODEL_FEATURES)
    return (
        PrincipalComponents.fit(loans, MODEL_FEATURES)
        .transform(loans, 2)
        .select("loan_id", "pc1", "pc2")
    )


def pca_loadings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the loadings of the model features on each principal component, as used in a biplot."""
    loans = Bank(spark, input_dir).loan_features().filter("status IS NOT NULL")
    return PrincipalComponents.fit(loans, MODEL_FEATURES).loadings_report(spark)


def pca_variance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the comparison features' explained variance per component, and how many components reach 80%."""
    loans = Bank(spark, input_dir).loan_features().filter("status IS NOT NULL")
    return PrincipalComponents.fit(loans, COMPARISON_FEATURES).variance_report(spark)


def feature_variants(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export three feature sets on one split: the originals, the components explaining 80% of variance, and both."""
    variants = FeatureVariants(Bank(spark, input_dir).loan_features())
    variants.export(Outputs(spark, output_dir))
    # The last component never explains more than 20% of the variance, so it is never retained.
    component_exprs = [
        name if name in variants.sets["components"] else f"double(NULL) AS {name}"
        for name in component_names(len(COMPARISON_FEATURES) - 1)
    ]
    return variants.loans.selectExpr(*LABELS, *COMPARISON_FEATURES, *component_exprs)


class FeatureVariants:
    """Labelled ``loans`` with their retained principal components, and the column names of three feature ``sets``."""

    def __init__(self, loan_features: DataFrame):
        loans = labelled_loans(loan_features, COMPARISON_FEATURES)
        self.components = PrincipalComponents.fit(loans, COMPARISON_FEATURES)
        pc_cols = component_names(self.components.needed_for())
        self.loans = self.components.transform(loans, len(pc_cols))
        self.sets = {
            "original": COMPARISON_FEATURES,
            "components": pc_cols,
            "both": [*COMPARISON_FEATURES, *pc_cols],
        }

    def export(self, outputs: Outputs) -> dict[str, DataFrame]:
        """Write each feature set as ``features_<set>`` and return the exported DataFrames by set name."""

        def export_feature_set(name: str) -> DataFrame:
            return outputs.export(
                f"features_{name}", self.loans.select(*LABELS, *self.sets[name])
            )

        return dict(
            zip(
                self.sets,
                map_concurrently(outputs.spark, export_feature_set, self.sets),
            )
        )
