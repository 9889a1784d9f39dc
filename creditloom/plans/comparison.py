"""Jobs that compare models, feature sets and class balancing strategies on the same held-out loans."""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from creditloom.models import knn
from creditloom.models.logistic import fit_logistic, tune_logistic
from creditloom.models.naive_bayes import NaiveBayesModel
from creditloom.models.scaling import Scaler
from creditloom.models.trees import PrunedTree
from creditloom.operators.columns import union_all
from creditloom.operators.features import BASELINE_FEATURES, COMPARISON_FEATURES
from creditloom.operators.metrics import RankedScores
from creditloom.operators.sampling import (
    class_sizes,
    held_out_rows,
    train_rows,
    undersample,
)
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.plans.exports import read_or_create_export
from creditloom.plans.preparation import FeatureVariants
from creditloom.plans.reports import report_ranking, report_significance
from creditloom.runtime import (
    checkpoint,
    run_concurrently,
    map_concurrently,
    create_local_df,
)
from creditloom.sources.outputs import Outputs


def _score_naive_bayes(loans: DataFrame, features: list[str]) -> DataFrame:
    return NaiveBayesModel.fit_unscaled(train_rows(loans), features).score(
        held_out_rows(loans)
    )


def _score_pruned_tree(loans: DataFrame, features: list[str]) -> DataFrame:
    return PrunedTree.fit(loans, features).score(held_out_rows(loans))


def _score_nearest_neighbours(loans: DataFrame, features: list[str]) -> DataFrame:
    scaled_df = Scaler.minmax(train_rows(loans), features).transform(loans)
    return checkpoint(
        knn.classify(held_out_rows(scaled_df), train_rows(scaled_df), features)
    )


# Each function fits on the training set and scores the test set.
CLASSIFIERS = {
    "naive_bayes": _score_naive_bayes,
    "tree": _score_pruned_tree,
    "knn": _score_nearest_neighbours,
}


def compare_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Compute the test accuracy and AUC of naive Bayes, a pruned tree and k-NN (k=5) on each feature set."""
    outputs = Outputs(spark, output_dir)
    variants = FeatureVariants(
        read_or_create_export(
            "loan_features", Bank(spark, input_dir).loan_features, outputs, export_dir
        )
    )
    loans = checkpoint(variants.loans)
    trials = list(product(CLASSIFIERS, variants.sets))

    def fit_and_score(model_name: str, feature_set: str) -> DataFrame:
        scored_df = CLASSIFIERS[model_name](loans, variants.sets[feature_set])
        return scored_df.selectExpr(
            f"'{model_name}' AS model",
            f"'{feature_set}' AS feature_set",
            "status",
            "p_paid",
        )

    *scores, test_count, _, _ = run_concurrently(
        spark,
        *(
            partial(fit_and_score, model_name, feature_set)
            for model_name, feature_set in trials
            if variants.sets[feature_set]
        ),
        held_out_rows(loans).count,
        partial(report_significance, outputs, loans, COMPARISON_FEATURES),
        partial(
            outputs.report,
            "components_kept",
            variants.components.variance_report(spark),
        ),
    )
    metrics_df = RankedScores(union_all(scores), ["model", "feature_set"]).summary()
    trials_df = create_local_df(spark, trials, "model string, feature_set string")
    return trials_df.join(metrics_df, ["model", "feature_set"], "left").selectExpr(
        "model",
        "feature_set",
        f"{test_count}L AS test_rows",
        "accuracy",
        "error_rate",
        "auc",
    )


def compare_logistic_feature_sets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the test confusion matrix and AUC of a tuned logistic regression on each exported feature set."""
    outputs = Outputs(spark, output_dir)
    variants = FeatureVariants(Bank(spark, input_dir).loan_features())
    exports, (unpaid_count, paid_count) = run_concurrently(
        spark,
        partial(variants.export, outputs),
        partial(class_sizes, held_out_rows(variants.loans)),
    )
    best_c = {}

    def tune_and_score(feature_set: str) -> DataFrame:
        loans = checkpoint(exports[feature_set])
        model = tune_logistic(train_rows(loans), variants.sets[feature_set])
        best_c[feature_set] = model.c
        return model.score(held_out_rows(loans)).selectExpr(
            f"'{feature_set}' AS feature_set", "status", "p_paid"
        )

    scores = map_concurrently(
        spark,
        tune_and_score,
        [name for name, features in variants.sets.items() if features],
    )
    metrics_df = report_ranking(
        outputs, "logistic_feature_sets", union_all(scores), by=["feature_set"]
    ).summary()
    feature_sets_df = create_local_df(
        spark,
        [
            (name, unpaid_count + paid_count, paid_count, best_c.get(name))
            for name in variants.sets
        ],
        "feature_set string, test_rows bigint, test_paid bigint, c double",
    )
    count_exprs = (
        f"IF(c IS NULL, NULL, nvl({column}, 0)) AS {column}"
        for column in ("tn", "fp", "fn", "tp")
    )
    return feature_sets_df.join(metrics_df, "feature_set", "left").selectExpr(
        *feature_sets_df.columns, *count_exprs, "auc"
    )


def compare_class_balancing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the effect of class weights and of undersampling paid loans on the baseline logistic regression.

    Both trade accuracy for ``recall_unpaid``, the fraction of unpaid test loans that are correctly identified.
    """
    loans = labelled_loans(Bank(spark, input_dir).loan_measures(), BASELINE_FEATURES)
    train_df = train_rows(loans)
    scaler = Scaler.standard(train_df, BASELINE_FEATURES)
    fit_functions = {
        "none": lambda: fit_logistic(train_df, scaler),
        "weights": lambda: fit_logistic(train_df, scaler, balanced=True),
        "undersample": lambda: fit_logistic(
            checkpoint(undersample(train_df).filter("kept")), scaler
        ),
    }
    scores = union_all(
        model.score(held_out_rows(loans)).selectExpr(
            f"'{name}' AS balancing", "status", "p_paid"
        )
        for name, model in zip(
            fit_functions, run_concurrently(spark, *fit_functions.values())
        )
    )
    metrics_df = RankedScores(scores, ["balancing"]).summary()
    recall_expr = "try_divide(tn, tn + fp) AS recall_unpaid"
    return metrics_df.selectExpr(
        "balancing", "tn", "fp", "fn", "tp", "accuracy", recall_expr, "auc"
    )
