"""Hyperparameter tuning and model selection jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, lit

from creditloom.models.logistic import C_GRID
from creditloom.models.trees import random_forest
from creditloom.operators.columns import union_all
from creditloom.operators.features import MODEL_FEATURES
from creditloom.operators.metrics import RankedScores
from creditloom.operators.sampling import (
    NUM_FOLDS,
    class_sizes,
    held_out_rows,
    stratified_folds,
    train_rows,
)
from creditloom.pipelines.tuning import SearchSpace, cross_validate, with_p_paid
from creditloom.pipelines.units import save_model
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.plans.self_training import (
    ENLARGED_KEY,
    enlarged_table,
    filter_labelled_train_rows,
)
from creditloom.runtime import checkpoint, map_concurrently, create_local_df
from creditloom.sources.outputs import Outputs

CANDIDATES = {"logistic": C_GRID, "tree": (2, 4, 8, 16, 30)}
FOREST_SIZES = (10, 25, 50, 100, 250, 500, 1000)

_FOLD_SCORES = """model string, setting double, loan_id bigint, status int, fold int, p_paid double,
    fold_accuracy double, best boolean"""


def cross_validate_models(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    candidates: Mapping[str, Sequence[float] | SearchSpace] = CANDIDATES,
) -> DataFrame:
    """Tune several model families on the same five folds and return each training loan's out-of-fold scores.

    ``candidates`` maps a model family to its hyperparameter values, or any name to a custom :class:`SearchSpace`.
    Each candidate is refitted on all training loans with its best value, saved as ``models/tuned_<name>`` and
    evaluated on the test loans. The result is empty if any class has fewer rows than there are folds.
    """
    outputs = Outputs(spark, output_dir)
    loans = labelled_loans(Bank(spark, input_dir).loan_features(), MODEL_FEATURES)
    train_folds = checkpoint(stratified_folds(train_rows(loans)))
    empty_df = create_local_df(spark, [], _FOLD_SCORES)

    def tune_model(name: str) -> DataFrame:
        candidate = candidates[name]
        cv_result = cross_validate(
            train_folds,
            (
                candidate
                if isinstance(candidate, SearchSpace)
                else SearchSpace.of(name, MODEL_FEATURES, candidate)
            ),
        )
        save_model(cv_result.model, outputs.folder, f"tuned_{name}")
        test_scores = with_p_paid(cv_result.model.transform(held_out_rows(loans)))
        test_scores = test_scores.select(
            "loan_id", "status", "p_paid", lit(float(cv_result.best)).alias("setting")
        )
        scores = cv_result.out_of_fold.select(*test_scores.columns, "fold").unionByName(
            test_scores, allowMissingColumns=True
        )
        return scores.withColumns(
            {"model": lit(name), "best": col("setting") == float(cv_result.best)}
        )

    model_names = candidates if min(class_sizes(train_folds)) >= NUM_FOLDS else []
    scores = checkpoint(
        union_all(
            [
                empty_df.drop("fold_accuracy"),
                *map_concurrently(spark, tune_model, model_names),
            ]
        )
    )
    trial_keys = ["model", "setting", "best", "fold"]
    metrics = checkpoint(
        RankedScores(scores, trial_keys)
        .summary()
        .select(*trial_keys, "accuracy", "auc")
    )
    fold_metrics = metrics.filter("fold IS NOT NULL")
    test_metrics = metrics.filter("fold IS NULL").drop("fold", "best")
    outputs.reports({"cross_validation": fold_metrics, "tuned_models": test_metrics})
    fold_accuracies = broadcast(
        fold_metrics.withColumnRenamed("accuracy", "fold_accuracy")
    )
    return scores.join(fold_accuracies, trial_keys).select(empty_df.columns)


def forest_size_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
    sizes: Sequence[int] = FOREST_SIZES,
) -> DataFrame:
    """Evaluate random forest performance by number of trees, using out-of-bag scores from a single forest.

    Each training loan is scored only by the trees whose bootstrap sample excludes it, so no holdout set is needed.
    """
    outputs = Outputs(spark, output_dir)
    train = filter_labelled_train_rows(
        enlarged_table(Bank(spark, input_dir), outputs, export_dir)
    )
    forest = random_forest(train, MODEL_FEATURES, ENLARGED_KEY, trees=max(sizes))
    scored = forest.out_of_bag(train.filter("source = 'loan'"), sizes)
    scored = checkpoint(scored.select("trees", "loan_id", "status", "voters", "p_paid"))

    metric_exprs = (
        "auc AS oob_auc",
        "precision_paid AS oob_precision",
        "accuracy AS oob_accuracy",
    )
    curve = checkpoint(
        RankedScores(scored, ["trees"]).summary().selectExpr("trees", *metric_exprs)
    )
    best_size = (
        curve.filter("oob_auc IS NOT NULL").orderBy(desc("oob_auc"), "trees").limit(1)
    )
    outputs.reports({"forest_size_curve": curve, "best_forest_size": best_size})
    return scored.join(broadcast(curve.drop("oob_precision")), "trees", "left")
