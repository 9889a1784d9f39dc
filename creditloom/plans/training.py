"""Jobs that train and evaluate a single classifier on the real loans."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.models import knn
from creditloom.models.logistic import fit_logistic, tune_logistic
from creditloom.models.naive_bayes import NaiveBayesModel
from creditloom.models.neighbours import nearest_neighbours
from creditloom.models.scaling import Scaler
from creditloom.models.trees.pruned import MAX_SURROGATES, PrunedTree
from creditloom.operators.features import (
    BASELINE_FEATURES,
    COMPARISON_FEATURES,
    MODEL_FEATURES,
    model_table,
)
from creditloom.operators.sampling import held_out_rows, train_rows, train_test_split
from creditloom.plans.applications import load_applications
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.plans.preparation import LABELS
from creditloom.plans.reports import report_decisions, report_ranking
from creditloom.runtime import checkpoint, run_concurrently
from creditloom.sources.outputs import Outputs

# The approximate search visits only the regions within half of a loan's search radius.
APPROXIMATE_REACH = 0.5


def train_default_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the main repayment model, a class-balanced and tuned logistic regression, save it and score every loan."""
    outputs = Outputs(spark, output_dir)
    loans = labelled_loans(Bank(spark, input_dir).loan_features(), MODEL_FEATURES)
    model = tune_logistic(train_rows(loans), MODEL_FEATURES)
    scored = model.score(loans)
    run_concurrently(
        spark,
        partial(model.save, spark, outputs.path("models/default_model")),
        partial(outputs.report, "default_model_tuning", model.tuning_report(spark)),
        partial(report_ranking, outputs, "default_model", held_out_rows(scored)),
    )
    return scored.select(*LABELS, "c", "p_paid")


def logistic_plain(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an untuned logistic regression on eight standardised features and score every labelled loan."""
    loans = labelled_loans(Bank(spark, input_dir).loan_measures(), BASELINE_FEATURES)
    train = train_rows(loans)
    scored = fit_logistic(train, Scaler.standard(train, BASELINE_FEATURES)).score(loans)
    report_decisions(Outputs(spark, output_dir), "logistic", held_out_rows(scored))
    return scored.select(*LABELS, "p_paid")


def naive_bayes_scaled(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train Gaussian naive Bayes on eight standardised features and score every labelled loan."""
    loans = labelled_loans(Bank(spark, input_dir).loan_measures(), BASELINE_FEATURES)
    train = train_rows(loans)
    scored = NaiveBayesModel.fit_scaled(
        train, Scaler.standard(train, BASELINE_FEATURES)
    ).score(loans)
    report_decisions(Outputs(spark, output_dir), "naive_bayes", held_out_rows(scored))
    return scored.select(*LABELS, "p_paid")


def naive_bayes_unscaled(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train Gaussian naive Bayes with sample variances on seven unscaled features and score every labelled loan."""
    loans = labelled_loans(Bank(spark, input_dir).loan_features(), COMPARISON_FEATURES)
    scored = NaiveBayesModel.fit_unscaled(train_rows(loans), COMPARISON_FEATURES).score(
        loans
    )
    report_ranking(
        Outputs(spark, output_dir), "naive_bayes_unscaled", held_out_rows(scored)
    )
    return scored.select(*LABELS, "p_paid")


def pruned_tree(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a small pruned decision tree on the model features, report its rules and score every labelled loan."""
    outputs = Outputs(spark, output_dir)
    loans = labelled_loans(Bank(spark, input_dir).loan_features(), MODEL_FEATURES)
    tree = PrunedTree.fit(loans, MODEL_FEATURES)
    scored = tree.score(loans)
    run_concurrently(
        spark,
        partial(outputs.report, "pruned_tree_rules", tree.rules(spark)),
        partial(report_ranking, outputs, "pruned_tree", held_out_rows(scored)),
    )
    return scored.select(*LABELS, "leaf", "p_paid")


def pruned_tree_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the pruned tree and return its human-readable decision rules, one per leaf."""
    loans = labelled_loans(Bank(spark, input_dir).loan_features(), MODEL_FEATURES)
    return PrunedTree.fit(loans, MODEL_FEATURES).rules(spark)


def score_incomplete_loans(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the pruned tree with surrogate splits and score loans and applications, including those with null features.

    Training loans with null features are used rather than dropped. ``missing`` counts a row's null features.
    """
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    loans = checkpoint(train_test_split(model_table(bank.loan_features())))
    tree = PrunedTree.fit(loans, MODEL_FEATURES, surrogates=MAX_SURROGATES)
    run_concurrently(
        spark,
        partial(outputs.report, "surrogate_splits", tree.surrogate_report(spark)),
        partial(
            report_ranking, outputs, "surrogate_tree", tree.score(held_out_rows(loans))
        ),
    )
    applications = (
        load_applications(bank)
        .filter("NOT obstacle <=> 'no_transactions'")
        .drop("obstacle")
    )
    combined = applications.unionByName(
        loans.withColumnRenamed("split", "source").select(applications.columns)
    )
    null_count_expr = " + ".join(
        f"int({feature} IS NULL)" for feature in MODEL_FEATURES
    )
    return tree.score(combined).selectExpr(
        "source", "loan_id", "status", f"{null_count_expr} AS missing", "leaf", "p_paid"
    )


def knn_classify(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each held-out loan by majority vote of its five nearest training loans."""
    loans = _load_scaled_loans(spark, input_dir)
    return knn.classify(held_out_rows(loans), train_rows(loans), MODEL_FEATURES)


def knn_accuracy_by_k(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute k-NN accuracy on the validation loans for forty values of k and flag the best one."""
    return knn.accuracy_by_k(
        train_rows(_load_scaled_loans(spark, input_dir)), MODEL_FEATURES
    )


def approx_nearest_loans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each held-out loan's five most similar training loans using approximate nearest-neighbour search."""
    loans = _load_scaled_loans(spark, input_dir)
    neighbours = nearest_neighbours(
        held_out_rows(loans), train_rows(loans), MODEL_FEATURES, reach=APPROXIMATE_REACH
    )
    renamed = neighbours.withColumnRenamed("neighbour_loan_id", "neighbour_id")
    return renamed.select(
        "loan_id", "neighbour_no", "neighbour_id", "neighbour_status", "distance"
    )


def _load_scaled_loans(spark: SparkSession, input_dir: str) -> DataFrame:
    loans = labelled_loans(Bank(spark, input_dir).loan_features(), MODEL_FEATURES)
    return Scaler.minmax(train_rows(loans), MODEL_FEATURES).transform(loans)
