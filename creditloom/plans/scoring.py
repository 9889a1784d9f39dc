"""Jobs that score new applications and hypothetical loans."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.logistic import LogisticModel, fit_logistic, tune_logistic
from creditloom.models.naive_bayes import NaiveBayesModel
from creditloom.models.scaling import Scaler
from creditloom.operators import features
from creditloom.operators.columns import union_all
from creditloom.operators.features import (
    APPLICATION_FEATURES,
    BASELINE_FEATURES,
    MODEL_FEATURES,
)
from creditloom.operators.sampling import held_out_rows, train_rows
from creditloom.operators.tabulation import class_balance
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.plans.exports import load_model_table
from creditloom.plans.reports import report_decisions
from creditloom.runtime import checkpoint, run_concurrently
from creditloom.sources.outputs import Outputs


def score_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Predict each new application's default probability with a model trained on the exported model table."""
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    model, applications_df = run_concurrently(
        spark,
        lambda: application_model(load_model_table(bank, outputs, export_dir)),
        lambda: outputs.export(
            "scoring_table",
            bank.applications().select("loan_id", *APPLICATION_FEATURES).dropna(),
        ),
    )
    scored_df = model.score(applications_df)
    outputs.export("application_scores", format_submission(scored_df))
    return scored_df.select("loan_id", "c", "p_default")


def score_what_if(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the repayment probability of hypothetical loans to selected accounts with the main model."""
    bank = Bank(spark, input_dir)
    accounts_df = checkpoint(bank.accounts())
    loans_df = features.loan_features(accounts_df, bank.loans())
    scenarios_df = features.scenario_features(accounts_df, bank.table("loan_scenarios"))
    model, exported_df = run_concurrently(
        spark,
        lambda: tune_logistic(
            train_rows(labelled_loans(loans_df, MODEL_FEATURES)), MODEL_FEATURES
        ),
        partial(Outputs(spark, output_dir).export, "scenario_features", scenarios_df),
    )
    return model.score(exported_df).drop("p_default")


def score_two_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the baseline logistic regression and naive Bayes models, and export both scores for every application."""
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    loans_df, applications_df = run_concurrently(
        spark,
        lambda: labelled_loans(bank.loan_measures(), BASELINE_FEATURES),
        lambda: checkpoint(bank.applications().dropna(subset=BASELINE_FEATURES)),
    )
    scaler = Scaler.standard(train_rows(loans_df), BASELINE_FEATURES)

    def train_and_score(model_name: str, fit_fn: Callable) -> DataFrame:
        model = fit_fn(train_rows(loans_df), scaler)
        scored_df = model.score(applications_df)
        run_concurrently(
            spark,
            partial(
                report_decisions,
                outputs,
                model_name,
                model.score(held_out_rows(loans_df)),
            ),
            partial(
                outputs.export, f"{model_name}_scores", format_submission(scored_df)
            ),
        )
        return scored_df.selectExpr(f"'{model_name}' AS model", "loan_id", "p_default")

    *scored_dfs, _ = run_concurrently(
        spark,
        partial(train_and_score, "logistic", fit_logistic),
        partial(train_and_score, "naive_bayes", NaiveBayesModel.fit_scaled),
        partial(outputs.report, "class_balance", class_balance(loans_df)),
    )
    return union_all(scored_dfs)


def application_model(model_table: DataFrame) -> LogisticModel:
    """Train the main model without the second-user flag, which is unavailable for applicants."""
    return tune_logistic(
        train_rows(labelled_loans(model_table, APPLICATION_FEATURES)),
        APPLICATION_FEATURES,
    )


def format_submission(scored_df: DataFrame) -> DataFrame:
    """Return each application's default probability in the two-column submission format."""
    return scored_df.selectExpr("loan_id AS Id", "p_default AS Predicted")
