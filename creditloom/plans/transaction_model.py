"""A transaction-level repayment model, used to measure the information lost by aggregating the ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from creditloom.functions.labels import MIN_PROBABILITY
from creditloom.functions.money import CREDIT, WITHDRAWAL
from creditloom.models.logistic import LogisticModel, fit_logistic
from creditloom.models.scaling import Scaler
from creditloom.operators.features import BASELINE_FEATURES
from creditloom.operators.joins import join_lookup, join_summary
from creditloom.operators.ledger import clean
from creditloom.operators.sampling import held_out_rows, train_rows
from creditloom.plans.bank import Bank, labelled_loans
from creditloom.plans.reports import report_ranking
from creditloom.runtime import (
    checkpoint,
    run_concurrently,
    materialize,
    release_materialized,
)
from creditloom.sources.outputs import Outputs

TRANSACTION_FEATURES = [
    "amount_trans",
    "balance",
    "amount_loan",
    "duration",
    "is_credit",
    "is_withdrawal",
]


def train_on_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a transaction-level model and a baseline on aggregated features, and return both scores for each loan.

    Each transaction with an amount and a balance is a training example for every loan on its account. A loan's
    sample weights sum to 1, so the high-volume collection account counts the same as any other. ``p_detail`` is
    the mean score of the loan's examples.
    """
    bank = Bank(spark, input_dir)
    flag_exprs = (
        f"int(trans_type <=> '{trans_type}') AS is_{trans_type}"
        for trans_type in (CREDIT, WITHDRAWAL)
    )
    transactions = (
        clean(bank.ledger())
        .selectExpr("account_id", "amount_trans", "balance", *flag_exprs)
        .dropna()
    )
    loans = labelled_loans(bank.loan_measures(), ["account_id", *BASELINE_FEATURES])
    transaction_counts = transactions.groupBy("account_id").agg(
        count("*").alias("examples")
    )
    loans_with_counts = checkpoint(
        join_summary(loans, transaction_counts, "account_id")
    )
    loan_lookup = loans_with_counts.select(
        "account_id",
        "loan_id",
        "amount_loan",
        "duration",
        "split",
        "status",
        "examples",
    )
    # Materialize once: scaling, fitting and scoring all read the examples, and with many loans
    # each recomputed join would shuffle the ledger.
    examples = materialize(
        join_lookup(
            transactions,
            loan_lookup,
            "account_id",
            lookup_rows=loans_with_counts.count(),
        ).drop("account_id")
    )

    detail_model, summary_model = run_concurrently(
        spark,
        partial(
            _fit_standardised,
            train_rows(examples),
            TRANSACTION_FEATURES,
            weight="1 / examples",
        ),
        partial(_fit_standardised, train_rows(loans), BASELINE_FEATURES),
    )
    mean_score = expr(
        f"IF(avg(p_paid) < {MIN_PROBABILITY}, 0, avg(p_paid)) AS p_detail"
    )
    joined = summary_model.score(loans_with_counts).join(
        detail_model.score(examples).groupBy("loan_id").agg(mean_score), "loan_id"
    )
    scored = checkpoint(
        joined.selectExpr(
            "loan_id", "split", "status", "examples", "p_detail", "p_paid AS p_summary"
        )
    )
    release_materialized(examples)
    unpivot_expr = (
        "stack(2, 'detail', p_detail, 'summary', p_summary) AS (model, p_paid)"
    )
    held_out = held_out_rows(scored).selectExpr("status", unpivot_expr)
    report_ranking(
        Outputs(spark, output_dir), "transaction_model", held_out, by=["model"]
    )
    return scored


def _fit_standardised(
    train: DataFrame, features: list[str], weight: str = "1"
) -> LogisticModel:
    return fit_logistic(train, Scaler.standard(train, features), weight=weight)
