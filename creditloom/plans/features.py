"""Jobs that derive features and loan offers from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import cash_flow, features, offers
from creditloom.plans.bank import Bank
from creditloom.sources.outputs import Outputs


def account_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute eight behavioural features for every account, with or without a loan."""
    return features.account_features(Bank(spark, input_dir).ledger())


def loan_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row of account features, terms and outcome per granted loan."""
    return Outputs(spark, output_dir).export(
        "loan_features", Bank(spark, input_dir).loan_features()
    )


def training_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the model table: seven features and the repayment label per loan."""
    training_df = features.model_table(Bank(spark, input_dir).loan_features())
    return Outputs(spark, output_dir).export("model_table", training_df)


def application_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one row of account features and terms per new loan application."""
    return Outputs(spark, output_dir).export(
        "application_features", Bank(spark, input_dir).applications()
    )


def point_in_time_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute loan features using only transactions before the grant date, to prevent data leakage."""
    bank = Bank(spark, input_dir)
    return features.point_in_time_features(bank.ledger(), bank.loans())


def monthly_cash_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate transactions, income and withdrawals by account and month."""
    return cash_flow.monthly_cash_flow(Bank(spark, input_dir).ledger())


def deposit_regularity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the regularity of each account's deposits and withdrawals."""
    return cash_flow.deposit_regularity(Bank(spark, input_dir).ledger())


def loan_affordability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each loan's monthly payment with its account's monthly income, spending and cash flow regularity."""
    bank = Bank(spark, input_dir)
    return cash_flow.loan_affordability(bank.ledger(), bank.loans())


def loan_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Propose a loan amount and duration for every active account that has no loan."""
    bank = Bank(spark, input_dir)
    return offers.loan_offers(bank.accounts(), bank.loans())


def seniority_weighted_offers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return loan offers with durations adjusted for account seniority, cash flow and withdrawal stability."""
    return offers.weight_by_seniority(
        loan_offers(spark, input_dir), Bank(spark, input_dir).ledger()
    )
