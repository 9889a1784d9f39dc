"""Streaming jobs that process all available data and then stop.

Each job streams the Parquet files of its input table unless another source is passed as ``arrivals``.
When rerun with the same output directory, it resumes and processes only new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.logistic import LogisticModel
from creditloom.plans.bank import Bank
from creditloom.plans.scoring import application_model
from creditloom.sources.folders import list_committed_dirs
from creditloom.sources.outputs import Outputs
from creditloom.sources.tables import stream_table
from creditloom.streaming import live_tables


def stream_ledger_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Upsert raw ledger lines into a typed table, keeping only the latest version of each transaction."""
    lines_df = arrivals or stream_table(spark, input_dir, "trans_lines")
    return live_tables.live_ledger(
        lines_df, Outputs(spark, output_dir).folder
    ).catch_up()


def stream_account_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update each account's eight behavioural features."""
    transactions_df = arrivals or stream_table(spark, input_dir, "trans_dev")
    return live_tables.live_account_features(
        transactions_df, Outputs(spark, output_dir).folder
    ).catch_up()


def stream_monthly_cash_flow(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update each account's monthly income and withdrawals, handling duplicate and late-arriving rows."""
    transactions_df = arrivals or stream_table(spark, input_dir, "trans_dev")
    cash_flow_table = live_tables.live_monthly_cash_flow(
        transactions_df, Outputs(spark, output_dir).folder
    )
    return cash_flow_table.catch_up().select(
        "account_id", "month_start", "transactions", "income", "withdrawn"
    )


def stream_loan_offers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update the active loan offers, removing those that are no longer valid."""
    bank = Bank(spark, input_dir)
    transactions_df = arrivals or stream_table(spark, input_dir, "trans_dev")
    offers_table = live_tables.live_loan_offers(
        transactions_df, bank.loans(), bank.disp(), Outputs(spark, output_dir).folder
    )
    return offers_table.catch_up().select(
        "account_id", "date_diff", "amount_loan", "duration", "disp"
    )


def stream_application_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Rescore open applications as applicants' transactions arrive. The first run trains and saves the model."""
    bank = Bank(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    model_path = outputs.path("models/application_model")
    if not list_committed_dirs(spark, model_path):
        application_model(bank.loan_measures()).save(spark, model_path)
    model = LogisticModel.load(spark, model_path)
    transactions_df = arrivals or stream_table(spark, input_dir, "trans_comp")
    scores_table = live_tables.live_application_scores(
        transactions_df, bank.table("loan_comp"), model, outputs.folder
    )
    return scores_table.catch_up().select(
        "loan_id", "balance_mean", "date_diff", "c", "p_default"
    )
