"""Loan offers for accounts that have not borrowed yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from creditloom.functions.money import signed_amount
from creditloom.functions.numbers import nearest_value
from creditloom.operators.accounts import distinct_accounts
from creditloom.operators.features import MODEL_FEATURES
from creditloom.operators.ranking import mid_ranks
from creditloom.runtime import checkpoint

# Minimum transaction counts for an active account: in total and per 30-day period.
MIN_TRANSACTIONS = 10
MIN_TRANSACTIONS_PER_PERIOD = 3
# Durations in months: those used for standard offers, and all those the bank supports.
OFFER_DURATIONS = (12, 24, 48, 60)
LOAN_DURATIONS = (12, 24, 36, 48, 60)

IS_ACTIVE = f"num_transactions >= {MIN_TRANSACTIONS} AND num_transactions >= {MIN_TRANSACTIONS_PER_PERIOD} * date_diff"
IS_ELIGIBLE = f"{IS_ACTIVE} AND amount_loan >= 0"


def add_loan_terms(
    accounts: DataFrame, durations: Sequence[int] = OFFER_DURATIONS
) -> DataFrame:
    """Add proposed loan terms, with the amount set to a conservative balance times the months of history.

    The conservative balance is two standard deviations below the mean, and the duration is the one
    nearest to the length of the history. An offer's ``loan_id`` is its ``account_id``.
    """
    return accounts.withColumns(
        {
            "loan_id": col("account_id"),
            # Adding 0 normalizes the -0.0 that can result from a history shorter than a month.
            "amount_loan": expr("(balance_mean - 2 * balance_std) * date_diff + 0D"),
            "duration": nearest_value("date_diff", durations),
        }
    )


def find_prospects(
    accounts: DataFrame, loans: DataFrame, durations: Sequence[int] = OFFER_DURATIONS
) -> DataFrame:
    """Return accounts without a loan and their proposed terms; only those meeting :data:`IS_ELIGIBLE` get an offer."""
    return add_loan_terms(
        accounts.join(distinct_accounts(loans), "account_id", "left_anti"), durations
    )


def loan_offers(
    accounts: DataFrame, loans: DataFrame, durations: Sequence[int] = OFFER_DURATIONS
) -> DataFrame:
    """Return an offer, with the main model's features, for each active account that has no loan and can afford one.

    ``accounts`` must contain the account features and the ``disp`` flag.
    """
    return (
        find_prospects(accounts, loans, durations)
        .filter(IS_ELIGIBLE)
        .select("account_id", "loan_id", *MODEL_FEATURES)
    )


def weight_by_seniority(
    offers: DataFrame, ledger: DataFrame, durations: Sequence[int] = LOAN_DURATIONS
) -> DataFrame:
    """Lengthen offer durations for accounts with a high trust score and shorten them for the rest.

    ``trust`` is the mean of three percentile ranks across the offers: history length, income per
    30 days, and consistency of withdrawal amounts. The duration is scaled by 2 ** (2 * trust - 1),
    a factor between 0.5 and 2, and rounded to the nearest value in ``durations``.
    """
    amounts_df = ledger.select(
        "account_id", signed_amount().cast("double").alias("amount")
    )
    account_stats_df = amounts_df.groupBy("account_id").agg(
        expr("round(sum(greatest(amount, 0)), 2) AS income"),
        expr("stddev_samp(amount) FILTER (WHERE amount < 0) AS withdrawal_std"),
    )
    # Rounding preserves ties between equal accounts. Steadiness is 0 with fewer than two withdrawals.
    signals_df = offers.join(account_stats_df, "account_id").selectExpr(
        "account_id",
        "amount_loan",
        "duration AS base_duration",
        "date_diff AS seniority",
        "income / greatest(date_diff, 1) AS money_flow",
        "nvl(round(average_withdrawn / (average_withdrawn + withdrawal_std), 9), 0) AS steadiness",
    )
    signals_df = checkpoint(signals_df)
    ranks_df = mid_ranks(
        signals_df, "account_id", ["seniority", "money_flow", "steadiness"]
    )
    trust_df = ranks_df.selectExpr(
        "account_id",
        "((seniority + money_flow + steadiness) / 3 - 0.5) / ranked_rows AS trust",
    )
    return (
        signals_df.join(trust_df, "account_id")
        .withColumn(
            "duration",
            nearest_value("base_duration * pow(2, 2 * trust - 1)", durations),
        )
        .withColumn("payments", expr("amount_loan / duration"))
    )
