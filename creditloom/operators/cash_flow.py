"""Monthly cash flow and transaction regularity per account."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trunc

from creditloom.functions.labels import binary_status
from creditloom.functions.money import (
    CENTS_PER_UNIT,
    CREDIT,
    WITHDRAWAL,
    to_cents,
    normalize_type,
    signed_amount,
)
from creditloom.functions.sql import exprs
from creditloom.operators.joins import join_summary
from creditloom.operators.ledger import dated_transactions

_CASH_FLOW_AGGREGATES = [
    "count(*) AS transactions",
    "sum(greatest(amount, 0)) AS income",
    "sum(greatest(-amount, 0)) AS withdrawn",
]


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Compute the transaction count and exact income and withdrawal totals per account and calendar month."""
    transactions = dated_transactions(ledger).withColumn("amount", signed_amount())
    return transactions.groupBy(
        "account_id", trunc("trans_day", "month").alias("month_start")
    ).agg(*exprs(*_CASH_FLOW_AGGREGATES))


def merge_cash_flows(flows: DataFrame, other_flows: DataFrame) -> DataFrame:
    """Merge two :func:`monthly_cash_flow` results by summing per account and month."""
    sums = (
        f"cast(sum({name}) AS {dtype}) AS {name}"
        for name, dtype in flows.drop("account_id", "month_start").dtypes
    )
    return (
        flows.unionByName(other_flows)
        .groupBy("account_id", "month_start")
        .agg(*exprs(*sums))
    )


def deposit_regularity(ledger: DataFrame) -> DataFrame:
    """Compute the count, mean and sample variance of gaps in days, per account for credits and for withdrawals."""
    gap_stats = _aggregate_flows_and_gaps(ledger).filter("trans_type IS NOT NULL")
    return gap_stats.select(
        "account_id", "trans_type", "gaps", "gap_mean", "gap_variance"
    )


def loan_affordability(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute each loan's monthly payment-to-income ratio, along with spending and regularity metrics.

    Monthly metrics are averaged over all calendar months of the account's history, including inactive ones.
    """
    totals = exprs(
        "int(months_between(trunc(max(last_day), 'month'), trunc(min(first_day), 'month'))) + 1 AS months",
        "sum(transactions) AS transactions",
        f"sum(income) / {CENTS_PER_UNIT} AS income",
        f"sum(withdrawn) / {CENTS_PER_UNIT} AS withdrawn",
        f"max(gap_variance) FILTER (WHERE trans_type = '{CREDIT}') AS credit_gap_variance",
        f"max(gap_variance) FILTER (WHERE trans_type = '{WITHDRAWAL}') AS withdrawal_gap_variance",
    )
    accounts = _aggregate_flows_and_gaps(ledger).groupBy("account_id").agg(*totals)
    return join_summary(
        loans.withColumn("status", binary_status()), accounts, "account_id"
    ).selectExpr(
        "loan_id",
        "months",
        "transactions / months AS monthly_transactions",
        "income / months AS monthly_income",
        "withdrawn / months AS monthly_withdrawn",
        "try_divide(payments, income / months) AS payment_share",
        "credit_gap_variance",
        "withdrawal_gap_variance",
        "status",
    )


def _aggregate_flows_and_gaps(ledger: DataFrame) -> DataFrame:
    """Aggregate flows (in cents) and gaps (in days) by account and type: credit, withdrawal, or null for all others.

    Same-day transactions only add gaps of 0, so the transaction count and the set of distinct days are sufficient.
    That set is bounded by the number of calendar days, however many transactions the account has.
    """
    transactions = (
        dated_transactions(ledger)
        .withColumns({"amount": signed_amount(), "trans_type": normalize_type()})
        .withColumn("amount", to_cents("amount"))
        .withColumn(
            "trans_type",
            expr(f"IF(trans_type IN ('{CREDIT}', '{WITHDRAWAL}'), trans_type, NULL)"),
        )
    )
    per_type = transactions.groupBy("account_id", "trans_type").agg(
        *exprs(*_CASH_FLOW_AGGREGATES, "sort_array(collect_set(trans_day)) AS days")
    )
    gaps_expr = "transform(slice(days, 2, size(days)), (day, place) -> datediff(day, days[place]))"
    gap_sums = per_type.selectExpr(
        "*",
        "days[0] AS first_day",
        "element_at(days, -1) AS last_day",
        "transactions - 1 AS gaps",
        "double(datediff(element_at(days, -1), days[0])) AS span",
        f"aggregate({gaps_expr}, 0D, (total, gap) -> total + gap * gap) AS squares",
    )
    return gap_sums.selectExpr(
        "*",
        "try_divide(span, gaps) AS gap_mean",
        "try_divide(gaps * squares - span * span, double(gaps) * (gaps - 1)) AS gap_variance",
    )
