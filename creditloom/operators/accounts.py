"""Account attributes derived from loans, dispositions and cards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from creditloom.functions.sql import exprs
from creditloom.operators.joins import join_summary

# The two disposition types a client can have on an account; a disponent is a secondary user.
OWNER = "OWNER"
DISPONENT = "DISPONENT"


def distinct_accounts(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null ``account_id`` values."""
    return rows.filter("account_id IS NOT NULL").select("account_id").distinct()


def accounts_with_disposition(disp: DataFrame, disp_type: str = DISPONENT) -> DataFrame:
    """Return the accounts on which at least one client has the given disposition type."""
    return distinct_accounts(disp.filter(col("disp_type") == disp_type))


def flag_disponent(rows: DataFrame, disp: DataFrame) -> DataFrame:
    """Add ``disp``: 1 if the account has a disponent, else 0. The join never duplicates rows."""
    flags = accounts_with_disposition(disp).withColumn("disp", lit(1))
    return join_summary(rows, flags, "account_id", "left").fillna({"disp": 0})


def loans_per_account(loans: DataFrame) -> DataFrame:
    """Return the number of ``loans`` and their overall ``outcome`` for each account with a loan."""
    outcome = "CASE WHEN every(status <=> 1) THEN 'paid' WHEN every(status <=> -1) THEN 'unpaid' ELSE 'unknown' END"
    return loans.groupBy("account_id").agg(
        *exprs("count(*) AS loans", f"{outcome} AS outcome")
    )


def fill_no_loan(rows: DataFrame) -> DataFrame:
    """Fill in defaults for accounts without loans after a left join to :func:`loans_per_account`."""
    return rows.fillna({"loans": 0, "outcome": "no_loan"})


def account_outcomes(ledger: DataFrame, loans: DataFrame) -> DataFrame:
    """Label each account in the ledger as paid, unpaid, unknown (mixed or open loans) or no_loan."""
    return fill_no_loan(
        distinct_accounts(ledger).join(loans_per_account(loans), "account_id", "left")
    )


def loans_with_history(loans: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the loans whose account has at least one transaction."""
    return join_summary(loans, distinct_accounts(ledger), "account_id", "left_semi")


def borrower_cards(
    cards: DataFrame, disp: DataFrame, loans: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the cards on accounts that have both a loan and transactions."""
    borrowers = distinct_accounts(ledger).join(
        distinct_accounts(loans), "account_id", "left_semi"
    )
    account_cards = cards.join(disp, "disp_id")
    return join_summary(account_cards, borrowers, "account_id", "left_semi").select(
        "card_id", "account_id", "card_type"
    )


def defaulted_clients(loans: DataFrame, disp: DataFrame) -> DataFrame:
    """Return unpaid loan totals for each client with a disposition on a defaulted account."""
    unpaid = loans.filter("status != 1").groupBy("account_id")
    per_account = unpaid.agg(
        *exprs("count(*) AS loans", "sum(cast(amount AS decimal(20,0))) AS amount")
    )
    client_accounts = disp.groupBy("client_id", "account_id").agg(
        expr(f"any(disp_type <=> '{OWNER}') AS owns")
    )
    totals = exprs(
        "count(*) AS accounts",
        "count_if(owns) AS owned_accounts",
        "sum(loans) AS unpaid_loans",
        "sum(amount) AS unpaid_amount",
    )
    return (
        join_summary(client_accounts, per_account, "account_id")
        .groupBy("client_id")
        .agg(*totals)
    )
