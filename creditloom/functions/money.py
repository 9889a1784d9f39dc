"""Expressions for transaction types and amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Transaction types as spelled in the ledger. Any other spelling is treated as a separate type.
CREDIT = "credit"
WITHDRAWAL = "withdrawal"
CASH_WITHDRAWAL = "withdrawal in cash"
TRANSACTION_TYPES = (CREDIT, WITHDRAWAL, CASH_WITHDRAWAL)

# Operations that count as client deposits.
DEPOSIT_OPERATIONS = ("credit in cash", "collection from another bank")

CENTS_PER_UNIT = 100


def normalize_type(trans_type: str = "trans_type") -> Column:
    """Map cash withdrawals to ``WITHDRAWAL``, leaving other transaction types unchanged."""
    return expr(f"IF({trans_type} = '{CASH_WITHDRAWAL}', '{WITHDRAWAL}', {trans_type})")


def signed_amount(amount: str = "amount", trans_type: str = "trans_type") -> Column:
    """Return the amount as a balance change, negated for both withdrawal types."""
    return expr(
        f"IF({trans_type} IN ('{WITHDRAWAL}', '{CASH_WITHDRAWAL}'), -{amount}, {amount})"
    )


def to_cents(amount: str) -> Column:
    """Convert an amount to whole cents, stored as a double.

    Sums of these values are exact, and therefore order-independent, up to 2**53. Beyond that they lose
    precision instead of overflowing. They also aggregate several times faster than wide decimals.
    """
    return expr(f"rint(double({amount}) * {CENTS_PER_UNIT})")
