"""Loan outcomes, flags and probabilities. Throughout the library the positive class is "paid"."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, when

DECISION_THRESHOLD = 0.5
# Probabilities below this are numerical noise and are reported as 0.
MIN_PROBABILITY = 1e-12


def binary_status(status: str = "status") -> Column:
    """Return 1 for a paid loan, 0 for any other status, and null for a null status."""
    return expr(f"int({status} = 1)")


def disponent_label(flag: str = "disp") -> Column:
    """Map the 0/1 disponent (secondary account user) flag to its report label."""
    return expr(f"IF({flag} = 1, 'disponent', 'no_disponent')")


def predicted_status(
    p_paid: str = "p_paid", threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 above the threshold, 0 at or below it, and null for a null probability."""
    return expr(f"int({p_paid} > {threshold!r}D)")


def probability(log_odds: Column) -> Column:
    """Apply the logistic function. Extreme log odds give exactly 0 or 1, never NaN."""
    prob = 1.0 / (1.0 + exp(-log_odds))
    return when(prob < MIN_PROBABILITY, 0.0).otherwise(prob)
