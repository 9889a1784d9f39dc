"""Tail probabilities for converting a scalar test statistic to a p-value. Spark SQL has none built in."""

import math
from collections.abc import Iterator
from itertools import count

# Chi-square p-values below this are reported as 0.
MIN_P_VALUE = 1e-25
# At or above this many degrees of freedom, Student's t matches the normal distribution to six decimal places.
NORMAL_APPROX_MIN_DOF = 1_000_000


def student_t_p_value(t: float, dof: int) -> float:
    """Return the two-sided p-value P(|T| >= |t|): the regularised incomplete beta function at dof / (dof + t**2)."""
    if dof >= NORMAL_APPROX_MIN_DOF or abs(t) < 1e-17:
        return math.erfc(abs(t) / math.sqrt(2))
    x = dof / (dof + t * t)
    one_minus_x = t * t / (dof + t * t)
    if x <= one_minus_x:
        return _incomplete_beta(x, one_minus_x, dof / 2, 0.5)
    # The series converges quickly only for x <= 1/2, so use the complement. Here |t| >= 10 has a tail below 1e-16.
    return (
        max(1 - _incomplete_beta(one_minus_x, x, 0.5, dof / 2), 0.0)
        if abs(t) < 10
        else 0.0
    )


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Return P(X >= statistic), using the finite series for integer degrees of freedom."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = (order / 2 for order in range(dof % 2, dof, 2))
    p_value = math.fsum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    p_value += math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0
    return min(p_value, 1.0) if p_value >= MIN_P_VALUE else 0.0


def _incomplete_beta(x: float, one_minus_x: float, a: float, b: float) -> float:
    """Evaluate I_x(a, b) by its hypergeometric series. ``one_minus_x`` is passed separately to preserve precision."""

    def series_terms() -> Iterator[float]:
        term = 1.0
        for n in count():
            yield term
            term *= x * (a + b + n) / (a + 1 + n)
            if term < 1e-17:
                return

    log_coeff = (
        a * math.log(x)
        + b * math.log(one_minus_x)
        + math.lgamma(a + b)
        - math.lgamma(a + 1)
        - math.lgamma(b)
    )
    return math.exp(log_coeff) * math.fsum(series_terms())
