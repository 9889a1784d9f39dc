"""Small numeric expressions shared by operators and models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from creditloom.functions.sql import literal


def weighted_sum(
    terms: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Return ``intercept`` plus the weighted sum of the terms."""
    products = (
        f"({term}) * {literal(weight)}"
        for term, weight in zip(terms, weights, strict=True)
    )
    return expr(" + ".join([literal(intercept), *products]))


def nearest_value(value: str, choices: Sequence[int]) -> Column:
    """Return the choice nearest to ``value``, breaking ties toward the smaller one."""
    sorted_choices = sorted(choices)
    branches = " ".join(
        f"WHEN {value} <= {(low + high) / 2} THEN {low}"
        for low, high in pairwise(sorted_choices)
    )
    return expr(
        f"CASE {branches} WHEN {value} IS NOT NULL THEN {sorted_choices[-1]} END"
    )


def bin_index(value: str, low: str, high: str, n_bins: int) -> Column:
    """Return the value's equal-width bin index. Bins are left-closed, and the last also includes the maximum.

    Multiplying before dividing keeps rounding error from moving integers, such as cents, across a bin edge.
    """
    return expr(
        f"int(greatest(least(floor(({value} - {low}) * {n_bins} / ({high} - {low})), {n_bins - 1}), 0))"
    )


def uniform_draw(key: str, seed: int) -> Column:
    """Hash the seed and key to a deterministic uniform value in [0, 1)."""
    return expr(
        f"bigint(conv(substr(md5(concat('{seed}:', {key})), 1, 8), 16, 10)) / {2**32}D"
    )


def bitmap_position(key: str) -> dict[str, Column]:
    """Return an id's ``word`` index and ``bit`` mask in a bitmap. Each word covers 64 consecutive ids."""
    return {
        "word": expr(f"shiftright({key}, 6)"),
        "bit": expr(f"shiftleft(1L, int({key} & 63))"),
    }
