"""Helpers for building column expressions as SQL strings.

Spark parses a SQL expression in one JVM call, whereas each Python operator on a ``Column`` takes about
a dozen. For this library's wide aggregations, that overhead would dominate a small job's runtime.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for ``agg``, which has no ``selectExpr`` equivalent."""
    return [expr(expression) for expression in expressions]


def literal(value: float | None) -> str:
    """Format a value as a SQL double literal with full precision."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def array_sql(template: str, columns: Iterable) -> str:
    """Build a SQL array expression by applying a template, such as ``min({0})``, to each column."""
    return f"array({', '.join(template.format(column) for column in columns)})"
