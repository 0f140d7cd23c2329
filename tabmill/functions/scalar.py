"""Small numeric expressions shared by operators and jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expm1, lit, log1p, try_divide

from tabmill.functions.columns import column

SQUARE_METRES_PER_SQUARE_FOOT = 0.092903


def log_target(value: str | Column) -> Column:
    """Apply ``ln(1 + value)`` to reduce a target's right skew. Values <= -1 become null."""
    return log1p(column(value))


def inverse_log_target(value: str | Column) -> Column:
    """Convert a log-scale prediction back to the original target scale."""
    return expm1(column(value))


def square_metres(square_feet: str | Column) -> Column:
    """Convert square feet to square metres."""
    return column(square_feet) * SQUARE_METRES_PER_SQUARE_FOOT


def ratio_or_zero(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(column(numerator), column(denominator)), lit(0.0))


def predicted_class(probability: str | Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above ``threshold``, otherwise 0."""
    return (column(probability) > threshold).cast("int")


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x``, with coefficients in ascending order of degree."""
    result = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result
