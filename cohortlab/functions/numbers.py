"""Safe arithmetic that returns null instead of raising an error or producing a non-finite value."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, multiplying first so that integer percentages are exact."""
    return ratio(F.try_multiply(F.lit(100.0), numerator), denominator)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))
