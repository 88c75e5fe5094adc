"""Numeric expressions that treat NaN and division by zero as missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, lit, nanvl, try_divide

BILLION = 10**9

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(column, lit(None))


def exceeds_threshold(column_name: str, threshold: float) -> Column:
    """Check if a value exceeds the threshold, excluding NaN, which Spark ranks above any number."""
    return (col(column_name) > threshold) & ~isnan(column_name)


def percent(numerator: str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(col(numerator) * 100.0, denominator)
