"""Ratio and percentage expressions for counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a proportion from 0 to 1, or 0 if `denominator` is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the exact percentage rounded half up to two decimal places, or null if `denominator` is 0.

    Uses integer arithmetic because doubles would round 201 out of 20,000 to 1.00 instead of 1.01.
    """
    basis_points = call_function(
        "div", numerator * 20000 + denominator, when(denominator != 0, denominator * 2)
    )
    return (basis_points.cast("decimal(19,0)") / 100).cast("decimal(5,2)")
