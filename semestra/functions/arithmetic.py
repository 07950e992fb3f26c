"""Sums and ratios with consistent null handling and rounding, regardless of ANSI mode."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, greatest, lit, try_divide

_BIGINT_DECIMAL_TYPE = "decimal(19,0)"


def sum_or_zero(column: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def positive(column_name: str) -> Column:
    """Replace null and negative counter values with 0, treating them as no activity."""
    return greatest(col(column_name), lit(0))


def meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    """Check whether ``count`` is at least ``min_ratio`` of ``total``, using integer arithmetic."""
    return count * min_ratio.denominator >= total * min_ratio.numerator


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers as decimals, returning null if the denominator is 0."""
    return try_divide(
        numerator.cast(_BIGINT_DECIMAL_TYPE), denominator.cast(_BIGINT_DECIMAL_TYPE)
    )


def rounded_ratio(numerator: Column, denominator: Column, decimal_type: str) -> Column:
    """Return the ratio rounded half-up to ``decimal_type``; null if undefined or on overflow."""
    return exact_ratio(numerator, denominator).try_cast(decimal_type)


def format_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Format the ratio with exactly ``decimals`` decimal places, using half-even rounding."""
    return bround(exact_ratio(numerator, denominator), decimals).cast("string")
