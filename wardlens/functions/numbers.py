"""Numeric helpers that are exact for integers and whole-cent amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import column


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = column(value).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def to_hundredths(value: Column | str) -> Column:
    """Multiply by 100, giving an exact integer value for whole-cent amounts.

    Doubles add and compare integers exactly up to 2**53, in any order, and beyond that lose
    precision instead of overflowing. Sums, bin edges and outlier fences therefore use hundredths.
    """
    number = column(value).cast("double")
    scaled = number * 100
    rounded = F.rint(scaled)
    return F.when(rounded / 100 == number, rounded).otherwise(scaled)


def clip_lower(value: Column | str, lower_bound: float = 0) -> Column:
    """Clip the value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    value = column(value)
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def round_to_scale(value: Column, scale: int | None) -> Column:
    """Round half-up to ``scale`` decimal places, or leave the value unchanged if scale is None."""
    return value if scale is None else F.round(value, scale)
