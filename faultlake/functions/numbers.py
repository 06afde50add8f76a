"""Rounding helpers and numeric range checks.

Two rounding modes are in use, and they differ on ties: a pass rate of 1 in 32 is 3.12 in gold, which rounds doubles
half to even, and 3.13 in reports, which round exact ratios half up.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def round_half_even(value: Column) -> Column:
    """Round a double to two decimal places by scaling by 100, rounding half to even and scaling back."""
    return F.rint(value * 100) / 100


def ratio_half_up(numerator: Column, denominator: Column) -> Column:
    """Return the exact ratio of two integers, rounded half up to two decimal places."""
    return F.round(
        numerator.cast("decimal(20,0)") / denominator.cast("decimal(20,0)"), 2
    )


def percent_half_up(numerator: Column, denominator: Column) -> Column:
    return ratio_half_up(numerator.cast("bigint") * 100, denominator).cast(
        "decimal(5,2)"
    )


def fits_int32(value: Column) -> Column:
    return value.between(INT32_MIN, INT32_MAX)
